"""MLlib model training, hyperparameter tuning, batch scoring and model explanation."""
