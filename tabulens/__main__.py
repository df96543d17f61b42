"""CLI entry point for `python -m tabulens` and spark-submit."""

from tabulens.cli import main

if __name__ == "__main__":
    main()
