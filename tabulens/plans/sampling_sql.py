"""DuckDB SQL equivalents of the ordered (non-random) fold assignment jobs."""

ORDERED_CAR_FOLDS = """
SELECT car_id, (ntile(3) OVER (ORDER BY car_id) - 1)::INT AS fold FROM cars WHERE isfinite(mpg)
"""

ORDERED_PASSENGER_FOLDS = """
WITH labelled AS (
    SELECT passenger_id, (alive = 'yes')::INT AS label,
        min(passenger_id) OVER (PARTITION BY alive) AS first_of_label,
        row_number() OVER (PARTITION BY alive ORDER BY passenger_id) AS place
    FROM passengers WHERE alive IN ('yes', 'no')
), dealt AS (
    SELECT label, ((row_number() OVER (ORDER BY first_of_label) - 1) % 5)::INT AS fold FROM labelled
), places AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY fold) AS place FROM dealt
)
SELECT passenger_id, label, fold FROM labelled JOIN places USING (label, place)
"""
