"""DuckDB SQL equivalents of the profiling jobs. Queries read views named after the tables."""

from tabulens.sources.datasets import CAR_MEASURES, WAFER_SENSORS

_NUMERIC_COLUMNS = {
    "cars": CAR_MEASURES,
    "passengers": ("survived", "pclass", "age", "sibsp", "parch", "fare"),
    "wafers": ("label", *WAFER_SENSORS),
}
_TEXT_COLUMNS = {
    "cars": ("origin", "name"),
    "passengers": ("sex", "embarked", "class", "who", "deck", "embark_town", "alive"),
}
_INTEGER_COLUMNS = {
    "cars": ("cylinders", "weight", "model_year"),
    "passengers": ("survived", "pclass", "sibsp", "parch"),
}
_BOOLEAN_COLUMNS = {"passengers": ("adult_male", "alone")}
_TIMESTAMP_COLUMNS = {"wafers": ("tested_at",)}


def _cells(columns_by_table: dict, value_template: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS dataset, '{column}' AS column_name, {value_template.format(column)} AS value"
        f" FROM {table}"
        for table, columns in columns_by_table.items()
        for column in columns
    )


_NUMERIC_VALUES = _cells(
    _NUMERIC_COLUMNS, "CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE END"
)

DATASET_SUMMARY = f"""
WITH columns AS (
    SELECT table_name AS dataset, column_name,
        CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'INTEGER' THEN 'int'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('cars', 'passengers', 'wafers') AND ordinal_position > 1
), sizes AS (
    SELECT 'cars' AS dataset, count(*) AS n_rows FROM cars
    UNION ALL SELECT 'passengers', count(*) FROM passengers
    UNION ALL SELECT 'wafers', count(*) FROM wafers
), notes AS (
    SELECT dataset, column_name, description FROM column_notes
    QUALIFY row_number() OVER (PARTITION BY dataset, column_name ORDER BY note_id DESC) = 1
), stats AS (
    SELECT dataset, column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
        quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
        quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.95) AS p95, max(value) AS max_value
    FROM ({_NUMERIC_VALUES}) GROUP BY ALL
)
SELECT dataset, column_name, data_type,
    CASE WHEN data_type IN ('bigint', 'int', 'double') THEN 'numeric'
        WHEN data_type = 'string' THEN 'categorical' ELSE 'other' END AS role,
    description, n_rows, n, mean, std, min_value, p25, p50, p75, p90, p95, max_value
FROM columns JOIN sizes USING (dataset)
LEFT JOIN notes USING (dataset, column_name) LEFT JOIN stats USING (dataset, column_name)
"""

FILTERED_PASSENGERS = """
SELECT 'class' AS filter_column, * FROM passengers WHERE class = 'First'
UNION ALL SELECT 'alone', * FROM passengers WHERE alone
UNION ALL SELECT 'age', * FROM passengers WHERE age = 30
UNION ALL SELECT 'sibsp', * FROM passengers WHERE sibsp = 2
"""

CARS_AT_POSITIONS = """
SELECT row_number() OVER (ORDER BY car_id) - 1 AS row_index, * FROM cars
QUALIFY row_index IN (0, (count(*) OVER () - 1) // 2, count(*) OVER () - 1)
"""

VALUE_COUNTS = f"""
WITH cells AS (
    {_cells(_TEXT_COLUMNS, "{0}")} UNION ALL {_cells(_INTEGER_COLUMNS, "{0}::VARCHAR")}
    UNION ALL {_cells(_BOOLEAN_COLUMNS, "CASE WHEN {0} THEN 'True' WHEN NOT {0} THEN 'False' END")}
), counts AS (
    SELECT dataset, column_name, value, count(*) AS n
    FROM cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY dataset, column_name ORDER BY n DESC, value) AS rank
FROM counts
"""

COLUMN_CARDINALITY = f"""
WITH cells AS (
    SELECT dataset, column_name, (value + 0.0)::VARCHAR AS value FROM ({_NUMERIC_VALUES})
    UNION ALL {_cells(_TEXT_COLUMNS, "{0}")} UNION ALL {_cells(_BOOLEAN_COLUMNS | _TIMESTAMP_COLUMNS, "{0}::VARCHAR")}
)
SELECT dataset, column_name, count(DISTINCT value) AS n_distinct,
    n_distinct <= 1 AS is_constant, n_distinct = 2 AS is_binary
FROM cells GROUP BY dataset, column_name
"""

AGE_BY_CLASS = """
WITH stats AS (
    SELECT name, [count(age), avg(age), stddev_samp(age), quantile_cont(age, 0.25),
        quantile_cont(age, 0.5), quantile_cont(age, 0.75)] AS figures
    FROM (VALUES ('First'), ('Second'), ('Third')) AS classes(name)
    LEFT JOIN passengers ON class = name AND isfinite(age) GROUP BY name
), cells AS (
    SELECT name, unnest(['Count', 'Mean', 'STD', 'Q1', 'Q2', 'Q3']) AS statistic,
        round_even(unnest(figures), 3) AS figure
    FROM stats
)
SELECT statistic, max(figure) FILTER (name = 'First') AS first_class,
    max(figure) FILTER (name = 'Second') AS second_class,
    max(figure) FILTER (name = 'Third') AS third_class
FROM cells GROUP BY statistic
"""
