"""DuckDB SQL implementations of the feature engineering jobs."""

from tabulens.sources.datasets import CAR_NUMERIC_FEATURES, WAFER_SENSORS

_IMPUTED_CTE = """
valid AS (SELECT * FROM passengers WHERE alive IN ('yes', 'no')),
filled AS (
    SELECT * REPLACE (
        if(isfinite(age), age, (SELECT median(age) FROM valid WHERE isfinite(age))) AS age,
        coalesce(embarked, (
            SELECT embarked FROM valid WHERE embarked IS NOT NULL
            GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1
        )) AS embarked,
        coalesce(embark_town, 'Unknown') AS embark_town
    ) FROM valid
)"""

_TEXT_COLUMNS = ("sex", "class", "embark_town")
_LEVEL_COLUMNS = ", ".join(
    f"(SELECT list_sort(list_distinct(list({name})))[2:] FROM filled) AS {name}_levels"
    for name in _TEXT_COLUMNS
)
_ONE_HOT_EXPR = " || ".join(
    f"[coalesce({name} = level, false)::DOUBLE FOR level IN {name}_levels]"
    for name in _TEXT_COLUMNS
)

FILLED_PASSENGERS = f"""
WITH {_IMPUTED_CTE} SELECT passenger_id, alive, age, embarked, embark_town FROM filled
"""

PASSENGER_FEATURES = f"""
WITH {_IMPUTED_CTE}
SELECT passenger_id, (alive = 'yes')::INT AS label,
    [age, sibsp, parch, if(isfinite(fare), fare, NULL), sibsp + parch + 1]::DOUBLE[]
        || {_ONE_HOT_EXPR} AS features
FROM (SELECT *, {_LEVEL_COLUMNS} FROM filled)
"""

CAR_FEATURES = f"""
WITH encoded AS (
    SELECT car_id,
        {list(CAR_NUMERIC_FEATURES)} || ['origin_' || level FOR level IN levels] AS names,
        [{", ".join(CAR_NUMERIC_FEATURES)}]::DOUBLE[]
            || [coalesce(origin = level, false)::DOUBLE FOR level IN levels] AS numbers
    FROM (
        SELECT *, (SELECT list_sort(list_distinct(list(origin)))[2:] FROM cars) AS levels FROM cars
    )
)
SELECT car_id, feature_no::INT AS feature_no, feature, if(isfinite(v), v, NULL) AS value
FROM (
    SELECT car_id, unnest(range(len(names))) AS feature_no, unnest(names) AS feature,
        unnest(numbers) AS v
    FROM encoded
)
"""

STANDARDIZED_WAFERS = f"""
WITH cells AS (
    SELECT wafer_id, label, unnest(range(40)) AS sensor_no,
        unnest([if(isfinite(v), v, NULL) FOR v IN [{", ".join(WAFER_SENSORS)}]]) AS v
    FROM wafers WHERE label IN (0, 1)
), filled AS (
    SELECT * REPLACE (coalesce(v, median(v) OVER (PARTITION BY sensor_no)) AS v) FROM cells
), moments AS (
    SELECT sensor_no, avg(v) AS mean, stddev_pop(v) AS std, min(v) < max(v) AS varies
    FROM filled GROUP BY sensor_no
)
SELECT wafer_id, label,
    list(if(varies AND abs(v - mean) > 1e-9 * std, (v - mean) / std, 0) ORDER BY sensor_no) AS z
FROM filled JOIN moments USING (sensor_no) GROUP BY ALL
"""
