"""DuckDB SQL equivalents of the distribution jobs, evaluating every kernel at every grid point."""

from tabulens.sources.datasets import CAR_MEASURES

_GAUSSIAN_KERNEL = "exp(-0.5 * ((x - v) / h) ^ 2) / (h * sqrt(2 * pi()))"
_BANDWIDTH = "stddev_samp(v) * count(*) ^ -0.2"

_MPG_VALUES = (
    "SELECT origin, mpg AS v FROM cars WHERE origin IS NOT NULL AND isfinite(mpg)"
)
_AGE_VALUES = """
SELECT class, sex, age AS v FROM passengers
WHERE class IS NOT NULL AND sex IS NOT NULL AND isfinite(age)
"""
_UNPIVOTED_MEASURES = " UNION ALL ".join(
    f"SELECT car_id, origin, {position} AS place, '{name}' AS column_name, {name}::DOUBLE AS v"
    f" FROM cars WHERE origin IS NOT NULL AND isfinite({name}::DOUBLE)"
    for position, name in enumerate(CAR_MEASURES)
)


def _build_kernel_sums_sql(
    values_sql: str, by: str, num_points: int, margin: int
) -> str:
    return f"""
    WITH groups AS (
        SELECT {by}, {_BANDWIDTH} AS h, min(v) - {margin} * h AS low, max(v) + {margin} * h AS high
        FROM ({values_sql}) GROUP BY {by} HAVING min(v) < max(v)
    ), grid AS (
        SELECT {by}, h, point::INT AS point, low + point * (high - low) / {num_points - 1} AS x
        FROM (SELECT *, unnest(range({num_points})) AS point FROM groups)
    )
    SELECT {by}, point, x, h, count(*) AS n, sum({_GAUSSIAN_KERNEL}) AS mass
    FROM grid JOIN ({values_sql}) USING ({by}) GROUP BY ALL
    """


MPG_VIOLINS = f"""
SELECT origin, point, x, h AS bandwidth, if(mass / n < 1e-12, 0, mass / n) AS density
FROM ({_build_kernel_sums_sql(_MPG_VALUES, "origin", 100, 2)})
"""

AGE_VIOLINS = f"""
SELECT class, sex, point, x, if(mass / n < 1e-12, 0, mass / n) AS density, q1, median, q3
FROM ({_build_kernel_sums_sql(_AGE_VALUES, "class, sex", 100, 2)}) JOIN (
    SELECT class, sex, quantile_cont(v, 0.25) AS q1, median(v) AS median,
        quantile_cont(v, 0.75) AS q3
    FROM ({_AGE_VALUES}) GROUP BY ALL
) USING (class, sex)
"""

PAIR_PLOT_MARGINALS = f"""
SELECT column_name, origin, point, x, if(mass / total < 1e-12, 0, mass / total) AS density
FROM ({_build_kernel_sums_sql(_UNPIVOTED_MEASURES, "column_name, origin", 200, 3)})
JOIN (SELECT column_name, count(*) AS total FROM ({_UNPIVOTED_MEASURES}) GROUP BY ALL) USING (column_name)
"""

FARE_BOXES = """
WITH fares AS (SELECT class, fare FROM passengers WHERE class IS NOT NULL AND isfinite(fare)),
boxes AS (
    SELECT class, quantile_cont(fare, 0.25) AS q1, median(fare) AS median,
        quantile_cont(fare, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
    FROM fares GROUP BY class
), fenced AS (
    SELECT *, fare BETWEEN q1 - reach AND q3 + reach AS inside FROM fares JOIN boxes USING (class)
)
SELECT class, count(*) AS n, q1, median, q3, least(q1, min(fare) FILTER (inside)) AS whisker_low,
    greatest(q3, max(fare) FILTER (inside)) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY class, q1, median, q3
"""

ORIGIN_SHARES = f"""
WITH overall AS (
    SELECT {_BANDWIDTH} AS h, greatest(0, min(v) - 3 * h) AS low, max(v) + 3 * h AS high
    FROM ({_MPG_VALUES})
), groups AS (
    SELECT origin, {_BANDWIDTH} AS h FROM ({_MPG_VALUES}) GROUP BY origin HAVING min(v) < max(v)
), grid AS (
    SELECT origin, h, point::INT AS point,
        (SELECT low FROM overall) + point * (SELECT high - low FROM overall) / 199 AS x
    FROM (SELECT *, unnest(range(200)) AS point FROM groups)
), masses AS (
    SELECT origin, point, x, sum({_GAUSSIAN_KERNEL}) AS mass FROM grid JOIN ({_MPG_VALUES}) USING (origin)
    GROUP BY ALL
)
SELECT origin, point, x,
    CASE WHEN total < 1e-12 THEN NULL
        WHEN mass / total < 1e-12 THEN 0 ELSE mass / total END AS share
FROM (SELECT *, sum(mass) OVER (PARTITION BY point) AS total FROM masses)
"""

PAIR_PLOT_CELLS = f"""
WITH ranged AS (
    SELECT *, min(v) OVER (PARTITION BY place) AS low, max(v) OVER (PARTITION BY place) AS high
    FROM ({_UNPIVOTED_MEASURES})
), binned AS (
    SELECT *, if(low = high, 0, least(19, floor(20 * (v - low) / (high - low) + 1e-9)))::INT AS bin
    FROM ranged
)
SELECT x.column_name AS x_column, y.column_name AS y_column, x.origin, x.bin AS x_bin,
    y.bin AS y_bin, count(*) AS n
FROM binned x JOIN binned y ON x.car_id = y.car_id AND x.place < y.place GROUP BY ALL
"""
