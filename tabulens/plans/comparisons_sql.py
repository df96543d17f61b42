"""DuckDB SQL equivalents of the comparison jobs. P-values are omitted: SQL has no F distribution."""

from itertools import combinations, product

from tabulens.sources.datasets import CAR_MEASURES

_FACTOR_COLUMNS = ("sex", "embarked", "class", "who", "deck", "embark_town", "alive")
_MEASURE_COLUMNS = ("survived", "pclass", "age", "sibsp", "parch", "fare")


def _build_group_stats_sql(table: str, factor: str, measure: str) -> str:
    return f"""
    SELECT '{factor}' AS factor, '{measure}' AS measure, level, count(*) AS n, avg(v) AS mean,
        stddev_samp(v) AS std, quantile_cont(v, 0.25) AS q1, median(v) AS median,
        quantile_cont(v, 0.75) AS q3,
        CASE WHEN n = 1 THEN 'too_few' WHEN min(v) = max(v) THEN 'constant' ELSE 'ok' END AS verdict
    FROM (SELECT {factor} AS level, {measure}::DOUBLE AS v FROM {table})
    WHERE level IS NOT NULL AND isfinite(v) GROUP BY level
    """


def _build_f_statistics_sql(group_stats_sql: str) -> str:
    return f"""
    SELECT factor, measure, count(*) AS n_groups, sum(n)::BIGINT AS n_rows,
        n_groups < 2 OR bool_or(verdict != 'ok') AS blocked,
        CASE WHEN NOT blocked THEN sum(n * (mean - grand) ^ 2) / (n_groups - 1)
            / (sum((n - 1) * std ^ 2) / (n_rows - n_groups)) END AS f_stat
    FROM (
        SELECT *, sum(n * mean) OVER pair / sum(n) OVER pair AS grand FROM ({group_stats_sql})
        WINDOW pair AS (PARTITION BY factor, measure)
    ) GROUP BY factor, measure
    """


_PASSENGER_GROUP_STATS = " UNION ALL ".join(
    _build_group_stats_sql("passengers", *pair)
    for pair in product(_FACTOR_COLUMNS, _MEASURE_COLUMNS)
)
_ORIGIN_GROUP_STATS = _build_group_stats_sql("cars", "origin", "mpg")

PASSENGER_GROUP_VERDICTS = (
    f"SELECT factor, measure, level, n, verdict FROM ({_PASSENGER_GROUP_STATS})"
)

PASSENGER_F_STATISTICS = _build_f_statistics_sql(_PASSENGER_GROUP_STATS)

ORDER_VALUE_F_STATISTIC = f"""
SELECT * EXCLUDE (factor, measure)
FROM ({_build_f_statistics_sql(_build_group_stats_sql("orders", "o_orderpriority", "o_totalprice"))})
"""

ORIGIN_DIFFERENCES = f"""
SELECT level AS origin, n, mean, std, q1, median, q3, verdict, f_stat
FROM ({_ORIGIN_GROUP_STATS}) JOIN ({_build_f_statistics_sql(_ORIGIN_GROUP_STATS)}) USING (factor, measure)
"""

INTERACTION_MEANS = """
SELECT class, sex, embark_town, count(*) AS n, avg(fare) AS mean,
    stddev_samp(fare) / sqrt(n) AS std_error, mean - std_error AS low, mean + std_error AS high
FROM passengers
WHERE class IS NOT NULL AND sex IS NOT NULL AND embark_town IS NOT NULL AND isfinite(fare)
GROUP BY class, sex, embark_town
"""

CAR_CORRELATIONS = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n, corr({a}, {b}) AS r FROM cars"
    f" WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"
    for b, a in combinations(CAR_MEASURES, 2)
)
