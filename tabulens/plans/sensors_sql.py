"""DuckDB SQL equivalents of the sensor jobs."""

_FIELD_PATTERN = r"[^ \t\n\x0B\f\r]+"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_UNITS_CTE = f"""
units AS MATERIALIZED (
    SELECT line_no, station, (verdict = '1')::INT AS label,
        if(verdict = '1', 'Fail', 'Pass') AS status,
        [
            CASE WHEN regexp_full_match(field, '{_NUMBER_PATTERN}') AND isfinite(try_cast(field AS DOUBLE))
                THEN try_cast(field AS DOUBLE) END
            FOR field IN list_resize(fields, 590)
        ] AS readings
    FROM (SELECT DISTINCT line_no, station, regexp_extract_all(line, '{_FIELD_PATTERN}') AS fields
        FROM sensor_lines)
    JOIN (SELECT DISTINCT line_no, regexp_extract(line, '{_FIELD_PATTERN}') AS verdict FROM label_lines)
        USING (line_no)
    WHERE len(fields) BETWEEN 1 AND 590 AND verdict IN ('-1', '1')
), cells AS (
    SELECT line_no, label, status, unnest(range(590)) AS sensor_no, unnest(readings) AS v FROM units
)"""

_MISSING_CTE = f"""{_UNITS_CTE}, missing AS (
    SELECT sensor_no, count(*) - count(v) AS missing_count, missing_count / count(*) AS missing_pct
    FROM cells GROUP BY sensor_no
)"""

_PRUNED_CTE = f"""{_UNITS_CTE}, checked AS (
    SELECT sensor_no, median(v) AS middle,
        CASE WHEN 2 * count(v) < count(*) THEN 'sparse'
            WHEN count(DISTINCT v) <= 1 THEN 'constant' END AS fault
    FROM cells GROUP BY sensor_no
), filled AS MATERIALIZED (
    SELECT line_no, label, status, sensor_no, coalesce(v, middle) AS v
    FROM cells JOIN checked USING (sensor_no) WHERE fault IS NULL
), partners AS (
    SELECT sensor_no, min(earlier) AS partner_no FROM (
        SELECT a.sensor_no, b.sensor_no AS earlier
        FROM filled a JOIN filled b ON a.line_no = b.line_no AND a.sensor_no > b.sensor_no
        GROUP BY ALL HAVING abs(corr(a.v, b.v)) > 0.95
    ) GROUP BY sensor_no
)"""

UNITS = f"WITH {_UNITS_CTE} SELECT *, (590 - list_count(readings))::INT AS missing_count FROM units"

SENSOR_STATISTICS = f"""
WITH {_UNITS_CTE}
SELECT 'Sensor_' || sensor_no AS sensor, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
    min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
    quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.95) AS p95,
    max(v) AS max_value
FROM cells GROUP BY sensor_no
"""

MISSING_PROFILE = f"""
WITH {_MISSING_CTE}
SELECT 'Sensor_' || sensor_no AS sensor, missing_count, missing_pct,
    (row_number() OVER (ORDER BY missing_count DESC, sensor_no))::INT AS rank
FROM missing
"""

MISSING_HISTOGRAM = f"""
WITH {_MISSING_CTE}, ranged AS (
    SELECT missing_count - min(missing_count) OVER () AS above,
        max(missing_count) OVER () - min(missing_count) OVER () AS reach,
        100 * min(missing_pct) OVER () - if(reach = 0, 0.5, 0) AS low,
        100 * max(missing_pct) OVER () + if(reach = 0, 0.5, 0) AS high
    FROM missing WHERE missing_count > 0
)
SELECT bin::INT AS bin, low + bin * (high - low) / 30 AS low_pct,
    low + (bin + 1) * (high - low) / 30 AS high_pct,
    (count(*) FILTER (bin = if(reach = 0, 15, least(29, 30 * above // reach))))::INT AS n_sensors,
    count(*)::INT AS n_with_missing
FROM (SELECT *, unnest(range(30)) AS bin FROM ranged) GROUP BY bin, low, high
"""

CLASS_BALANCE = f"""
WITH {_UNITS_CTE}
SELECT scope, station, count(*) FILTER (label = 0) AS n_pass, count(*) FILTER (label = 1) AS n_fail,
    n_pass / nullif(n_fail, 0) AS imbalance_ratio
FROM (
    SELECT 'station' AS scope, station, label FROM units WHERE station IS NOT NULL
    UNION ALL SELECT 'all', 'all', label FROM units
) GROUP BY scope, station
"""

SENSOR_CORRELATIONS = f"""
WITH {_UNITS_CTE}, pairs AS (
    SELECT a.sensor_no::INT AS sensor_a, b.sensor_no::INT AS sensor_b,
        if(b.v IS NULL, NULL, a.v) AS x, if(a.v IS NULL, NULL, b.v) AS y
    FROM cells a JOIN cells b ON a.line_no = b.line_no AND a.sensor_no > b.sensor_no
)
SELECT sensor_a, sensor_b, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y)
        THEN if(abs(corr(x, y)) <= 1e-9, 0, corr(x, y)) END AS r
FROM pairs GROUP BY sensor_a, sensor_b
"""

SENSOR_VERDICTS = f"""
WITH {_PRUNED_CTE}
SELECT 'Sensor_' || sensor_no AS sensor,
    coalesce(fault, if(partner_no IS NULL, 'kept', 'correlated')) AS verdict,
    if(fault IS NULL, middle, NULL) AS fill_value, 'Sensor_' || partner_no AS partner
FROM checked LEFT JOIN partners USING (sensor_no)
"""

CLEANED_UNITS = f"""
WITH {_PRUNED_CTE}
SELECT line_no, label, status, list(v ORDER BY sensor_no) AS features
FROM filled ANTI JOIN partners USING (sensor_no) GROUP BY ALL
"""
