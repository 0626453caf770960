"""DuckDB reference queries for the thermal scan jobs with exactly specified results."""

from quern.plans.shared_sql import cells, is_complete, pearson, nan_to_null, safe_divide
from quern.sources.tables import (
    ORAL_TEMPERATURE_COLUMNS,
    SCAN_NUMERIC_COLUMNS,
    SKIN_TEMPERATURE_COLUMNS,
)

_FEATURES_CTE = f"""
WITH scans AS (
    SELECT *, [age, ethnicity, gender] AS categories FROM thermal_scans
    WHERE age || ethnicity || gender IS NOT NULL AND {is_complete(SCAN_NUMERIC_COLUMNS + ORAL_TEMPERATURE_COLUMNS)}),
levels AS (
    SELECT * FROM (SELECT DISTINCT unnest([1, 2, 3]) AS place, unnest(categories) AS level FROM scans)
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY level) > 1),
entries AS (
    SELECT scan_id, place, ['age', 'ethnicity', 'gender'][place] || '=' || level AS feature,
           (categories[place] = level)::DOUBLE AS value
    FROM scans, levels
    UNION ALL
    SELECT scan_id, place + 4, column_name, {safe_divide("value - avg(value) OVER own", "stddev_pop(value) OVER own")}
    FROM {cells("scans", SCAN_NUMERIC_COLUMNS, "scan_id")} WINDOW own AS (PARTITION BY column_name))
"""

FEATURE_TABLE = f"""{_FEATURES_CTE}
SELECT scan_id, list(value ORDER BY place, feature) AS features, aveoralf, aveoralm
FROM entries JOIN scans USING (scan_id) GROUP BY ALL
"""

EARLIER_CORRELATIONS = f"""{_FEATURES_CTE},
pairs AS (
    SELECT a.feature, {pearson("a.value", "b.value")} AS r
    FROM entries a LEFT JOIN entries b ON a.scan_id = b.scan_id AND (b.place, b.feature) < (a.place, a.feature)
    GROUP BY a.feature, b.feature)
SELECT feature, max(r) AS highest_r, min(r) AS lowest_r,
       feature IN ('t_max1', 't_or_max1') OR coalesce(max(r) <= 0.88 AND min(r) >= -0.12, true) AS kept,
       coalesce(max(abs(r)) <= 0.85, true) AS kept_absolute
FROM pairs GROUP BY feature
"""

ROW_STATISTICS = f"""
SELECT scan_id, unnest(['minimum', 'mean', 'range']) AS statistic, count(value)::INT AS present,
       unnest([min(value), avg(value), max(value) - min(value)]) AS value
FROM {cells("thermal_scans", SKIN_TEMPERATURE_COLUMNS, "scan_id")} GROUP BY scan_id
"""

MATH_TRANSFORMS = f"""
SELECT scan_id, round_even(x, 0) AS rounded, floor(x / -2) AS quotient, x + 2 * floor(x / -2) AS remainder,
       CASE WHEN x >= 0 THEN sqrt(x) END AS root, CASE WHEN x > 0 THEN ln(x) END AS logarithm,
       sign(x)::INT AS step, 1 / (1 + exp(-x)) AS sigmoid, tanh(x) AS tanh,
       if(x <= 0, 0, x) AS relu, if(x > 0, x, 0.01 * x) AS leaky_relu, if(x > 0, x, exp(x) - 1) AS elu,
       1.0507009874 * if(x > 0, x, 1.6732632424 * (exp(x) - 1)) AS selu
FROM (SELECT scan_id, {nan_to_null("t_atm")} - 24 AS x FROM thermal_scans)
"""
