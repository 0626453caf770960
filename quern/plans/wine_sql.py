"""DuckDB reference queries for the wine jobs whose results are exactly specified."""

from quern.plans.shared_sql import cells, is_complete, pearson
from quern.plans.wine import NUMERIC_COLUMNS
from quern.sources.tables import WINE_FEATURES

_UNPIVOTED = cells("wine_samples", NUMERIC_COLUMNS, "sample_id, color")


def _iqr_bounds_subquery(partition_by: str) -> str:
    return f"""(
    SELECT *, quantile_cont(value, 0.25) OVER own AS q1, quantile_cont(value, 0.75) OVER own AS q3,
           value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM {_UNPIVOTED} WHERE value IS NOT NULL WINDOW own AS (PARTITION BY {partition_by}))"""


COLOR_MEANS = f"""
SELECT color, column_name, count(*) AS samples, avg(value) AS mean
FROM {cells("wine_samples", NUMERIC_COLUMNS)} WHERE {is_complete(NUMERIC_COLUMNS)} GROUP BY ALL
"""

IQR_FILTERED_SAMPLES = f"""
SELECT * FROM wine_samples WHERE sample_id IN (
    SELECT sample_id FROM {_iqr_bounds_subquery("column_name")} GROUP BY sample_id HAVING count_if(inside) = {len(NUMERIC_COLUMNS)})
"""

BOX_SUMMARY = f"""
SELECT color, column_name, count(*) AS n, q1, median(value) AS median, q3, min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS outliers
FROM {_iqr_bounds_subquery("color, column_name")} GROUP BY color, column_name, q1, q3
"""

CORRELATIONS_BY_COLOR = f"""
WITH known AS (SELECT *, unnest([color, 'all']) AS scope FROM {_UNPIVOTED} WHERE value IS NOT NULL),
pairs AS (
    SELECT scope, a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
           {pearson("a.value", "b.value")} AS r
    FROM known a JOIN known b USING (sample_id, scope) GROUP BY ALL),
wanted AS (
    SELECT * FROM (SELECT unnest(['red', 'white', 'all']) AS scope), (SELECT unnest({NUMERIC_COLUMNS}) AS column_a),
                  (SELECT unnest({NUMERIC_COLUMNS}) AS column_b))
SELECT scope, column_a, column_b, coalesce(n, 0) AS n, r FROM wanted LEFT JOIN pairs USING (scope, column_a, column_b)
"""

TREND_LINES = f"""
WITH known AS (SELECT * FROM {cells("wine_samples", WINE_FEATURES, "quality")} WHERE value + quality IS NOT NULL)
SELECT measure, count(value) AS n, if(min(value) < max(value), regr_slope(quality, value), NULL) AS slope,
       if(min(value) < max(value), regr_intercept(quality, value), NULL) AS intercept,
       pow({pearson("value", "quality")}, 2) AS r2
FROM (SELECT unnest({WINE_FEATURES}) AS measure) LEFT JOIN known ON measure = column_name GROUP BY measure
"""
