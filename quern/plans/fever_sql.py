"""DuckDB reference queries for the fever screening jobs."""

from quern.plans.shared_sql import cells, is_complete, safe_divide
from quern.sources.tables import (
    ORAL_TEMPERATURE_COLUMNS,
    SCAN_NUMERIC_COLUMNS,
    SKIN_TEMPERATURE_COLUMNS,
)

_CURVES_CTE = f"""
WITH scored AS (
    SELECT column_name AS reading, value AS threshold,
           unnest({ORAL_TEMPERATURE_COLUMNS}) AS target, unnest([aveoralf, aveoralm]) AS degrees
    FROM {cells("thermal_scans", SCAN_NUMERIC_COLUMNS, "aveoralf, aveoralm")}),
ties AS (
    SELECT reading, target, threshold, count_if(degrees >= 37.5) AS ill, count_if(degrees < 37.5) AS well
    FROM scored WHERE {is_complete(["threshold", "degrees"])} GROUP BY ALL),
counted AS (
    SELECT *, (sum(ill) OVER above)::BIGINT AS tp, (sum(well) OVER above)::BIGINT AS fp,
           (sum(ill) OVER own)::BIGINT AS positives, (sum(well) OVER own)::BIGINT AS negatives
    FROM ties
    WINDOW own AS (PARTITION BY reading, target), above AS (PARTITION BY reading, target ORDER BY threshold DESC)),
curves AS (
    SELECT *, {safe_divide("tp", "positives")} AS recall, {safe_divide("fp", "negatives")} AS fpr, tp / (tp + fp) AS "precision"
    FROM counted)
"""

SCORE_CURVES = f"""{_CURVES_CTE}
SELECT threshold, tp, fp, recall, fpr, "precision" FROM curves WHERE reading = 't_max1' AND target = 'aveoralm'
"""

OPERATING_POINTS = f"""{_CURVES_CTE},
points AS (
    (SELECT 'precision' AS goal, * FROM curves WHERE target = 'aveoralm' AND "precision" >= 0.9
     QUALIFY threshold = min(threshold) OVER (PARTITION BY reading))
    UNION ALL
    (SELECT 'recall', * FROM curves WHERE target = 'aveoralm' AND recall >= 0.9
     QUALIFY threshold = max(threshold) OVER (PARTITION BY reading))),
wanted AS (SELECT reading, unnest(['precision', 'recall']) AS goal FROM (SELECT unnest({SKIN_TEMPERATURE_COLUMNS}) AS reading))
SELECT reading, goal, threshold, "precision", recall, fpr FROM wanted LEFT JOIN points USING (reading, goal)
"""

AUC_BY_READING = f"""{_CURVES_CTE},
wanted AS (SELECT reading, unnest({ORAL_TEMPERATURE_COLUMNS}) AS target FROM (SELECT unnest({SCAN_NUMERIC_COLUMNS}) AS reading))
SELECT reading, target, coalesce(max(positives), 0) AS positives, coalesce(max(negatives), 0) AS negatives,
       sum(ill * (negatives - fp + well / 2)) / nullif(max(positives * negatives), 0) AS auc
FROM wanted LEFT JOIN curves USING (reading, target) GROUP BY reading, target
"""

THRESHOLD_METRICS = f"""
WITH rules(rule, degrees) AS (
    VALUES ('above_36.0', 36), ('above_36.5', 36.5), ('above_37.0', 37), ('above_37.5', 37.5),
           ('never', 'inf'::DOUBLE)),
counted AS (
    SELECT rule,
           count(*) FILTER (t_max1 > degrees AND aveoralm >= 37.5) AS tp,
           count(*) FILTER (t_max1 > degrees AND aveoralm < 37.5) AS fp,
           count(*) FILTER (t_max1 <= degrees AND aveoralm < 37.5) AS tn,
           count(*) FILTER (t_max1 <= degrees AND aveoralm >= 37.5) AS fn
    FROM rules LEFT JOIN thermal_scans ON {is_complete(["t_max1", "aveoralm"])} GROUP BY rule)
SELECT *, {safe_divide("tp + tn", "tp + fp + tn + fn")} AS accuracy, {safe_divide("fp + fn", "tp + fp + tn + fn")} AS error_rate,
       {safe_divide("tp", "tp + fp")} AS "precision", {safe_divide("tp", "tp + fn")} AS recall,
       {safe_divide('2 * "precision" * recall', '"precision" + recall')} AS f1
FROM counted
"""

_BANDS_CTE = f"""
WITH banded AS (
    SELECT least(ceil(aveoralm - 35), 5)::INT AS actual, least(ceil(aveoralf - 35), 5)::INT AS predicted, scan_id
    FROM thermal_scans WHERE {is_complete(ORAL_TEMPERATURE_COLUMNS)} AND least(aveoralm, aveoralf) > 35)
"""

BAND_CONFUSION = f"""{_BANDS_CTE},
counted AS (
    SELECT actual, predicted, count(scan_id) AS scans
    FROM (SELECT actual, unnest([1, 2, 3, 4, 5]) AS predicted FROM (SELECT unnest([1, 2, 3, 4, 5]) AS actual))
    LEFT JOIN banded USING (actual, predicted) GROUP BY ALL)
SELECT *, {safe_divide("if(actual = predicted, 0, scans)", "sum(scans) OVER (PARTITION BY actual)")} AS error_share
FROM counted
"""

_METRICS = ['"precision"', "recall", "f1", "specificity", "balanced_accuracy"]
BAND_REPORT = f"""{_BANDS_CTE},
counted AS (
    SELECT band, count(*) AS n, count_if(actual = band) AS support, count_if(predicted = band) AS flagged,
           count_if(actual = band AND predicted = band) AS tp, count_if(actual <> band AND predicted <> band) AS tn
    FROM (SELECT DISTINCT unnest([actual, predicted]) AS band FROM banded), banded GROUP BY band),
bands AS (
    SELECT band::VARCHAR AS band, support::BIGINT AS support, {safe_divide("tp", "flagged")} AS "precision",
           {safe_divide("tp", "support")} AS recall, {safe_divide("2 * tp", "support + flagged")} AS f1,
           {safe_divide("tn", "n - support")} AS specificity, (recall + specificity) / 2 AS balanced_accuracy
    FROM counted),
overall AS (SELECT coalesce(sum(tp / n), 0) AS accuracy, sum(support / n * flagged / n) AS chance FROM counted),
report AS (
    SELECT * FROM bands
    UNION ALL
    SELECT 'macro', coalesce(sum(support), 0)::BIGINT, {", ".join(safe_divide(f"sum({m})", "count(*)") for m in _METRICS)}
    FROM bands
    UNION ALL
    SELECT 'weighted', coalesce(sum(support), 0)::BIGINT,
           {", ".join(safe_divide(f"sum(support * {m})", "sum(support)") for m in _METRICS)}
    FROM bands)
SELECT report.*, accuracy, {safe_divide("accuracy - chance", "1 - chance")} AS kappa FROM report, overall
"""
