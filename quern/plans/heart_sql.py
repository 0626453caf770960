"""DuckDB reference queries for the heart disease jobs that have exact expected results."""

from quern.plans.shared_sql import cells, is_complete, nan_to_null
from quern.sources.tables import HEART_FEATURES

PATIENT_STATUS = f"""
SELECT patient_id,
       CASE WHEN age IS NULL THEN 'no_features' WHEN num IS NULL THEN 'no_target'
            WHEN {is_complete(["ca", "thal"])} THEN 'clean' ELSE 'incomplete' END AS status,
       {", ".join(HEART_FEATURES[:-2])}, {nan_to_null("ca")} AS ca, {nan_to_null("thal")} AS thal, num
FROM heart_features FULL JOIN (SELECT DISTINCT * FROM heart_targets) USING (patient_id)
"""

ZSCORE_OUTLIERS = f"""
WITH patients AS (SELECT * FROM ({PATIENT_STATUS}) WHERE status = 'clean'),
scored AS (
    SELECT patient_id, column_name, value, (value - avg(value) OVER own) / nullif(stddev_pop(value) OVER own, 0) AS z
    FROM {cells("patients", [*HEART_FEATURES, "num"])} WINDOW own AS (PARTITION BY column_name))
SELECT *, (count(*) OVER (PARTITION BY patient_id))::INT AS outlier_cells FROM scored WHERE abs(z) > 2.5
"""
