"""DuckDB reference query for the health questionnaire's column profile."""

from quern.plans.diabetes import DATA_DICTIONARY, RESPONDENT, TABLE
from quern.plans.shared_sql import cells

_DATA_DICTIONARY_VALUES = ", ".join(
    f"('{name}', '{kind}', '{description}')"
    for name, (kind, description) in DATA_DICTIONARY.items()
)

COLUMN_PROFILE = f"""
SELECT column_name, kind, description, count(value) AS present, count({RESPONDENT}) - count(value) AS missing,
       avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS minimum, max(value) AS maximum
FROM (VALUES {_DATA_DICTIONARY_VALUES}) AS entries(column_name, kind, description)
LEFT JOIN {cells(TABLE, list(DATA_DICTIONARY), RESPONDENT)} USING (column_name)
GROUP BY ALL
"""
