"""DuckDB reference queries for the housing jobs that have exact expected results."""

from quern.plans.shared_sql import cells, is_complete, nan_to_null, safe_divide
from quern.sources.tables import HOUSING_FEATURES

_UNPIVOTED = cells(
    "districts", [*HOUSING_FEATURES, "median_house_value"], "district_id"
)


def _bin_index(value: str, low: str, high: str) -> str:
    return f"least(floor({safe_divide(f'50 * ({value} - {low})', f'{high} - {low}')} + 1e-9), 49)::INT"


SUMMARY = f"""
SELECT column_name, count(value) AS n, sum(value) AS total, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS minimum, quantile_cont(value, 0.25) AS q1, median(value) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS maximum, max(value) - min(value) AS value_range
FROM {_UNPIVOTED} GROUP BY column_name
"""

HISTOGRAMS = f"""
WITH known AS (
    SELECT *, min(value) OVER own AS low, max(value) OVER own AS high, {_bin_index("value", "low", "high")} AS bin
    FROM {_UNPIVOTED} WHERE value IS NOT NULL WINDOW own AS (PARTITION BY column_name)),
bins AS (SELECT *, unnest(range(50))::INT AS bin FROM (SELECT DISTINCT column_name, low, high FROM known))
SELECT column_name, bin, low + bin * (high - low) / 50 AS lower_edge, low + (bin + 1) * (high - low) / 50 AS upper_edge,
       count(value) AS n
FROM bins LEFT JOIN known USING (column_name, low, high, bin) GROUP BY ALL
"""

DENSITY_GRID = f"""
SELECT cell_x, cell_y, count(*) AS district_count, sum({nan_to_null("population")}) AS population,
       avg({nan_to_null("median_house_value")}) AS mean_value
FROM (SELECT *, {_bin_index("longitude", "min(longitude) OVER ()", "max(longitude) OVER ()")} AS cell_x,
                {_bin_index("latitude", "min(latitude) OVER ()", "max(latitude) OVER ()")} AS cell_y
      FROM districts WHERE {is_complete(["longitude", "latitude"])})
GROUP BY cell_x, cell_y
"""

MOST_CROWDED = f"""
SELECT (row_number() OVER (ORDER BY population / households DESC, district_id))::INT AS rank, district_id,
       ocean_proximity AS place, population / households AS people_per_household,
       {nan_to_null("total_bedrooms")} / nullif({nan_to_null("total_rooms")}, 0) AS bedrooms_per_room
FROM districts WHERE {is_complete(["population", "households"])} AND households > 0 QUALIFY rank <= 100
"""

_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({nan_to_null(name)}, median({nan_to_null(name)}) OVER ()) AS {name}"
    for name in HOUSING_FEATURES
)
PREPARED_FEATURES = f"""
WITH derived AS (
    SELECT *, total_rooms / nullif(households, 0) AS rooms, population / nullif(households, 0) AS people,
           total_bedrooms / nullif(total_rooms, 0) AS bedrooms
    FROM (SELECT district_id, ocean_proximity, {_IMPUTED_COLUMNS} FROM districts)),
scaled AS (
    SELECT *, {safe_divide("value - avg(value) OVER own", "stddev_pop(value) OVER own")} AS z
    FROM {cells("derived", [*HOUSING_FEATURES, "rooms", "people", "bedrooms"], "district_id, ocean_proximity")}
    WINDOW own AS (PARTITION BY column_name)),
known AS (SELECT coalesce(list_sort(list_distinct(list(ocean_proximity))), []) AS levels FROM districts)
SELECT district_id, numbers || [(level IS NOT DISTINCT FROM ocean_proximity)::DOUBLE FOR level IN levels] AS features,
       list_position(levels, ocean_proximity) - 1 AS proximity_code
FROM (SELECT district_id, ocean_proximity, list(z ORDER BY place) AS numbers FROM scaled GROUP BY ALL), known
"""
