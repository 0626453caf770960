"""Brute-force DuckDB reference query for leave-one-out k-NN regression of crime rate."""

from quern.plans.shared_sql import is_complete

LEAVE_ONE_OUT_ERRORS = f"""
WITH used AS (SELECT district_id, crim, rm, rad FROM districts WHERE {is_complete(["crim", "rm", "rad"])}),
nearest AS (
    SELECT a.crim, arg_min(b.crim, (round(pow(a.rm - b.rm, 2) + pow(a.rad - b.rad, 2), 9), b.district_id), 3) AS others
    FROM used a JOIN used b ON a.district_id <> b.district_id GROUP BY a.district_id, a.crim)
SELECT k, (SELECT count(*) FROM used) AS n, sum(pow(list_avg(others[:k]) - crim, 2)) AS press,
       1 - press / nullif(count(*) * var_pop(crim), 0) AS predictive_r2
FROM (SELECT unnest([1, 2, 3]) AS k) LEFT JOIN nearest ON len(others) >= k GROUP BY k
"""
