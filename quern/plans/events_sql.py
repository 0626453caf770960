"""DuckDB reference queries for the event jobs."""

COUNT_MAPS = """
SELECT user_id, map(sorted_types, sorted_counts) AS counts, sorted_types, sorted_counts, clicks, has_error
FROM (SELECT user_id, list(event_type ORDER BY event_type) AS sorted_types,
             list(n ORDER BY event_type) AS sorted_counts,
             max(n) FILTER (event_type = 'click') AS clicks, bool_or(event_type = 'error') AS has_error
      FROM (SELECT user_id, event_type, count(*) AS n FROM events
            WHERE user_id IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL)
      GROUP BY user_id)
"""

CLICKS_WITH_VIEWS = """
WITH daily AS (
    SELECT event_type, user_id, ts::DATE AS day, count(*) AS n, sum(value) AS total
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value) GROUP BY ALL)
SELECT user_id, day, a.n + b.n AS n_sum, a.n * b.n AS n_product,
       a.total + b.total AS total_sum, a.total * b.total AS total_product
FROM (SELECT * FROM daily WHERE event_type = 'click') a
FULL JOIN (SELECT * FROM daily WHERE event_type = 'view') b USING (user_id, day)
"""
