"""DuckDB reference queries for the weather and station jobs."""

from quern.plans.shared_sql import WHITESPACE_CHARS, cells, pearson


def _parse_numeric_field(position: int) -> str:
    pattern = rf"^[{WHITESPACE_CHARS}]*([+-]?[0-9]+(\.[0-9]+)?)[{WHITESPACE_CHARS}]*$"
    return f"nullif(regexp_extract(fields[{position + 1}], '{pattern}', 1), '')::DOUBLE"


_PARSED_CTE = f"""
WITH parsed AS (
    SELECT station_id, fields[2] AS day, fields[3] AS clock, {_parse_numeric_field(8)} AS dry_bulb, {_parse_numeric_field(9)} AS dew_point,
           {_parse_numeric_field(11)} AS humidity, {_parse_numeric_field(12)} AS wind_speed
    FROM (SELECT station_id, string_split(line, ',') AS fields FROM weather_lines)),
timed AS (
    SELECT station_id, try_strptime(day, '%Y%m%d')::DATE AS day,
           try_cast(clock[1:2] AS INT) * 60 + try_cast(clock[3:4] AS INT) AS minute_of_day,
           dry_bulb, dew_point, humidity, wind_speed
    FROM parsed
    WHERE regexp_full_match(parsed.day, '[0-9]{{8}}') AND year(try_strptime(parsed.day, '%Y%m%d')) > 0
      AND regexp_full_match(clock, '([01][0-9]|2[0-3])[0-5][0-9]'))
"""

OBSERVATIONS = (
    _PARSED_CTE
    + "SELECT * FROM timed WHERE coalesce(dry_bulb, dew_point, humidity, wind_speed) IS NOT NULL"
)

DAILY_WIND_RANGE = f"""{_PARSED_CTE}
SELECT day, count(*) AS readings, max(wind_speed) - min(wind_speed) AS wind_range
FROM parsed WHERE wind_speed IS NOT NULL GROUP BY day
"""

DAILY_MIN_HUMIDITY = f"""{_PARSED_CTE}
SELECT day, count(*) AS readings, min(humidity) AS min_humidity FROM parsed WHERE humidity IS NOT NULL GROUP BY day
"""

DAILY_DEW_POINT = f"""{_PARSED_CTE}
SELECT day, count(*) AS readings, avg(dew_point) AS dew_mean, var_pop(dew_point) AS dew_variance
FROM parsed WHERE dew_point IS NOT NULL GROUP BY day
"""

DAILY_STATISTICS = f"""{_PARSED_CTE}
SELECT day, count(*) AS readings, max(wind_speed) - min(wind_speed) AS wind_range, min(humidity) AS min_humidity,
       avg(dew_point) AS dew_mean, var_pop(dew_point) AS dew_variance
FROM parsed WHERE coalesce(wind_speed, humidity, dew_point) IS NOT NULL GROUP BY day
"""

_CORRELATED = ["humidity", "wind_speed", "dry_bulb"]
MONTHLY_CORRELATION = _PARSED_CTE + " UNION ALL ".join(
    f"""SELECT day[1:6] AS month, '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS readings,
               if({a == b}, 1, coalesce({pearson(a, b)}, 0)) AS r
        FROM parsed WHERE humidity + wind_speed + dry_bulb IS NOT NULL GROUP BY month"""
    for a in _CORRELATED
    for b in _CORRELATED
)

MEASURE_RANGES = f"""{_PARSED_CTE}
SELECT station_id, column_name AS measure, count(*) AS readings, max(value) - min(value) AS value_range
FROM {cells("parsed", ["dry_bulb", "dew_point", "humidity", "wind_speed"])} WHERE value IS NOT NULL GROUP BY ALL
"""

EVERY_TENTH_LINE = """
SELECT position, if(position <= 6 * n // 7, 'train', 'test') AS split, station_id, line
FROM (SELECT *, row_number() OVER (ORDER BY received_at, station_id, line NULLS FIRST) AS position,
             count(*) OVER () AS n
      FROM weather_lines)
WHERE position % 10 = 1
"""

TEMPERATURE_EXAMPLES = f"""{_PARSED_CTE},
scaled AS (
    SELECT *, coalesce(2 * (dry_bulb - min(dry_bulb) OVER own)
                         / nullif(max(dry_bulb) OVER own - min(dry_bulb) OVER own, 0) - 1, 0) AS target
    FROM timed WHERE dry_bulb IS NOT NULL WINDOW own AS (PARTITION BY station_id))
SELECT station_id, row_number() OVER series AS position, target,
       list_reverse(list(target) OVER (series ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)) AS lags
FROM scaled WINDOW series AS (PARTITION BY station_id ORDER BY day, minute_of_day, dry_bulb)
QUALIFY position > 10
"""
