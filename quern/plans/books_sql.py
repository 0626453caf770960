"""DuckDB reference queries for the book jobs whose results are exactly specified."""

from quern.plans.shared_sql import WHITESPACE_CHARS, lower

WORD_COUNTS = f"""
SELECT if(regexp_matches(piece, '[0-9]'), 'NOMBER', piece) AS word, least(count(*), 800) AS occurrences
FROM (SELECT unnest(regexp_extract_all({lower("regexp_replace(text, '[[:punct:]]', '', 'g')")}, '[^{WHITESPACE_CHARS}]+')) AS piece
      FROM books)
GROUP BY word HAVING count(*) > 3
"""

TFIDF_WEIGHTS = rf"""
WITH counts AS (
    SELECT file_name, term, count(*) AS occurrences
    FROM (SELECT file_name, unnest(regexp_extract_all({lower("text")}, '\pL+')) AS term FROM books) GROUP BY ALL)
SELECT *, occurrences / sum(occurrences) OVER (PARTITION BY file_name)
          * ln((SELECT count(*) FROM books) / count(*) OVER (PARTITION BY term)) AS weight
FROM counts
"""
