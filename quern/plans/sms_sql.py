"""DuckDB reference queries for the SMS jobs with exactly specified results."""

from quern.plans.shared_sql import (
    WHITESPACE_CHARS,
    TFIDF_AND_BAYES_CTE,
    content_tokens_sql,
    lower,
)

_TOKENS_CTE = f"""
WITH documents AS (
    SELECT line_id AS id, {lower("line[instr(line, chr(9)) + 1:]")} AS text
    FROM sms_lines WHERE contains(line, chr(9))),
messages AS (
    SELECT min(line_id) AS id, split_part(line, chr(9), 1) AS label, count(*) AS copies
    FROM sms_lines WHERE contains(line, chr(9)) AND label IN ('ham', 'spam') GROUP BY line),
tokens AS {content_tokens_sql("documents")}
"""

CLEAN_MESSAGES = f"""{_TOKENS_CTE}
SELECT id AS line_id, label, copies, coalesce(string_agg(token, ' ' ORDER BY place), '') AS cleaned
FROM messages LEFT JOIN tokens USING (id) GROUP BY ALL
"""

TOP_WORDS = f"""{_TOKENS_CTE}
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, token))::INT AS rank,
       token AS word, count(*) AS occurrences
FROM messages JOIN tokens USING (id) GROUP BY label, token QUALIFY rank <= 20
"""

SPAM_SCORES = f"""{_TOKENS_CTE},
training AS (SELECT id, label = 'spam' AS positive FROM messages), {TFIDF_AND_BAYES_CTE}
SELECT id AS line_id, probability AS spam_probability, probability > 0.5 AS is_spam FROM posteriors
"""

LINE_FACTS = f"""
SELECT line_id, (instr(line, chr(9)) - 1)::INT AS tab_at, length(message)::INT AS chars,
       upper(replace(message[1:10], 'ß', 'SS')) AS head, len(pieces)::INT AS word_count,
       if(len(pieces) = 0, '', array_to_string(pieces, '_')) AS joined,
       regexp_replace(message, '[0-9]', '#', 'g') AS masked, regexp_matches(message, '[£$]') AS has_price
FROM (SELECT *, line[instr(line, chr(9)) + 1:] AS message, regexp_extract_all(message, '[^{WHITESPACE_CHARS}]+') AS pieces
      FROM sms_lines)
"""
