"""DuckDB reference queries for the post jobs with exactly specified results."""

from quern.plans.shared_sql import (
    WHITESPACE_CHARS,
    TFIDF_AND_BAYES_CTE,
    content_tokens_sql,
    lower,
)

_URL_PATTERN = rf"https?://[^{WHITESPACE_CHARS}]+|www\.[^{WHITESPACE_CHARS}]+"

_CLEANED_CTE = rf"""
WITH documents AS (
    SELECT DISTINCT rewire_id AS id, split, label_sexist, {lower("coalesce(text, '')")} AS text FROM posts),
training AS (
    SELECT id, label_sexist = 'sexist' AS positive FROM documents
    WHERE split <> 'test' AND label_sexist IN ('sexist', 'not sexist')),
tokens AS {content_tokens_sql(f"(SELECT id, regexp_replace(text, '{_URL_PATTERN}', '', 'g') AS text FROM documents)")},
token_lists AS (
    SELECT id, split, coalesce(list(token ORDER BY place) FILTER (token IS NOT NULL), []) AS tokens
    FROM documents LEFT JOIN tokens USING (id) GROUP BY ALL),
hosts AS (
    SELECT id, generate_subscripts(found, 1) AS place,
           '.' || rtrim(regexp_extract(unnest(found), '^(?:https?://)?([a-z0-9.-]*)', 1), '.') AS host
    FROM (SELECT id, regexp_extract_all(text, '{_URL_PATTERN}') AS found FROM documents)),
links AS (
    SELECT id, place, string_split(host[:-length(suffix) - 2], '.')[-1] || '.' || suffix AS domain
    FROM (SELECT id, place, host, arg_max(form, length(form)) AS suffix
          FROM hosts JOIN lexicon ON kind = 'suffix' AND ends_with(host, '.' || form) GROUP BY ALL)
    WHERE NOT starts_with(domain, '.'))
"""

CLEAN_TEXT = f"""{_CLEANED_CTE}
SELECT id AS rewire_id, split, tokens, coalesce(domains, []) AS domains
FROM token_lists LEFT JOIN (SELECT id, list(domain ORDER BY place) AS domains FROM links GROUP BY id) USING (id)
"""

TOP_DOMAINS = f"""{_CLEANED_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, domain))::INT AS rank, domain, count(*) AS links,
       count(DISTINCT id) AS post_count
FROM links JOIN documents USING (id) WHERE split <> 'test' GROUP BY domain QUALIFY rank <= 10
"""

FEATURE_MATRIX = f"""{_CLEANED_CTE}, {TFIDF_AND_BAYES_CTE}
SELECT id AS rewire_id, 'term' AS kind, term AS feature, weight AS value FROM weights
UNION ALL
SELECT DISTINCT id, 'domain', domain, 1 FROM links WHERE domain IN (SELECT domain FROM links JOIN training USING (id))
"""

NAIVE_BAYES_SCORES = f"""{_CLEANED_CTE}, {TFIDF_AND_BAYES_CTE}
SELECT id AS rewire_id, probability, probability > 0.5 AS flagged, probability > 0.3 AS flagged_for_recall
FROM posteriors JOIN documents USING (id) WHERE split = 'test'
"""

TOKEN_ATTRIBUTIONS = f"""{_CLEANED_CTE}, {TFIDF_AND_BAYES_CTE}
SELECT id AS rewire_id, term, weight, coefficient, coefficient * (weight - mean_weight) AS contribution
FROM weights JOIN model USING (term) JOIN documents USING (id) WHERE split = 'test'
"""

PADDED_SEQUENCES = f"""{_CLEANED_CTE},
word_index AS (
    SELECT token, (row_number() OVER (ORDER BY count(*) DESC, token) + 1)::INT AS number
    FROM tokens JOIN training USING (id) GROUP BY token QUALIFY number < 5000),
width AS (
    SELECT floor(round(quantile_cont(len(tokens), 0.95), 9))::INT AS n FROM token_lists JOIN training USING (id)),
slots AS (
    SELECT id, slot, tokens[slot + greatest(len(tokens) - n, 0)] AS token
    FROM (SELECT *, unnest(range(1, n + 1)) AS slot FROM token_lists, width)),
sequences AS (
    SELECT id, list(if(token IS NULL, 0, coalesce(number, 1)) ORDER BY slot) AS ids,
           list(if(token IS NULL, '', if(number IS NULL, '<OOV>', token)) ORDER BY slot) AS words
    FROM slots LEFT JOIN word_index USING (token) GROUP BY id)
SELECT id AS rewire_id, coalesce(ids, []) AS ids, coalesce(words, []) AS words
FROM documents LEFT JOIN sequences USING (id)
"""

LABEL_BALANCE = """
SELECT split, column_name, value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY split, column_name) AS share
FROM (SELECT split, unnest(['label_sexist', 'label_category']) AS column_name,
             unnest([label_sexist, label_category]) AS value FROM posts)
WHERE value IS NOT NULL GROUP BY split, column_name, value
"""

TEXT_COLUMN_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS present, count(*) - count({name}) AS missing,
               count(DISTINCT {name}) AS distinct_values, min(top) AS top_value, coalesce(min(n), 0) AS top_count
        FROM posts LEFT JOIN (SELECT {name} AS top, count(*) AS n FROM posts WHERE {name} IS NOT NULL
                              GROUP BY top ORDER BY n DESC, top LIMIT 1) ON true"""
    for name in ("rewire_id", "text", "label_sexist", "label_category", "split")
)

TOP_NGRAMS = rf"""
WITH documents AS (
    SELECT DISTINCT rewire_id, label_sexist AS label, regexp_extract_all({lower("text")}, '[\pL\pN_]+') AS words
    FROM posts WHERE split = 'train' AND label_sexist IS NOT NULL),
grams AS (
    SELECT label, 1 AS n, unnest(words) AS ngram FROM documents
    UNION ALL
    SELECT label, 2, unnest(words[:-2]) || ' ' || unnest(words[2:]) FROM documents)
SELECT label, n, (row_number() OVER (PARTITION BY label, n ORDER BY count(*) DESC, ngram))::INT AS rank, ngram,
       count(*) AS occurrences
FROM grams GROUP BY label, n, ngram QUALIFY rank <= if(n = 1, 20, 10)
"""
