"""DuckDB SQL fragments shared by the ``<study>_sql`` modules."""

from __future__ import annotations

from collections.abc import Sequence

# Characters with the Unicode White_Space property, for use inside a regex character class.
WHITESPACE_CHARS = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def nan_to_null(column: str) -> str:
    """Return SQL that casts a column to DOUBLE and replaces NaN and infinite values with NULL."""
    return f"if(isfinite({column}::DOUBLE), {column}::DOUBLE, NULL)"


def is_complete(columns: Sequence[str]) -> str:
    """Return a SQL predicate that checks that all the numeric columns are non-null and finite."""
    return " AND ".join(f"{nan_to_null(name)} IS NOT NULL" for name in columns)


def cells(table: str, columns: Sequence[str], id_columns: str = "*") -> str:
    """Return a subquery that unpivots ``columns`` into ``column_name``, ``place`` (column index) and ``value``."""
    selects = (
        f"SELECT {id_columns}, '{name}' AS column_name, {index} AS place, {nan_to_null(name)} AS value FROM {table}"
        for index, name in enumerate(columns)
    )
    return f"({' UNION ALL '.join(selects)})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return a SQL division that evaluates to 0 if the denominator is zero or either operand is NULL."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def pearson(a: str, b: str) -> str:
    """Return a SQL aggregate for the Pearson correlation, which is NULL if either input is constant."""
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


def lower(text: str) -> str:
    """Return SQL for Unicode lowercasing, including the final sigma and dotted I rules that DuckDB omits."""
    final_sigma = rf"regexp_replace({text}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def content_tokens_sql(documents: str) -> str:
    """Return a subquery that tokenizes, removes stop words and lemmatizes, producing ``(id, place, token)`` rows.

    ``documents`` must have an ``id`` column and a lowercase ``text`` column.
    """
    return f"""(
    SELECT id, place, coalesce(base.lemma, form) AS token
    FROM (SELECT id, unnest(forms) AS form, generate_subscripts(forms, 1) AS place
          FROM (SELECT id, regexp_extract_all(regexp_replace(text, '[^a-z{WHITESPACE_CHARS}]', '', 'g'), '[a-z]+') AS forms
                FROM {documents}))
    LEFT JOIN (SELECT form, lemma FROM lexicon WHERE kind = 'lemma') base USING (form)
    WHERE form NOT IN (SELECT form FROM lexicon WHERE kind = 'stop'))"""


# Computes per-document TF-IDF weights and a naive Bayes model from tokens(id, token) and training(id, positive).
TFIDF_AND_BAYES_CTE = """
counts AS (SELECT id, token AS term, count(*) AS n FROM tokens WHERE length(token) >= 2 GROUP BY ALL),
vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM training)) / (1 + count(*))) + 1 AS idf
    FROM counts JOIN training USING (id) GROUP BY term ORDER BY sum(n) DESC, term LIMIT 5000),
weights AS (
    SELECT id, term, n * idf / sqrt(sum(pow(n * idf, 2)) OVER (PARTITION BY id)) AS weight
    FROM counts JOIN vocabulary USING (term)),
masses AS (
    SELECT term, 1 + sum(if(positive, weight, 0)) AS pro, 1 + sum(if(positive, 0, weight)) AS contra,
           sum(weight) / (SELECT count(*) FROM training) AS mean_weight
    FROM weights JOIN training USING (id) GROUP BY term),
model AS (
    SELECT term, mean_weight, ln(pro / sum(pro) OVER ()) - ln(contra / sum(contra) OVER ()) AS coefficient FROM masses),
posteriors AS (
    SELECT id, 1 / (1 + exp(-coalesce(sum(weight * coefficient), 0))
                        * (SELECT count_if(NOT positive) / count_if(positive) FROM training)) AS probability
    FROM documents LEFT JOIN weights USING (id) LEFT JOIN model USING (term) GROUP BY id)
"""
