"""Word counts, lexicon-based text cleaning, and domain extraction from URLs in text.

A lexicon is a table ``(kind, form, lemma)`` whose kinds are ``stop`` (a stop word), ``lemma`` (an inflected word with
its base form) and ``suffix`` (a public host suffix such as ``co.uk``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    lower,
    map_from_arrays,
    max_by,
    nullif,
    posexplode,
    regexp_replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
    zip_with,
)

from quern.functions.arrays import collect_in_order
from quern.functions.columns import ColumnOrName, as_column
from quern.functions.strings import NON_WHITESPACE, WHITESPACE, matches, words
from quern.operators.lookup import Lookup
from quern.operators.ordering import top_k_per_group, top_n_rows
from quern.runtime import repartition_if_small

# Placeholder for any token that contains a digit.
NUMBER_TOKEN = "NOMBER"

_URL_PATTERN = rf"(?i)https?://{NON_WHITESPACE}+|www\.{NON_WHITESPACE}+"
_URL_HOST_PATTERN = rf"(?:https?://(?={NON_WHITESPACE})|(?=www\.{NON_WHITESPACE}))([a-z0-9.-]*){NON_WHITESPACE}*"


def count_words(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Count ``occurrences`` of each lowercased ``word`` after stripping ASCII punctuation. Supports streaming input."""
    normalized = lower(regexp_replace(text_col, r"\p{Punct}+", ""))
    word = when(col("word").rlike("[0-9]"), NUMBER_TOKEN).otherwise(col("word"))
    words_df = df.select(explode(words(normalized)).alias("word"))
    return words_df.groupBy(word.alias("word")).agg(count("*").alias("occurrences"))


def filter_and_cap_counts(
    counts_df: DataFrame, threshold: int = 3, max_count: int = 800
) -> DataFrame:
    """Keep words that occur more than ``threshold`` times and cap their counts at ``max_count``."""
    return counts_df.filter(col("occurrences") > threshold).withColumn(
        "occurrences", least("occurrences", lit(max_count))
    )


def tokenize_alphabetic(text_col: ColumnOrName) -> Column:
    """Split text into lowercase tokens of consecutive Unicode letters."""
    return matches(lower(as_column(text_col)), r"\p{L}+")


def top_words(
    df: DataFrame, tokens_col: ColumnOrName, group_cols: Sequence[str], k: int = 20
) -> DataFrame:
    """Return the ``k`` most frequent array elements per group as ``(*group_cols, rank, word, occurrences)``."""
    words_df = df.select(*group_cols, explode(as_column(tokens_col)).alias("word"))
    counts_df = words_df.groupBy(*group_cols, "word").agg(
        count("*").alias("occurrences")
    )
    return top_k_per_group(
        counts_df, group_cols, [desc("occurrences"), "word"], k
    ).select(*group_cols, "rank", "word", "occurrences")


def top_ngrams(
    df: DataFrame, text_col: str, group_cols: Sequence[str], limits: Mapping[int, int]
) -> DataFrame:
    """Return the ``limits[n]`` most frequent word n-grams per group and length ``n``. N-grams never span documents."""

    def build_ngrams(n: int) -> Column:
        ngrams = col("_words")
        for start in range(2, n + 1):
            next_words = F.slice("_words", start, size("_words"))
            ngrams = zip_with(
                ngrams, next_words, lambda prefix, word: concat(prefix, lit(" "), word)
            )
        return struct(lit(n).alias("n"), ngrams.alias("_grams"))

    tokenized_df = repartition_if_small(df).select(
        *group_cols, matches(lower(text_col), r"[\p{L}\p{N}_]+").alias("_words")
    )
    ngram_arrays_df = tokenized_df.select(
        *group_cols, inline(array(*map(build_ngrams, limits)))
    )
    ngrams_df = ngram_arrays_df.select(
        *group_cols, "n", explode("_grams").alias("ngram")
    ).filter(col("ngram").isNotNull())
    counts_df = ngrams_df.groupBy(*group_cols, "n", "ngram").agg(
        count("*").alias("occurrences")
    )
    ranked_df = top_k_per_group(
        counts_df,
        [*group_cols, "n"],
        [desc("occurrences"), "ngram"],
        max(limits.values()),
    )
    max_rank = map_from_arrays(lit(list(limits)), lit(list(limits.values())))[col("n")]
    return ranked_df.filter(col("rank") <= max_rank).select(
        *group_cols, "n", "rank", "ngram", "occurrences"
    )


@dataclass(frozen=True)
class CleaningOptions:
    """Flags that enable or disable the optional ``TextCleaner`` steps."""

    lowercase: bool = True
    remove_links: bool = True
    remove_stop_words: bool = True
    lemmatize: bool = True


class TextCleaner:
    """Normalizes and tokenizes text into content words.

    Steps, in order: lowercase, remove URLs, strip everything except ASCII letters and whitespace (``don't`` becomes
    ``dont``), tokenize, remove stop words, and lemmatize.
    """

    def __init__(self, lexicon: DataFrame, steps: CleaningOptions = CleaningOptions()):
        self.steps = steps
        enabled_kinds = ["stop"] * steps.remove_stop_words + ["lemma"] * steps.lemmatize
        token = expr(
            "if(bool_or(kind = 'stop'), NULL, coalesce(max(lemma), form)) AS token"
        )
        self.rules = Lookup.of(
            lexicon.filter(col("kind").isin(enabled_kinds)).groupBy("form").agg(token)
        )

    def tokenize(self, df: DataFrame, key_col: str, text_col: str) -> DataFrame:
        """Replace ``text_col`` with a non-null ``tokens`` array that preserves word order and duplicates."""
        normalized = lower(text_col) if self.steps.lowercase else col(text_col)
        if self.steps.remove_links:
            normalized = regexp_replace(normalized, _URL_PATTERN, "")
        raw_tokens = matches(
            regexp_replace(normalized, rf"[^\p{{Alpha}}{WHITESPACE}]+", ""),
            r"\p{Alpha}+",
        )
        return self.rules.translate(
            repartition_if_small(df).withColumn(text_col, raw_tokens),
            key_col,
            text_col,
            "tokens",
        )


def extract_domains(
    df: DataFrame, key_col: str, text_col: str, lexicon: DataFrame
) -> DataFrame:
    """Extract the registrable domain of each URL as a ``(key_col, position, domain)`` row.

    The domain is the longest known public suffix plus the preceding label. URLs are dropped if the host has no known
    suffix or is itself a suffix.
    """
    suffix_lookup = Lookup.of(
        lexicon.filter(col("kind") == "suffix").select(col("form").alias("suffix"))
    )
    max_depth = (
        suffix_lookup.table.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    )
    links_df = df.select(
        key_col,
        posexplode(matches(lower(text_col), _URL_HOST_PATTERN, 1)).alias(
            "position", "host"
        ),
    )
    hosts_df = links_df.withColumn("labels", split(rtrim("host", lit(".")), r"\."))
    depth = col("depth")
    suffix_depths_df = hosts_df.withColumn(
        "depth", explode(sequence(lit(1), least(size("labels"), lit(max_depth))))
    )
    candidates_df = suffix_depths_df.select(
        key_col,
        "position",
        "depth",
        array_join(F.slice("labels", -depth, depth), ".").alias("suffix"),
        nullif(try_element_at("labels", -depth - 1), lit("")).alias("owner"),
    )
    domain = max_by(concat("owner", lit("."), "suffix"), "depth").alias("domain")
    return (
        suffix_lookup.join(candidates_df, ["suffix"])
        .groupBy(key_col, "position")
        .agg(domain)
        .dropna(subset=["domain"])
    )


def with_domains(df: DataFrame, links_df: DataFrame, key_col: str) -> DataFrame:
    """Add a ``domains`` array of each row's ``extract_domains`` results in text order, empty if there are none."""
    domains_df = links_df.groupBy(key_col).agg(
        collect_in_order("position", "domain").alias("domains")
    )
    return df.join(domains_df, key_col, "left").withColumn(
        "domains", coalesce("domains", array())
    )


def top_domains(links_df: DataFrame, key_col: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most linked domains with their ``rank`` and counts of ``links`` and distinct ``documents``."""
    counts_df = links_df.groupBy("domain").agg(
        count("*").alias("links"), count_distinct(key_col).alias("documents")
    )
    return top_n_rows(counts_df, [desc("links"), "domain"], k)
