"""Shared helpers for corpus operators: document keys and sampling of labelled examples."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from quern.functions.columns import as_column
from quern.functions.draws import row_hash
from quern.operators.lookup import Lookup
from quern.runtime import materialize_with_totals, union_all


def document_key(key: str, text: str) -> Column:
    """Build a composite key from a document's id and a hash of its text.

    As a join key it is null-safe and distinguishes different texts with the same id, so it is never a hot key.
    """
    return struct(as_column(key).alias("id"), xxhash64(as_column(text)).alias("digest"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_document_results(
    docs: DataFrame,
    results: Lookup,
    key: str,
    text: str,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join per-document results to ``docs`` and set the columns returned by ``build_columns(result)``.

    ``results`` has one ``(document, result)`` row per ``document_key``. The result is NULL for unmatched documents.
    """
    document_col = unique_column_name(docs, "document")
    result_col = unique_column_name(docs, "finding")
    lookup = replace(results, table=results.table.toDF(document_col, result_col))
    joined_df = lookup.join(
        docs.withColumn(document_col, document_key(key, text)),
        [document_col],
        "left",
        even_keys=True,
    )
    return joined_df.withColumns(dict(build_columns(col(result_col)))).drop(
        document_col, result_col
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_per_class: int,
    seed: int,
    key: str,
    text: str,
) -> tuple[DataFrame, list[int]]:
    """Return a materialized stratified sample ``(text, label)`` and its row counts for labels 0 and 1.

    At most ``max_per_class`` documents are sampled per label. Ids are sampled before texts are joined to avoid
    shuffling the corpus. Duplicate texts count once. Other labels, NULL ids and NULL texts are excluded.
    """
    labels_df = labels.select(
        as_column(key).alias("id"), as_column(label).try_cast("int").alias("label")
    )
    texts_df = docs.select(as_column(key).alias("id"), as_column(text).alias("text"))
    labels_df = labels_df.distinct().join(
        texts_df.select("id").distinct(), "id", "left_semi"
    )
    sort_keys = [row_hash("labelled", seed, "id"), "id"]
    sampled_ids_df = union_all(
        labels_df.filter(col("label") == value).orderBy(*sort_keys).limit(max_per_class)
        for value in (0, 1)
    )
    joined_df = texts_df.filter(col("text").isNotNull()).join(
        broadcast(sampled_ids_df), "id"
    )
    sample_df = (
        joined_df.select("text", "label")
        .distinct()
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    sample_df, totals = materialize_with_totals(sample_df, positives=col("label"))
    return sample_df, [totals["rows"] - totals["positives"], totals["positives"]]
