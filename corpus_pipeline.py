"""Corpus pipeline: filter toxic text, deduplicate passages and documents, decontaminate, and tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve their input columns. NULL and empty texts are processed like any other, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from quern.llm.bpe import round_trip
from quern.llm.decontamination import drop_contaminated
from quern.llm.jobs import MAX_DISTANCE, RANKS_FILE, SHINGLE_WORDS, TOXICITY_THRESHOLD
from quern.llm.line_dedup import remove_duplicate_chunks
from quern.llm.simhash import drop_near_duplicates
from quern.llm.toxicity import fit_toxicity
from quern.llm.vocabulary import Vocabulary
from quern.runtime import new_temp_path, repartition_if_small
from quern.sources.tables import read_table

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and keep the documents that score below the threshold."""
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.score("text") < TOXICITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, keeping all rows. Recompute ``n_chars`` if present."""
    deduped_df = remove_duplicate_chunks(docs, report=False)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item or a passage from one, including lightly edited copies."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids, decodes_to_text)`` for each document, treating NULL text as empty.

    Encoding holds several copies of a batch outside the JVM heap, so this lowers the session's Arrow batch size from
    Spark's 64 MB default unless it was set explicitly.
    """
    spark.conf.set(_BATCH_BYTES, spark.conf.get(_BATCH_BYTES, "12m"))
    encoded_df = docs.select(
        "doc_id",
        "text",
        round_trip("text", Vocabulary.load(spark, RANKS_FILE)).alias("coded"),
    )
    is_lossless = col("coded.decoded") == coalesce("text", lit("")).cast("binary")
    n_tokens = size("coded.ids").cast("long")
    return encoded_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        "coded.ids",
        is_lossless.alias("decodes_to_text"),
    )


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each to a new Parquet table under ``output_dir`` and reading it back."""
    base_path = output_dir or new_temp_path(spark, "corpus")
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    for name, stage in PIPELINE_STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_path}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_path}/{name}")
    return docs
