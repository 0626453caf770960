"""Jobs that prepare a training corpus by applying this package's operators to full tables.

The input tables are ``documents (doc_id, text)``, ``labels (doc_id, quality, toxic)``, ``benchmark (item_id, text)``
and ``embeddings (vec_id, embedding)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    xxhash64,
)

from quern.llm.bpe import round_trip
from quern.llm.decontamination import MatchConfig, flag_contaminated
from quern.llm.line_dedup import remove_duplicate_chunks
from quern.llm.merging import count_tokens, packed_tokens
from quern.llm.quality import fit_quality
from quern.llm.search import quantize, top_k_search
from quern.llm.sharding import assign_shards
from quern.llm.simhash import find_near_duplicates
from quern.llm.token_shards import read_token_shards, write_token_shards
from quern.llm.toxicity import fit_toxicity
from quern.llm.vocabulary import Vocabulary
from quern.runtime import new_temp_path, repartition_if_small
from quern.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def similar_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors by quantized inner product for each id divisible by ``query_every``."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k_search(
        vectors_df.filter(col("vec_id") % query_every == 0), vectors_df, k
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score every document for toxicity. One third is excluded from training and marked ``held_out`` for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _predictions(docs, held_out, model.score("text"), threshold)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score every document for quality. One fifth is excluded from training and marked ``held_out`` for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _predictions(docs, held_out, model.score("text"), threshold)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents with more than ``limit`` tokens."""
    token_count = count_tokens(
        "text", Vocabulary.load(spark, TOKENIZER_FILE, tokenizer_dir)
    )
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    counts_df = docs.select(
        "doc_id",
        octet_length(_text_as_bytes()).cast("long").alias("n_bytes"),
        token_count.alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of the token ids and the decoded bytes."""
    round_trip_expr = round_trip(
        "text", Vocabulary.load(spark, RANKS_FILE, tokenizer_dir), packed=True
    )
    round_trip_df = repartition_if_small(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", round_trip_expr.alias("both"))
    return round_trip_df.select(
        "doc_id",
        expr("octet_length(both.ids) DIV 4").alias("n_tokens"),
        sha2("both.ids", 256).alias("ids_sha256"),
        sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and a slot, co-locating identical texts where capacity allows.

    Shard row counts differ by at most one, and the ``law`` column identifies this balancing guarantee. ``grown_shard``
    is NULL because it requires assignment by id alone, whereas this assignment also depends on shard load.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(_text_as_bytes()).cast("long") + 1).alias("size"),
        crc32(_text_as_bytes()).alias("text_crc32"),
        xxhash64(_text_as_bytes()).alias("digest"),
    )
    balance_rule = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    assigned_df = assign_shards(docs, "digest", shards, order_by="doc_id")
    return assigned_df.select(
        "doc_id", "size", "text_crc32", balance_rule, "shard", "slot", grown_shard
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its connected component of near duplicates."""
    groups_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def training_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sequence_length: int = 2_048,
    shard_sequences: int = 4_096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token sequences to the new directory ``output`` and list the shard contents."""
    vocabulary = Vocabulary.load(spark, RANKS_FILE, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", packed_tokens("text", vocabulary).alias("tokens")
    )
    output_dir = output or new_temp_path(spark, "token-shards")
    layout = {"sequence_length": sequence_length, "shard_sequences": shard_sequences}
    write_token_shards(docs, output_dir, vocabulary.first_free_id, **layout)
    return (
        read_token_shards(spark, output_dir)
        .withColumn("tokens_sha256", sha2("tokens", 256))
        .drop("tokens")
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, edit_rate: float = MatchConfig.edit_rate
) -> DataFrame:
    """Flag documents that contain all or part of a benchmark item, and report the closest match and its span."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged_df = flag_contaminated(docs, benchmark, MatchConfig(edit_rate))
    return flagged_df.select("doc_id", "contaminated", "matched_items", "match.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report the number of lines removed per document."""
    return remove_duplicate_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _text_as_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
