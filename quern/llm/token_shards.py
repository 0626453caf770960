"""Pre-shuffled shards of token ids, written in training order so that a trainer can read them sequentially.

Documents are concatenated in id order, each followed by an end token, and split into fixed-length sequences.
A keyed permutation assigns each sequence a slot. Slot ``s`` is stored in shard ``s // shard_sequences`` at byte offset
``s % shard_sequences * stride``, so an interrupted run can resume with a single seek.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    octet_length,
    spark_partition_id,
)

from quern.functions.columns import as_column
from quern.functions.draws import SEED
from quern.llm.documents import document_key
from quern.llm.feistel import FeistelPermutation
from quern.llm.ragged import RaggedArray, run_starts
from quern.models.matrices import expand_ranges, to_numpy
from quern.operators.lookup import Lookup
from quern.operators.ordering import add_running_totals
from quern.runtime import (
    cached,
    create_local_df,
    materialize_with_totals,
    ship_package,
    get_parallelism,
)
from quern.sources.storage import (
    get_arrow_fs_and_path,
    qualify_path,
    list_directory,
    read_bytes,
    write_bytes,
)

_MANIFEST_FILE = "manifest.json"
_BYTES_PER_READ = 2**22


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read a shard directory. Tokens are little-endian unsigned integers."""

    tokens: int
    token_bytes: int
    end_id: int
    sequence_length: int
    shard_sequences: int
    seed: int

    @classmethod
    def read(cls, spark: SparkSession, directory: str) -> Manifest:
        """Read a directory's manifest. It is written last, so its presence marks the output as complete."""
        return cls(**json.loads(read_bytes(spark, f"{directory}/{_MANIFEST_FILE}")))

    @property
    def sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence index to its slot."""
        return FeistelPermutation(self.sequences, self.seed)


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def write_token_shards(
    docs: DataFrame,
    directory: str,
    end_id: int,
    token_bytes: int = 2,
    sequence_length: int = 2_048,
    shard_sequences: int = 4_096,
    seed: int = SEED,
    key: str = "doc_id",
    tokens: str = "tokens",
) -> Manifest:
    """Write ``tokens``, in ``packed_tokens`` format, as shards in a new directory accessible to all executors.

    The output depends only on the rows and parameters, and each file is written atomically, so failed tasks are safe
    to retry. Tokens are read twice, to compute lengths and to write them; partitions that do not fit in memory are
    recomputed. Input that is range-partitioned by id needs one shuffle regardless of size. If the ids are unclustered
    and too numerous to broadcast, joining tokens to their offsets takes a second shuffle.

    A document with NULL or empty tokens produces only the end token, which also pads the last sequence. Long documents
    span sequences. NULL ids sort first, rows are deduplicated on id and tokens, other columns are ignored, and empty
    input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    if list_directory(spark, directory):
        raise FileExistsError(f"{directory} is not empty.")
    ship_package(spark)
    end_token = end_id.to_bytes(token_bytes, "little")
    terminated_tokens = concat(coalesce(as_column(tokens), lit(b"")), lit(end_token))
    df = docs.select(
        as_column(key).alias("id"), explode(array(terminated_tokens)).alias("tokens")
    )
    df = df.select(
        document_key("id", "tokens").alias("document"), "tokens"
    ).sortWithinPartitions("document")

    # Caching also keeps the partitioning stable; Spark would replan it if the cluster were resized between passes.
    with cached(df, StorageLevel.MEMORY_ONLY):
        with_offsets_df, total_bytes = _with_start_offsets(df)
        manifest = Manifest(
            total_bytes // token_bytes,
            token_bytes,
            end_id,
            sequence_length,
            shard_sequences,
            seed,
        )
        if padding := end_token * (-manifest.tokens % sequence_length):
            with_offsets_df = with_offsets_df.union(
                create_local_df(spark, [(total_bytes, padding)], with_offsets_df.schema)
            )
        if manifest.sequences:
            _write_in_slot_order(
                with_offsets_df, manifest, qualify_path(spark, directory)
            )
    write_bytes(
        spark,
        f"{directory}/{_MANIFEST_FILE}",
        json.dumps(asdict(manifest), indent=2).encode(),
    )
    return manifest


def read_token_shards(
    spark: SparkSession, directory: str, first_slot: int = 0
) -> DataFrame:
    """Read sequences starting at ``first_slot`` as ``(slot, shard, byte_offset, sequence, n_tokens, tokens)``.

    ``sequence`` is the index before shuffling, and ``n_tokens`` excludes padding.
    """
    ship_package(spark)
    manifest = Manifest.read(spark, directory)
    shards_df = spark.range(
        first_slot // manifest.shard_sequences,
        manifest.shards,
        numPartitions=get_parallelism(spark),
    )
    read_partition = partial(
        _read_shards, manifest, qualify_path(spark, directory), first_slot
    )
    sequence_length = manifest.sequence_length
    return shards_df.mapInArrow(
        read_partition, "slot long, sequence long, tokens binary"
    ).select(
        "slot",
        floor(col("slot") / manifest.shard_sequences).alias("shard"),
        (col("slot") % manifest.shard_sequences * manifest.stride).alias("byte_offset"),
        "sequence",
        least(
            manifest.tokens - col("sequence") * sequence_length, lit(sequence_length)
        ).alias("n_tokens"),
        "tokens",
    )


def _with_start_offsets(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(start, tokens)`` rows and the deduplicated size in bytes. ``df`` must be sorted within partitions.

    ``start`` is the byte offset in the concatenated documents. It may be NULL for a document that directly follows the
    previous row, so only the first document of each contiguous run needs an offset lookup.
    """
    row_sizes_df = df.select(
        "document",
        spark_partition_id().alias("source"),
        octet_length("tokens").alias("bytes"),
    )
    sizes_df = row_sizes_df.groupBy("document", "bytes").agg(
        F.min("source").alias("source"), count("*").alias("copies")
    )
    starts_df = add_running_totals(sizes_df, ["document"], ["bytes"]).selectExpr(
        *sizes_df.columns, "bytes_so_far - bytes AS start"
    )
    offsets_df, totals = materialize_with_totals(starts_df, bytes=col("bytes"))

    previous_stop = lag(col("start") + col("bytes")).over(
        Window.partitionBy("source").orderBy("start")
    )
    runs_df = offsets_df.withColumn(
        "continues", previous_stop.eqNullSafe(col("start")) & (col("copies") == 1)
    )
    lookup = Lookup.of(runs_df.filter("NOT continues").select("document", "start"))
    joined_df = (
        lookup.join(df, ["document"], "left")
        if lookup.small
        else df.join(offsets_df.hint("merge"), "document")
    )
    return joined_df.select("start", "tokens"), totals["bytes"]


def _write_in_slot_order(df: DataFrame, manifest: Manifest, uri: str) -> None:
    chunks_df = df.mapInArrow(
        partial(_split_at_sequence_boundaries, manifest), "address long, piece binary"
    )
    # Slots are dense, so balanced, shard-aligned partition ranges are known up front without a sampling pass.
    num_partitions = min(manifest.shards, get_parallelism(df.sparkSession))
    partition_id = expr(
        f"address DIV {manifest.shard_sequences * manifest.stride} * {num_partitions} DIV {manifest.shards}"
    )
    sorted_df = chunks_df.repartitionById(
        num_partitions, partition_id.cast("int")
    ).sortWithinPartitions("address")
    bytes_written = (
        sorted_df.mapInArrow(partial(_write_shards, manifest, uri), "bytes long")
        .agg(F.sum("bytes"))
        .first()[0]
    )
    if bytes_written != manifest.sequences * manifest.stride:
        raise RuntimeError(
            "The documents changed while their shards were being written."
        )


def _split_at_sequence_boundaries(
    manifest: Manifest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and assign each chunk its byte address in the shuffled output."""
    stride = manifest.stride
    for starts, content in _fill_start_offsets(batches):
        chunk_counts = (starts + content.lengths - 1) // stride - starts // stride + 1
        sequences = expand_ranges(starts // stride, chunk_counts)
        doc_indices = np.repeat(np.arange(len(starts)), chunk_counts)
        splits = np.maximum(sequences * stride, starts[doc_indices])
        chunks = RaggedArray(
            content.values,
            np.append(
                content.offsets[doc_indices] + splits - starts[doc_indices],
                len(content.values),
            ),
        )
        addresses = manifest.order.forward(sequences) * stride + splits % stride
        yield pa.record_batch({"address": addresses, "piece": chunks.to_binary()})


def _fill_start_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """Yield document offsets and bytes, deduplicated per batch. A NULL ``start`` becomes the previous row's end offset."""
    previous_stop = 0
    for batch in filter(len, batches):
        content = RaggedArray.of_bytes(batch["tokens"])
        has_start = to_numpy(batch["start"].is_valid())
        local_offsets = content.offsets[:-1]
        shifts = np.append(
            previous_stop,
            to_numpy(batch["start"].drop_null()) - local_offsets[has_start],
        )
        starts = local_offsets + shifts[np.cumsum(has_start)]
        previous_stop = shifts[-1] + len(content.values)
        unique_starts, first_indices = np.unique(starts, return_index=True)
        if len(first_indices) < len(batch):
            starts = unique_starts
            content = RaggedArray.of_bytes(batch["tokens"].take(first_indices))
        yield starts, content


def _write_shards(
    manifest: Manifest, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = get_arrow_fs_and_path(uri)
    fs.create_dir(directory)
    for shard, runs in groupby(
        _shard_runs(batches, manifest.shard_sequences * manifest.stride), itemgetter(0)
    ):
        temp_path = f"{directory}/.{shard_name(shard)}.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            bytes_written = sum(stream.write(data) for _, data in runs)
        fs.move(temp_path, f"{directory}/{shard_name(shard)}")
        yield pa.record_batch({"bytes": [bytes_written]})


def _shard_runs(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Deduplicate sorted chunks by address and yield ``(shard, bytes)`` runs that never cross a shard boundary."""
    last_address = -1
    for batch in filter(len, batches):
        addresses = batch["address"].to_numpy()
        is_new = np.diff(addresses, prepend=last_address) > 0
        last_address = addresses[-1]
        shards = addresses[is_new] // shard_bytes
        chunks = RaggedArray.of_bytes(batch["piece"].filter(is_new))
        starts = np.flatnonzero(run_starts(shards))
        for start, stop in zip(starts, [*starts[1:], len(shards)]):
            yield int(shards[start]), chunks.part(slice(start, stop)).values


def _read_shards(
    manifest: Manifest, uri: str, first_slot: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, directory = get_arrow_fs_and_path(uri)
    stride = manifest.stride
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        slot = max(first_slot, shard * manifest.shard_sequences)
        stop = min(manifest.sequences, (shard + 1) * manifest.shard_sequences)
        with fs.open_input_file(f"{directory}/{shard_name(shard)}") as file:
            while slot < stop:
                slots = np.arange(slot, min(stop, slot + 1 + _BYTES_PER_READ // stride))
                data = file.read_at(
                    len(slots) * stride, slot % manifest.shard_sequences * stride
                )
                if len(data) < len(slots) * stride:
                    raise EOFError(
                        f"{shard_name(shard)} is shorter than its manifest says."
                    )
                tokens = RaggedArray(
                    np.frombuffer(data, np.uint8), np.arange(len(slots) + 1) * stride
                ).to_binary()
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "sequence": manifest.order.backward(slots),
                        "tokens": tokens,
                    }
                )
                slot += len(slots)
