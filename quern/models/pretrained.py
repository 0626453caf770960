"""Text classification with a pretrained transformer. Requires ``onnxruntime`` and ``tokenizers`` on the executors.

A model is a directory in the standard export layout: ``model.onnx``, which maps ``input_ids`` and ``attention_mask`` to
logits, ``tokenizer.json``, and ``config.json`` with the class labels, maximum sequence length and special token IDs.
"""

from __future__ import annotations

import json
import posixpath
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    greatest,
    lit,
    posexplode,
    size,
)

from quern.models.matrices import list_column, to_numpy
from quern.runtime import new_temp_path, ship_package, get_parallelism
from quern.sources.storage import read_bytes, write_bytes, zip_folder

MODEL_FILES = ("config.json", "tokenizer.json", "model.onnx")
# Alternative names that model configs use for the start token and the end token.
_SPECIAL_TOKEN_NAMES = (("cls", "bos"), ("sep", "eos"))


def write_model_files(files_df: DataFrame) -> str:
    """Write the ``MODEL_FILES`` from a ``(file_name, content)`` DataFrame to a new directory in shared storage."""
    model_dir = new_temp_path(files_df.sparkSession, "model-files")
    for name in MODEL_FILES:
        if (
            row := files_df.filter(col("file_name") == name).select("content").first()
        ) is None:
            raise ValueError(f"The model lacks {name}.")
        write_bytes(files_df.sparkSession, f"{model_dir}/{name}", row.content)
    return model_dir


def classify_text(
    df: DataFrame, key: str, text_col: str, model_dir: str, batch_size: int = 64
) -> DataFrame:
    """Return each text's most likely class and its probability as ``(key, predicted, score)``.

    Each text is split into token windows, which are repartitioned across tasks so that long texts do not cause skew.
    A text's logits are the length-weighted mean of its windows' logits. NULL is treated as empty text, and ``key`` must
    be unique. The model is fetched once per executor and loaded once per Python worker.
    """
    spark = df.sparkSession
    config = json.loads(read_bytes(spark, f"{model_dir}/config.json"))
    labels = [
        config["id2label"][str(label_id)] for label_id in range(len(config["id2label"]))
    ]
    start_id, end_id = (
        config.get(f"{name}_token_id", config.get(f"{fallback}_token_id"))
        for name, fallback in _SPECIAL_TOKEN_NAMES
    )
    window_size = config["max_position_embeddings"] - sum(
        token_id is not None for token_id in (start_id, end_id)
    )
    # Spark identifies distributed files by basename only, so each model needs a unique one. The model is shipped as an
    # archive because a cluster refuses to distribute a directory from a mounted file system.
    archive_path = f"{new_temp_path(spark, 'model')}.zip"
    zip_folder(spark, model_dir, archive_path)
    spark.sparkContext.addArchive(archive_path)
    ship_package(spark)
    archive_name = posixpath.basename(archive_path)
    pad_id = config.get("pad_token_id") or 0

    @arrow_udf("array<array<int>>")
    def tokenize_into_windows(texts: pa.Array) -> pa.Array:
        token_ids = (
            _load_tokenizer(archive_name).encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        windows = [
            [ids[i : i + window_size] for i in range(0, len(ids) or 1, window_size)]
            for ids in token_ids
        ]
        return pa.array(windows, pa.list_(pa.list_(pa.int32())))

    @arrow_udf("array<float>")
    def predict_logits(windows: pa.Array) -> pa.Array:
        batches = (
            windows[i : i + batch_size] for i in range(0, len(windows), batch_size)
        )
        return list_column(
            np.vstack(
                [_run_inference(archive_name, batch, pad_id) for batch in batches]
            )
        )

    windows_df = df.select(
        key,
        posexplode(tokenize_into_windows(coalesce(text_col, lit("")))).alias(
            "_place", "_pieces"
        ),
    )
    input_ids = array_compact(
        concat(array(lit(start_id)), "_pieces", array(lit(end_id)))
    )
    repartitioned_df = windows_df.repartition(get_parallelism(spark), key, "_place")
    scored_df = repartitioned_df.select(
        key,
        greatest(size("_pieces"), lit(1)).alias("_size"),
        predict_logits(input_ids).alias("_logits"),
    )
    mean_logits = (
        F.sum(col("_logits")[i].cast("double") * col("_size")) / F.sum("_size")
        for i in range(len(labels))
    )
    text_logits_df = scored_df.groupBy(key).agg(array(*mean_logits).alias("_logits"))
    max_logit = array_max("_logits")
    softmax_denominator = aggregate(
        "_logits", lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    predicted = element_at(
        lit(labels), array_position("_logits", max_logit).cast("int")
    )
    return text_logits_df.select(
        key, predicted.alias("predicted"), (1 / softmax_denominator).alias("score")
    )


@lru_cache(maxsize=1)
def _load_tokenizer(name: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{SparkFiles.get(name)}/tokenizer.json")
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


@lru_cache(maxsize=1)
def _load_onnx_session(name: str):
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(f"{SparkFiles.get(name)}/model.onnx", options)


def _run_inference(name: str, windows: pa.ListArray, pad_id: int) -> np.ndarray:
    lengths = to_numpy(windows.value_lengths())
    mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    ids = np.full(mask.shape, pad_id, np.int64)
    ids[mask] = to_numpy(windows.flatten())
    inputs = {
        "input_ids": ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(ids),
    }
    session = _load_onnx_session(name)
    return session.run(
        None,
        {
            input_spec.name: inputs[input_spec.name]
            for input_spec in session.get_inputs()
        },
    )[0]
