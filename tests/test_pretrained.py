"""Tests for distributing a pretrained model to executors. All sample text is synthetic."""

from pathlib import Path
from urllib.parse import urlparse
from zipfile import ZipFile

from pyspark import SparkContext

from quern.models.pretrained import classify_text, write_model_files
from quern.sources import storage
from quern.sources.tables import read_table
from tests.support import to_indexed_pandas


def test_distributes_model_when_add_file_rejects_local_directories(
    spark, small_tables, monkeypatch
):
    original_add_file = SparkContext.addFile

    def mock_cluster_add_file(sc, path, recursive=False):
        assert not Path(
            urlparse(path).path
        ).is_dir(), "addFile takes no local directories outside local mode"
        original_add_file(sc, path, recursive)

    monkeypatch.setattr(SparkContext, "addFile", mock_cluster_add_file)
    model = write_model_files(read_table(spark, small_tables, "text_model_files"))
    texts_df = spark.createDataFrame(
        [(1, "a fine day"), (2, None)], "id INT, text STRING"
    )
    assert to_indexed_pandas(
        classify_text(texts_df, "id", "text", model), "id"
    ).score.between(0.5, 1).tolist() == [True, True]


def test_zip_folder_preserves_directory_structure(spark, tmp_path):
    files = {"model.onnx": b"graph", "more weights/part 1": bytes(range(256))}
    (tmp_path / "my model" / "more weights").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "my model" / name).write_bytes(content)
    storage.zip_folder(spark, str(tmp_path / "my model"), str(tmp_path / "model.zip"))
    with ZipFile(tmp_path / "model.zip") as archive:
        assert {name: archive.read(name) for name in archive.namelist()} == files
