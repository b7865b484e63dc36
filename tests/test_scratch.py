"""Test scratch directory selection and cleanup for intermediate results."""

from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.conf import RuntimeConfig

from hazeline.scratch import (
    create_scratch_folder,
    scratch_scope,
    materialize_with_metrics,
)


def mock_session_config(monkeypatch, spark, master, checkpoint_dir):
    """Mock the session's master and checkpoint config; return a dict that captures the `setCheckpointDir` path."""
    original_get, captured = RuntimeConfig.get, {}

    def mock_get(conf, key, *default):
        return (
            checkpoint_dir
            if key == "spark.checkpoint.dir"
            else original_get(conf, key, *default)
        )

    monkeypatch.setattr(RuntimeConfig, "get", mock_get)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    monkeypatch.setattr(
        SparkContext, "getCheckpointDir", lambda _: captured.get("folder")
    )
    monkeypatch.setattr(
        SparkContext,
        "setCheckpointDir",
        lambda _, folder: captured.update(folder=folder),
    )
    return captured


def test_materializes_in_checkpoint_dir_and_cleanup_preserves_unrelated_files(
    spark, monkeypatch, tmp_path
):
    mock_session_config(monkeypatch, spark, "yarn", str(tmp_path))
    (tmp_path / "someone else's").touch()
    materialized = materialize_with_metrics(
        spark.range(5), "numbers", total=F.sum("id")
    )
    assert (materialized.count, materialized.figures["total"]) == (5, 10)
    assert all(str(tmp_path) in name for name in materialized.rows.inputFiles())
    materialized.release()
    with scratch_scope():
        materialize_with_metrics(spark.range(5), "numbers")
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2, 1, 1024]"])
def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch, master):
    mock_session_config(monkeypatch, spark, master, None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "test")


def test_local_mode_falls_back_to_temp_dir(spark, monkeypatch):
    captured = mock_session_config(monkeypatch, spark, "local[2]", None)
    assert Path(create_scratch_folder(spark, "test")).parent == Path(captured["folder"])
