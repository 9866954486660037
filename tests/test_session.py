"""Test that scratch data is written under the shared checkpoint directory and cluster settings are respected."""

import pytest

from touchline import session
from touchline.sources.filesystem import FileSystem


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = session.materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert f"{checkpoint_dir.removeprefix('file:').rstrip('/')}/touchline-step-" in file


def test_loop_state_retains_only_latest_iteration(spark):
    state = session.LoopState()
    first_df = state.advance(spark.range(3, numPartitions=1))
    (first_file,) = first_df.inputFiles()
    second_df = state.advance(first_df.selectExpr("id + 10 AS id"))
    assert [row.id for row in second_df.collect()] == [10, 11, 12]
    assert not FileSystem(spark, first_file).exists(first_file)


def test_materialize_result_keeps_output_and_deletes_intermediates_across_threads(
    spark,
):
    def compute():
        intermediates.extend(
            session.run_concurrently(
                spark, lambda: session.materialize(spark.range(3, numPartitions=1))
            )
        )
        return intermediates[0]

    intermediates = []
    assert session.materialize_result(spark, compute).count() == 3
    (file,) = intermediates[0].inputFiles()
    assert not FileSystem(spark, file).exists(file)


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.scratch_folder(spark, "test")


def test_configure_overrides_only_required_settings(spark, settings):
    settings(
        {
            "spark.sql.files.openCostInBytes": "123",
            "spark.sql.variant.allowDuplicateKeys": "false",
        }
    )
    session.configure(spark)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "123"
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "true"
