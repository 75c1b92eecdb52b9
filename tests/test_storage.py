"""Tests for job outputs, stage caches and scratch tables across interruptions and reruns."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from pricewright.sources import storage
from pricewright.sources.outputs import Output
from pricewright.sources.scratch import (
    ScratchTable,
    lasting_property,
    materialize,
    get_checkpoint_dir,
    working_tables,
)
from pricewright.sources.stage_cache import StageCache, cache_key, fingerprint


def test_interrupted_write_preserves_previous_table(spark, tmp_path):
    output = Output.at(spark, str(tmp_path))
    output.save_table("numbers", spark.range(3))

    def interrupted_write(path):
        spark.range(100).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        output.save("numbers", interrupted_write)
    assert output.load_table("numbers").count() == 3
    output.save_table("numbers", spark.range(5))
    assert output.load_table("numbers").count() == 5


def test_loading_missing_report_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Output.at(spark, str(tmp_path)).load_report("never")


def test_cache_key_depends_on_settings_but_not_key_order(spark, tmp_path):
    cache = StageCache(spark, str(tmp_path))
    written_paths = []
    configs = [{"a": 1, "b": 2}, {"b": 2, "a": 1}, {"a": 1, "b": 3}, {"a": 1, "b": 2}]
    outcomes = [
        cache.fetch("stage", config, written_paths.append).outcome for config in configs
    ]
    assert outcomes == ["computed", "loaded", "computed", "loaded"]
    assert len(written_paths) == 2
    assert cache_key(configs[0]) != cache_key(configs[2])


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "one").write_text("1")
    before = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == before
    (tmp_path / "one").write_text("11")
    assert fingerprint(spark, str(tmp_path)) != before


def test_only_scratch_directories_can_be_deleted(spark, tmp_path):
    table = ScratchTable(spark.range(3))
    path, *_ = table.rows.inputFiles()
    table.discard()
    storage.remove_session_folder(spark, str(tmp_path))
    assert not storage.exists(spark, path) and tmp_path.exists()


def test_working_tables_are_deleted_on_error_unless_retained(spark):
    class Model:
        @lasting_property
        def table(self):
            return materialize(spark.range(2))

    model = Model()
    existing_df = materialize(spark.range(1))
    with pytest.raises(InterruptedError), working_tables() as tracked_tables:
        path, *_ = materialize(model.table).inputFiles()
        tracked_tables.remove(retained_table := ScratchTable(spark.range(3)))
        raise InterruptedError
    assert not storage.exists(spark, path)
    assert [df.count() for df in (existing_df, model.table, retained_table.rows)] == [
        1,
        2,
        3,
    ]


def test_udf_can_reference_materialize_inside_working_tables_context(spark):
    def reference_materialize(batches):
        assert callable(materialize)
        yield from batches

    with working_tables():
        assert (
            len(
                materialize(spark.range(3))
                .mapInArrow(reference_materialize, "id bigint")
                .collect()
            )
            == 3
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    path, *_ = materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
