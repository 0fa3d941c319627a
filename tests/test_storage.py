"""Result tables stay consistent across failures and reruns, and user files are never deleted."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from nudgescan.storage import merged
from nudgescan.storage.files import publishing
from nudgescan.storage.merged import MergedTable
from nudgescan.storage.results import (
    append_batch,
    append_missing_keys,
    read_current,
    replace_table,
)
from nudgescan.storage.scratch import (
    create_scratch_folder,
    shared_folder,
    materialize_to_parquet,
)
from tests.helpers import assert_same_rows


def create_ones_df(spark, num_keys: int):
    return spark.range(0, num_keys, 1, 1).selectExpr("id AS key", "1L AS total")


def create_failing_df(spark):
    return create_ones_df(spark, 3).withColumn(
        "total", F.expr("if(key = 2, raise_error('stop'), total)")
    )


def create_totals_table(spark, folder) -> MergedTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return MergedTable(spark, str(folder), "key long, total long", sum_by_key)


def list_file_names(folder) -> list[str]:
    return sorted(path.name for path in folder.iterdir())


def test_failed_replace_keeps_previous_version_current(spark, tmp_path):
    folder = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not the library's")
    with pytest.raises(FileNotFoundError):
        read_current(spark, folder)
    replace_table(create_ones_df(spark, 5), folder)
    replace_table(create_ones_df(spark, 1), folder)
    with pytest.raises(Exception, match="stop"):
        replace_table(create_failing_df(spark), folder)
    assert_same_rows(read_current(spark, folder), [(0, 1)])
    assert list_file_names(tmp_path) == [
        "notes.txt",
        "version-000001",
        "version-000002",
    ]


def test_publishing_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    with pytest.raises(FileExistsError), publishing(
        spark, str(tmp_path), "taken"
    ) as staging:
        create_ones_df(spark, 1).write.parquet(staging.path)
    assert list_file_names(tmp_path) == ["taken"]
    assert list_file_names(tmp_path / "taken") == []


def test_orphan_files_from_killed_write_are_not_committed(spark, tmp_path):
    for orphan_dir in ("_temporary/0/task_202501010000_0001_m_000000", "_staging-0123"):
        create_ones_df(spark, 2).write.parquet(str(tmp_path / orphan_dir))
    result_df = append_missing_keys(
        create_ones_df(spark, 2), "key", str(tmp_path), lambda missing_df: missing_df
    )
    assert_same_rows(result_df, [(0, 1), (1, 1)])


def test_append_batch_is_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 1):
        append_batch(create_ones_df(spark, 1), batch_id, str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(0, 1, 0), (0, 1, 1)])


def test_merge_is_atomic_and_idempotent(spark, tmp_path):
    assert create_totals_table(spark, tmp_path).read().isEmpty()
    create_totals_table(spark, tmp_path).merge(create_ones_df(spark, 1), 0)
    with pytest.raises(Exception, match="stop"):
        create_totals_table(spark, tmp_path).merge(create_failing_df(spark), 1)
    assert_same_rows(create_totals_table(spark, tmp_path).read(), [(0, 1)])
    for batch_id in (0, 1, 1):
        create_totals_table(spark, tmp_path).merge(create_ones_df(spark, 2), batch_id)
    assert_same_rows(create_totals_table(spark, tmp_path).read(), [(0, 2), (1, 1)])


def test_large_table_is_compacted_when_pending_batches_exceed_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "ALWAYS_REWRITE_BYTES", 0)
    monkeypatch.setattr(merged, "MAX_PENDING_BATCHES", 2)
    table = create_totals_table(spark, tmp_path)
    for batch_id, num_keys in enumerate([50_000, 2, 1, 1]):
        table.merge(create_ones_df(spark, num_keys), batch_id)
        assert table.read().filter("key = 0").first().total == batch_id + 1
        assert table.read().count() == 50_000
    assert list_file_names(tmp_path) == [
        "changes-000001",
        "changes-000002",
        "snapshot-000000",
        "snapshot-000003",
    ]


def test_run_deletes_only_its_own_superseded_snapshots(spark, tmp_path):
    create_totals_table(spark, tmp_path).merge(create_ones_df(spark, 1), 0)
    second_run_table = create_totals_table(spark, tmp_path)
    for batch_id in (1, 2, 3):
        second_run_table.merge(create_ones_df(spark, 1), batch_id)
    assert list_file_names(tmp_path) == [
        "snapshot-000000",
        "snapshot-000002",
        "snapshot-000003",
    ]


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second
    assert first.startswith(shared_folder(spark))


def test_materialize_computes_once_and_writes_to_shared_folder(spark):
    df = materialize_to_parquet(
        create_ones_df(spark, 5).withColumn("draw", F.expr("uuid()"))
    )
    assert all(
        shared_folder(spark).removeprefix("file:") in path for path in df.inputFiles()
    )
    assert df.union(df).distinct().count() == 5


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def create_fake_session(master: str, conf: dict) -> SimpleNamespace:
        sc = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda folder: None,
        )
        return SimpleNamespace(sparkContext=sc, conf=conf)

    assert (
        shared_folder(
            create_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///s"})
        )
        == "hdfs:///s"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_fake_session("yarn", {}))
