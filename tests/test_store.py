from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import assert_rows, make_df
from wakeline.runtime import (
    CHECKPOINT_DIR,
    COMPACTION_THRESHOLD,
    materialize,
    new_scratch_folder,
    temporary_scratch,
)
from wakeline.sources.change_log import ChangeLog
from wakeline.sources.filesystem import SharedPath
from wakeline.sources.store import Store

SCHEMA = "key string, amount bigint, day int"
FIRST = [("a", 1, 1), ("b", 2, 2)]


@pytest.fixture
def folder(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.append("sums", make_df(spark, FIRST, SCHEMA), by="day")
    store.notes["progress"] = 1
    store.commit()
    return str(tmp_path)


def add_up(rows):
    return (
        rows.groupBy("key", "day")
        .agg(F.sum("amount").alias("amount"))
        .select(*rows.columns)
    )


def list_files(folder, pattern="part-*"):
    return {path for path in Path(folder).rglob(pattern) if path.is_file()}


def read_raw_parquet(spark, folder):
    return spark.read.parquet(f"{folder}/sums")


def test_upsert_rewrites_only_affected_partitions(spark, folder):
    store = Store(spark, folder)
    unaffected_files = list_files(f"{folder}/sums/day=1")
    with store.load():
        store.upsert(
            "sums", make_df(spark, [("b", 5, 2), ("c", 7, 3)], SCHEMA), "day", add_up
        )
        assert_rows(read_raw_parquet(spark, folder), FIRST)
    reopened = Store(spark, folder)
    for df in (reopened.read("sums"), read_raw_parquet(spark, folder)):
        assert_rows(df, [("a", 1, 1), ("b", 7, 2), ("c", 7, 3)])
    assert_rows(reopened.read("sums", [3, 4]), [("c", 7, 3)])
    assert list_files(f"{folder}/sums/day=1") == unaffected_files
    assert reopened.unused_folders() == [] and len(list_files(folder, "*.json")) == 1


def test_failed_load_leaves_committed_state_unchanged(spark, folder):
    store = Store(spark, folder)
    with pytest.raises(ConnectionError), store.load():
        store.replace("sums", make_df(spark, [("z", 9, 9)], SCHEMA), by="day")
        store.notes["progress"] = 2
        raise ConnectionError
    reopened = Store(spark, folder)
    assert_rows(reopened.read("sums"), FIRST)
    assert_rows(read_raw_parquet(spark, folder), FIRST)
    assert reopened.notes == {"progress": 1}
    assert_rows(spark.read.parquet(*reopened.unused_folders()), [("z", 9, 9)])


@pytest.mark.parametrize("finished_moves", range(1, 6))
def test_next_reader_completes_commit_interrupted_during_file_moves(
    spark, folder, monkeypatch, restart_application, finished_moves
):
    restart_application()
    store = Store(spark, folder)
    move_counter = count()
    original_move = SharedPath.move_to
    store.replace("sums", make_df(spark, [("y", 8, 1), ("z", 9, 9)], SCHEMA), by="day")

    def failing_move(source, target):
        if next(move_counter) == finished_moves:
            raise ConnectionError("a failure made up for the test")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SharedPath, "move_to", failing_move)
        store.commit()
    assert_rows(Store(spark, folder).read("sums"), [("y", 8, 1), ("z", 9, 9)])
    assert_rows(read_raw_parquet(spark, folder), [("y", 8, 1), ("z", 9, 9)])


def test_reset_preserves_files_not_written_by_current_application(
    spark, folder, restart_application
):
    Path(folder, "notes.txt").write_text("not the store's")
    contents = {file.read_bytes() for file in list_files(folder, "*")}
    restart_application()
    store = Store(spark, folder)
    store.start_over()
    store.append("other", make_df(spark, [], SCHEMA), by="day")
    store.commit()
    reopened = Store(spark, folder)
    assert (
        not reopened.notes
        and not reopened.has_table("sums")
        and reopened.read("other").isEmpty()
    )
    assert (
        not list_files(f"{folder}/sums")
        and spark.read.parquet(f"{folder}/other").count() == 0
    )
    assert (
        contents <= {file.read_bytes() for file in list_files(folder, "*")}
        and Path(folder, "notes.txt").exists()
    )
    assert_rows(read_raw_parquet(spark, *reopened.unused_folders()), FIRST)


def test_change_log_limits_write_amplification_and_file_count(spark, tmp_path, tune):
    tune(COMPACTION_THRESHOLD, 3)
    change_log = ChangeLog(
        "sums", lambda rows: rows.groupBy("id").agg(F.max("amount").alias("amount"))
    )

    def rows_written(num_keys, amount):
        store = Store(spark, str(tmp_path))
        existing_files = list_files(tmp_path)
        with store.load():
            change_log.update(
                store, spark.range(0, num_keys, 1, 1).withColumn("amount", lit(amount))
            )
        return sum(
            pq.read_metadata(file).num_rows
            for file in list_files(tmp_path) - existing_files
        )

    assert [
        rows_written(num_keys, batch)
        for batch, num_keys in enumerate([10_000] + [5] * 9)
    ] == [10_000] + [5] * 9
    (manifest,) = list_files(tmp_path, "*.json")
    assert len(list_files(tmp_path)) == 1 + 3 and manifest.stat().st_size < 2000
    assert_rows(
        change_log.read(Store(spark, str(tmp_path)), "").groupBy("amount").count(),
        [(0, 9995), (9, 5)],
    )
    assert rows_written(9990, 10) == 10_000 and not list_files(
        tmp_path / "sums/tier=recent"
    )


@pytest.mark.parametrize("commits", [1, 3])
def test_commit_rejects_concurrent_writer(spark, folder, commits):
    stale_store = Store(spark, folder)
    for _ in range(commits):
        Store(spark, folder).commit()
    with pytest.raises(RuntimeError, match="another writer"):
        stale_store.commit()


def test_append_rejects_schema_or_partitioning_mismatch(spark, folder):
    df = make_df(spark, FIRST, SCHEMA)
    for new_df, partition_col in (
        (df, None),
        (df.drop("amount"), "day"),
        (df.withColumn("amount", lit("1")), "day"),
    ):
        with pytest.raises(ValueError):
            Store(spark, folder).append("sums", new_df, partition_col)


def test_temporary_scratch_deletes_only_its_own_files(spark):
    outer_df = materialize(make_df(spark, FIRST, SCHEMA))
    with temporary_scratch(spark):
        files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(outer_df).inputFiles()
        ]
        assert files and all(
            file.exists() and file.is_relative_to(spark.conf.get(CHECKPOINT_DIR))
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert_rows(outer_df, FIRST)


def test_cluster_requires_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_folder(fake_spark, "step")
