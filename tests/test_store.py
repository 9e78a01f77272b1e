"""Test store commits, feed offsets and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from tests.support.builders import daily_load_time, create_df, settings
from tests.support.results import collect_sorted_tuples
from tiffin.model.schemas import strip_metadata, column
from tiffin.plans.feeds import Feed
from tiffin.scratch import materialize
from tiffin.sources.folders import Folder
from tiffin.sources.store import LateRowsError, Store, Table

SCHEMA = StructType(
    [column("id", LongType(), "Some key", "PII"), column("at", TimestampNTZType())]
)


@pytest.fixture
def open_store(spark, tmp_path):
    def _open_store() -> Store:
        store = Store(spark, str(tmp_path / "a store"))
        store.declare(
            Table("log", SCHEMA, "A feed", "at"),
            Table("state", SCHEMA, "A keyed table"),
        )
        return store

    return _open_store


def append(store: Store, table: str, *days: int) -> None:
    with store.commit() as commit:
        commit.append(
            table,
            create_df(
                store.spark,
                strip_metadata(SCHEMA),
                [(day, daily_load_time(day)) for day in days],
            ),
        )


def ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_tuples(df, "id")]


def test_new_table_is_empty_with_declared_schema(open_store):
    assert open_store().read("log").schema == SCHEMA
    assert ids(open_store().read("log")) == []


def test_parquet_files_include_declared_comments_and_tags(spark, open_store):
    append(open_store(), "log", 1)
    assert spark.read.parquet(open_store().folder.child("log/*")).schema == SCHEMA


def test_failed_commit_leaves_no_visible_changes(spark, open_store):
    append(open_store(), "log", 1)
    with pytest.raises(ZeroDivisionError), open_store().commit() as commit:
        commit.replace("log", create_df(spark, SCHEMA, [(2, daily_load_time(2))]))
        commit.move("log", daily_load_time(2))
        assert ids(open_store().read("log")) == [1]
        raise ZeroDivisionError
    store = open_store()
    assert (
        ids(store.read("log")),
        store.position("log"),
        len(store.unused_paths()),
    ) == ([1], None, 1)


def test_stale_writer_cannot_overwrite_commit(open_store):
    store, stale_store = open_store(), open_store()
    append(store, "log", 1)
    with pytest.raises(FileExistsError):
        append(stale_store, "log", 2)
    assert ids(open_store().read("log")) == [1]


def test_take_removes_and_returns_rows_matching_keys(spark, open_store):
    append(open_store(), "state", 1, 2, 2, 3)
    with open_store().commit() as commit:
        assert (
            commit.take("state", create_df(spark, "id BIGINT", [(9,), (None,)])) is None
        )
        assert ids(
            commit.take("state", create_df(spark, "id BIGINT", [(2,), (2,), (9,)]))
        ) == [2, 2]
    assert ids(open_store().read("state")) == [1, 3]


def test_take_rewrites_only_files_with_matching_keys(spark, open_store):
    with settings(
        spark, {"spark.sql.files.maxRecordsPerFile": "3"}
    ), open_store().commit() as commit:
        commit.append("state", spark.range(0, 12, 1, 1))
    files_before = set(open_store().read("state").inputFiles())
    with open_store().commit() as commit:
        assert ids(commit.take("state", create_df(spark, "id BIGINT", [(4,)]))) == [4]
    store = open_store()
    assert ids(store.read("state")) == [row_id for row_id in range(12) if row_id != 4]
    (replaced_file,) = files_before - set(store.read("state").inputFiles())
    assert {Path(path).name for path in store.unused_paths()} == {
        Path(replaced_file).name,
        "split=taken",
        "0000000001.json",
    }


def test_take_with_few_keys_does_not_shuffle_remaining_rows(spark, open_store):
    with open_store().commit() as commit:
        commit.append("state", spark.range(40, 0, -1, 1))
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ), open_store().commit() as commit:
        assert ids(commit.take("state", create_df(spark, "id BIGINT", [(40,)]))) == [40]
    remaining_df = open_store().read("state")
    assert len(remaining_df.inputFiles()) == 1 and [
        row.id for row in remaining_df.collect()
    ] == list(range(39, 0, -1))


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_take_returns_same_rows_with_and_without_broadcast(
    spark, open_store, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("tiffin.sources.store.BROADCAST_KEYS", broadcast_keys)
    with open_store().commit() as commit:
        commit.append(
            "state", create_df(spark, "id BIGINT", [(1,), (2,), (2,), (None,)])
        )
    with open_store().commit() as commit:
        assert ids(
            commit.take(
                "state", create_df(spark, "id BIGINT", [(2,), (2,), (9,), (None,)])
            )
        ) == [2, 2]
    assert ids(open_store().read("state").fillna(-1)) == [-1, 1]


def test_latest_manifest_is_found_without_full_listing(open_store, monkeypatch):
    store = open_store()
    for step in range(1, 203):
        with store.commit() as commit:
            commit.set_counter("steps", step)
    list_names, listed_names = Folder.names, []
    monkeypatch.setattr(
        Folder,
        "names",
        lambda *args: listed_names.extend(list_names(*args)) or list_names(*args),
    )
    assert open_store().counter("steps") == 202 and len(listed_names) < 10


def test_read_after_timestamp_prunes_older_folders(open_store):
    append(open_store(), "log", 1)
    append(open_store(), "log", 2, 3)
    incremental_df = open_store().read("log", after=daily_load_time(2))
    assert ids(incremental_df) == [3]
    assert len({Path(file).parent for file in incremental_df.inputFiles()}) == 1


def test_compaction_preserves_rows_and_offsets(open_store):
    for day in (1, 2, 3):
        append(open_store(), "log", day)
    Feed(open_store(), "log", "at").skip(daily_load_time(2))
    open_store().compact()
    store = open_store()
    assert len(store.read("log").inputFiles()) == 1
    assert ids(store.read("log")) == [1, 2, 3]
    assert ids(store.read("log", after=store.position("log"))) == [3]


def test_rows_remain_pending_until_consumed(open_store):
    append(open_store(), "log", 1, 2, 2, 3)
    log_df = open_store().read("log")
    Feed(open_store(), "log", "at").skip(daily_load_time(1))
    assert [ids(Feed(open_store(), "log", "at").pending(log_df)) for _ in range(2)] == [
        [2, 2, 3]
    ] * 2

    feed = Feed(open_store(), "log", "at")
    with feed.consume(log_df, feed.latest_pending(log_df)) as (_, consumed_df):
        assert ids(consumed_df) == [2, 2, 3]
    assert ids(Feed(open_store(), "log", "at").pending(log_df)) == []


def test_append_rejects_rows_at_or_before_consumer_offset(open_store):
    Feed(open_store(), "log", "at").skip(daily_load_time(2))
    with pytest.raises(LateRowsError):
        append(open_store(), "log", 2, 3)
    assert open_store().is_empty("log")


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            df, metrics = materialize(spark.range(3), "numbers", total="sum(id)")
    assert metrics == {"row_count": 3, "total": 3}
    assert all(str(tmp_path) in file for file in df.inputFiles())
