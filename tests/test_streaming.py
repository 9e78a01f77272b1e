"""Test streaming failures, micro-batch replay, checkpoint loss and long-running queries."""

import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import make_csv, write_landing_file, make_raw_table
from tests.support.results import collect_sorted_tuples
from tiffin.model.entities import MENU
from tiffin.model.schemas import raw_schema
from tiffin.sources.folders import Folder
from tiffin.sources.landing import Landing
from tiffin.sources.store import Store
from tiffin.streaming import jobs
from tiffin.streaming.replay import replay
from tiffin.streaming.sink import run_available_now

CHEAP, DEAR = ({"price": price, "modifieddate": "2024-01-01"} for price in ("1", "2"))


class StreamingHarness:
    """Write raw menu batches to a source folder and create a new job instance for each run."""

    def __init__(self, spark, folder, job_class):
        self.spark = spark
        self.folder = folder
        self.open_job = partial(job_class, entity=MENU)

    def send(self, day: int, *records: dict) -> None:
        batch_df = make_raw_table(self.spark, MENU, list(records), first_day=day)
        batch_df.coalesce(1).write.mode("append").parquet(str(self.folder / "raw"))

    def job(self):
        return self.open_job(Store(self.spark, str(self.folder / "tables")))

    def writer(self):
        return self.job().writer(
            self.spark.readStream.schema(raw_schema(MENU)).parquet(
                str(self.folder / "raw")
            )
        )


@pytest.mark.parametrize(
    ("job_class", "column", "expected"),
    [
        (jobs.TypedAppendJob, "price", [1, 1, 1, 2]),
        (jobs.OutOfOrderUpsertJob, "price", [2]),
        (jobs.CleanAndDimensionJob, "price", [1, 2]),
        (jobs.DeduplicationJob, "price", [1, 2]),
        (jobs.HourlyMonitorJob, "row_count", [4]),
    ],
)
def test_replaying_committed_micro_batch_is_idempotent(
    spark, tmp_path, job_class, column, expected
):
    harness = StreamingHarness(spark, tmp_path, job_class)
    original_publish = Folder.publish_text

    def publish_then_fail(*args):
        original_publish(*args)
        raise InterruptedError

    harness.send(0, CHEAP, CHEAP)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(Folder, "publish_text", publish_then_fail)
        run_available_now(harness.writer())
    harness.send(1, CHEAP, DEAR)
    run_available_now(harness.writer())
    assert collect_sorted_tuples(harness.job().read(), f"int({column})") == [
        (value,) for value in expected
    ]


@pytest.mark.parametrize("copies", [1, 30], ids=["even keys", "hot key"])
def test_upsert_writes_micro_batch_rows_once(spark, tmp_path, monkeypatch, copies):
    monkeypatch.setattr("tiffin.operators.sizing.ROWS_PER_TASK", 10)
    harness = StreamingHarness(spark, tmp_path, jobs.OutOfOrderUpsertJob)
    harness.send(1, DEAR)
    run_available_now(harness.writer())
    harness.send(0, *[CHEAP] * copies, {"menuid": "2"})
    run_available_now(harness.writer())
    assert collect_sorted_tuples(harness.job().read(), "menu_id", "int(price)") == [
        (1, 2),
        (2, 100),
    ]
    assert (
        spark.read.parquet(
            str(tmp_path / "tables/clean"), recursiveFileLookup=True
        ).count()
        == 1 + 2
    )


def test_checkpoint_loss_is_detected(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, jobs.TypedAppendJob)
    harness.send(0, CHEAP)
    run_available_now(harness.writer())
    harness.send(1, DEAR)
    with pytest.raises(StreamingQueryException, match="checkpoint"):
        run_available_now(
            harness.writer().option(
                "checkpointLocation", str(tmp_path / "another checkpoint")
            )
        )


def test_out_of_order_batch_fails_dimension_job(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, jobs.CleanAndDimensionJob)
    harness.send(1, DEAR)
    run_available_now(harness.writer())
    harness.send(0, CHEAP)
    with pytest.raises(StreamingQueryException, match="LateRowsError"):
        run_available_now(harness.writer())
    assert collect_sorted_tuples(harness.job().clean.read(), "int(price)") == [(2,)]


def wait_for_files(query, job, expected_count: int) -> None:
    deadline = time.monotonic() + 120
    while job.raw.file_log().count() < expected_count:
        assert not query.awaitTermination(1) and time.monotonic() < deadline


def test_running_stream_ingests_files_on_arrival(spark, tmp_path):
    write_landing_file(tmp_path, "initial/menu/first.csv", make_csv(MENU, CHEAP))
    write_landing_file(tmp_path, "waiting/a+b c.csv", make_csv(MENU, DEAR))
    # This malformed file is synthetic test data.
    write_landing_file(
        tmp_path, "waiting/bad.csv", make_csv(MENU, DEAR) + "too,short\n"
    )
    job = jobs.LandingIngestJob(Store(spark, str(tmp_path / "tables")), MENU)
    query = job.writer(Landing(spark, str(tmp_path))).start()
    try:
        wait_for_files(query, job, 1)
        (tmp_path / "waiting").rename(tmp_path / "delta/menu/day-01")
        wait_for_files(query, job, 3)
    finally:
        query.stop()
    run_available_now(job.writer(Landing(spark, str(tmp_path))))
    assert collect_sorted_tuples(job.read(), "price", "_stg_file_name") == [
        ("1", "initial/menu/first.csv"),
        ("2", "delta/menu/day-01/a+b c.csv"),
    ]
    assert collect_sorted_tuples(
        job.raw.file_log().filter("status = 'REJECTED'"), "file_path"
    ) == [("delta/menu/day-01/bad.csv",)]


def test_running_stream_loads_or_rejects_files_missed_by_file_source(spark, tmp_path):
    write_landing_file(tmp_path, "delta/menu/rewritten.csv", make_csv(MENU, CHEAP))
    job = jobs.LandingIngestJob(
        Store(spark, str(tmp_path / "tables")), MENU, relist_seconds=0
    )
    # The malformed files are synthetic test data.
    incoming_files = {
        "_under.csv": (make_csv(MENU, CHEAP), "LOADED"),
        "cut.csv.gz": (b"\x1f\x8b\x08", "REJECTED"),
        "empty.csv": ("", "LOADED"),
        "open header.csv": ('"' + make_csv(MENU, CHEAP), "LOADED"),
        "rewritten.csv": (make_csv(MENU, DEAR, DEAR), "LOADED"),
    }
    query = job.writer(Landing(spark, str(tmp_path))).start()
    try:
        wait_for_files(query, job, 1)
        for name, (content, _) in incoming_files.items():
            write_landing_file(tmp_path, "draft", content)
            (tmp_path / "draft").replace(tmp_path / "delta/menu" / name)
        wait_for_files(query, job, 6)
    finally:
        query.stop()
    logged_files = collect_sorted_tuples(
        job.raw.file_log(), "substring_index(file_path, '/', -1)", "status"
    )
    assert logged_files == [
        *((name, status) for name, (_, status) in incoming_files.items()),
        ("rewritten.csv", "LOADED"),
    ]
    assert collect_sorted_tuples(job.read(), "int(price)") == [
        (1,),
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_stream_compacts_output_and_uses_rocksdb_state_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tiffin.sources.store.COMMITS_PER_COMPACTION", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    harness = StreamingHarness(session, tmp_path, jobs.DeduplicationJob)
    for day in range(10):
        harness.send(day, CHEAP, {"menuid": str(day)})
    stream_df = (
        session.readStream.schema(raw_schema(MENU))
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "raw"))
    )
    query = harness.job().writer(stream_df).trigger(availableNow=True).start()
    query.awaitTermination()
    assert (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )
    result_df = harness.job().read()
    assert (
        result_df.count() == 11
        and len({file.rpartition("/")[0] for file in result_df.inputFiles()}) <= 3
    )


def test_replay_preserves_caller_session_config(spark, tmp_path):
    class ConfigCheckingJob(jobs.DeduplicationJob):
        def writer(self, raw_df):
            assert raw_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "2"
            return super().writer(raw_df)

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    assert (
        replay(
            make_raw_table(session, MENU, [CHEAP]),
            "0",
            str(tmp_path),
            partial(ConfigCheckingJob, entity=MENU),
        ).count()
        == 1
    )
    assert session.conf.get(jobs.STATE_PROVIDER, None) is None
