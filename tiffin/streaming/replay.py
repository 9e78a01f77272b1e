"""Replay a stored table through a streaming job, to seed the job or to test restarts."""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tiffin.functions.sqltext import literal
from tiffin.model.spec import LOAD_TIME, Entity
from tiffin.session import copy_session
from tiffin.sources.folders import Folder
from tiffin.sources.landing import Landing, is_in_entity_folders
from tiffin.sources.store import Store
from tiffin.streaming.jobs import LandingIngestJob
from tiffin.streaming.sink import run_available_now

INCREMENTS = 3


class StreamingJob(Protocol):
    """The interface a job must implement to be used with ``replay``."""

    def read(self) -> DataFrame: ...

    def writer(self, stream_df: DataFrame, /) -> DataStreamWriter: ...


def unordered_increment_expr(num_increments: int = INCREMENTS) -> str:
    """Return a SQL expression that assigns rows to increments by hash, ignoring load batches and time order."""
    return f"pmod(xxhash64(*), {num_increments})"


def batch_aligned_increment_expr(
    raw_df: DataFrame, num_increments: int = INCREMENTS
) -> str:
    """Return a SQL expression that assigns raw rows to increments in time order, without splitting load batches."""
    min_ts, max_ts = raw_df.selectExpr(f"min({LOAD_TIME})", f"max({LOAD_TIME})").first()
    boundaries = (
        [
            min_ts + (max_ts - min_ts) * step / num_increments
            for step in range(1, num_increments)
        ]
        if min_ts
        else []
    )
    return " + ".join(
        [
            "0",
            *(
                f"if({LOAD_TIME} > {literal(boundary)}, 1, 0)"
                for boundary in boundaries
            ),
        ]
    )


def replay(
    df: DataFrame,
    increment_expr: str,
    path: str,
    job_factory: Callable[[Store], StreamingJob],
) -> DataFrame:
    """Stream ``df`` through a job in ``increment_expr`` order and return the job's main table.

    After each increment, the stream is stopped and the job is recreated from its persisted state.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    df.selectExpr("*", f"{increment_expr} AS increment").write.partitionBy(
        "increment"
    ).parquet(folder.child("waiting"))
    folder.make("arrived")
    reader = _create_streaming_session(spark).readStream.schema(df.schema)
    stream_df = reader.parquet(folder.child("arrived"), recursiveFileLookup=True)
    pending_partitions = [
        name for name in folder.names("waiting") if name.startswith("increment=")
    ]
    for name in sorted(
        pending_partitions, key=lambda name: int(name.removeprefix("increment="))
    ):
        folder.rename(f"waiting/{name}", f"arrived/{name}")
        run_available_now(
            job_factory(Store(spark, folder.child("tables"))).writer(stream_df)
        )
    return job_factory(Store(spark, folder.child("tables"))).read()


def replay_landing(archive_df: DataFrame, entity: Entity, path: str) -> DataFrame:
    """Replay an entity's archived files through a landing folder and return the resulting raw table.

    The oldest file is ingested first. The stream then stops, and restarts once the remaining files have landed.
    """
    spark = archive_df.sparkSession
    landing = Landing(spark, f"{path}/landing")
    files_df = archive_df.filter(is_in_entity_folders([entity]))
    oldest_path = literal(
        files_df.selectExpr("min(struct(modified_at, file_path)).file_path").first()[0]
    )
    for predicate in (f"file_path = {oldest_path}", f"file_path != {oldest_path}"):
        landing.unpack(files_df.filter(predicate))
        job = LandingIngestJob(Store(spark, f"{path}/tables"), entity)
        run_available_now(job.writer(landing))
    return job.read()


def _create_streaming_session(spark: SparkSession) -> SparkSession:
    """Copy the session so that a job can change its configuration without affecting the caller.

    Shuffle partitions default to one per core, since Spark never coalesces state store partitions.
    """
    return copy_session(
        spark, {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
    )
