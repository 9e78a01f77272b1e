"""Queries that replay a table through a streaming job with checkpoint restarts.

The table is split into increments, and the stream restarts from its checkpoint after each one.
The result is the job's output table, which does not depend on how the input was split.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffin.model.entities import ADDRESS, AGENT, DELIVERY, MENU, RESTAURANT
from tiffin.scratch import new_scratch_path
from tiffin.sources.dataset import Dataset
from tiffin.streaming import jobs
from tiffin.streaming.replay import (
    unordered_increment_expr,
    batch_aligned_increment_expr,
    replay,
    replay_landing,
)


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream files from the landing folder into the raw restaurant table."""
    return replay_landing(
        Dataset(spark, data_dir).landing_files(),
        RESTAURANT,
        new_scratch_path(spark, "stream"),
    )


def stream_append_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and append every valid raw menu row exactly once."""
    raw_df = Dataset(spark, data_dir).raw(MENU)
    return replay(
        raw_df,
        unordered_increment_expr(),
        new_scratch_path(spark, "stream"),
        partial(jobs.TypedAppendJob, entity=MENU),
    )


def stream_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert increments that may arrive out of order into the clean delivery table."""
    raw_df = Dataset(spark, data_dir).raw(DELIVERY)
    return replay(
        raw_df,
        unordered_increment_expr(),
        new_scratch_path(spark, "stream"),
        partial(jobs.OutOfOrderUpsertJob, entity=DELIVERY),
    )


def stream_address_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the address dimension through two chained feeds: raw to clean, then clean to dimension."""
    raw_df = Dataset(spark, data_dir).raw(ADDRESS)
    job_factory = partial(jobs.CleanAndDimensionJob, entity=ADDRESS)
    return replay(
        raw_df,
        batch_aligned_increment_expr(raw_df),
        new_scratch_path(spark, "stream"),
        job_factory,
    ).drop(ADDRESS.dimension.hash_key)


def stream_feed_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the current state of changed menu items from a feed that may arrive out of order."""
    feed_df = Dataset(spark, data_dir).menu_feed()
    order_columns = ["commit_ts", "change_id"]
    job_factory = partial(
        jobs.FeedReplicaJob,
        feed_schema=feed_df.schema,
        key=MENU.key,
        order=order_columns,
    )
    replica_df = replay(
        feed_df,
        unordered_increment_expr(),
        new_scratch_path(spark, "stream"),
        job_factory,
    )
    return replica_df.selectExpr(*MENU.key, *MENU.dimension.attributes, *order_columns)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw agent records that were resent unchanged."""
    raw_df = Dataset(spark, data_dir).raw(AGENT)
    return replay(
        raw_df,
        unordered_increment_expr(),
        new_scratch_path(spark, "stream"),
        partial(jobs.DeduplicationJob, entity=AGENT),
    )


def stream_delivery_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving delivery rows per hour of source event time."""
    raw_df = Dataset(spark, data_dir).raw(DELIVERY)
    return replay(
        raw_df,
        unordered_increment_expr(),
        new_scratch_path(spark, "stream"),
        partial(jobs.HourlyMonitorJob, entity=DELIVERY),
    )
