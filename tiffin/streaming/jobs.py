"""Streaming jobs.

Each job owns tables in a store. ``writer`` connects a stream to them, and ``read`` returns the main
table as of the last micro-batch. No job uses a watermark, so rows are never dropped for being late.
"""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType
from pyspark.sql.streaming import DataStreamWriter

from tiffin.functions.sqltext import all_of, quoted, struct_of
from tiffin.functions.times import start_of_hour, utc_now
from tiffin.model.schemas import column, raw_schema, typed_schema
from tiffin.model.spec import LOAD_TIME, Entity
from tiffin.operators.changes import IS_EFFECTIVE_CHANGE
from tiffin.operators.newest import get_ordering_columns
from tiffin.operators.relational import aggregate, get_max_row_per_key, union_all
from tiffin.operators.sizing import (
    repartition_by_range,
    compute_size_stats,
    get_max_row_per_key_salted,
)
from tiffin.operators.validation import get_invalid_rows, get_valid_rows
from tiffin.plans.clean import CleanLayer, quarantine_table
from tiffin.plans.dimension import DimensionLayer
from tiffin.plans.raw import RawLayer
from tiffin.session import run_concurrently
from tiffin.sources.landing import Landing
from tiffin.sources.store import Commit, Store, Table
from tiffin.streaming.sink import get_checkpoint_path, build_micro_batch_writer

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LandingIngestJob:
    """Appends each new well-formed file to the raw table and logs the malformed ones.

    Spark's file source discovers new paths, and the file log determines what is loaded, so replaying
    a micro-batch is idempotent. The file source never reports hidden, empty or rewritten files, so
    the job also lists the folders itself on startup and every ``relist_seconds`` after that.
    """

    def __init__(self, store: Store, entity: Entity, relist_seconds: float = 300):
        self.entity = entity
        self.raw = RawLayer(store, entity)
        self.relist_seconds = relist_seconds

    def read(self) -> DataFrame:
        return self.raw.read()

    def writer(self, landing: Landing) -> DataStreamWriter:
        next_listing_time = time.monotonic()

        def load_batch(batch_df: DataFrame, _: int) -> None:
            nonlocal next_listing_time
            if time.monotonic() >= next_listing_time:
                next_listing_time = time.monotonic() + self.relist_seconds
                self.raw.load(landing, utc_now())
            elif not (new_paths_df := batch_df.dropna()).isEmpty():
                self.raw.load_listed(
                    landing, landing.described(new_paths_df), utc_now()
                )
            self.raw.store.compact_if_due()

        # The rate source triggers a micro-batch even when the file source has no new files.
        heartbeat_df = landing.spark.readStream.load(
            format="rate", numPartitions=1
        ).selectExpr("NULL AS file_path")
        writer = (
            landing.arrivals(self.entity)
            .union(heartbeat_df)
            .writeStream.foreachBatch(load_batch)
        )
        return writer.option(
            "checkpointLocation", get_checkpoint_path(self.raw.store, "arrivals")
        )


class TypedAppendJob:
    """Appends every valid raw row to the typed table without merging, and quarantines invalid rows."""

    def __init__(self, store: Store, entity: Entity):
        self.store = store
        self.entity = entity
        typed_table = Table(
            "typed",
            typed_schema(entity),
            f"{entity.description}: every valid row, typed",
        )
        store.declare(typed_table, quarantine_table(entity))

    def read(self) -> DataFrame:
        return self.store.read("typed")

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return build_micro_batch_writer(raw_df, self.store, "typed", self._apply)

    def _apply(self, commit: Commit, batch_df: DataFrame) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: commit.append(
                "quarantine", get_invalid_rows(batch_df, self.entity)
            ),
            lambda: commit.append("typed", get_valid_rows(batch_df, self.entity)),
        )


class OutOfOrderUpsertJob:
    """Upserts the latest valid row per key, even if micro-batches split load batches or arrive out of order.

    The table also stores the raw text used as a tiebreaker, so an existing row can be ranked against
    any row that arrives later.
    """

    def __init__(self, store: Store, entity: Entity):
        self.store = store
        self.entity = entity
        raw_text_fields = [
            column(
                field.text_column, StringType(), f"Raw text of {field.name}", field.tag
            )
            for field in entity.fields
            if field.text_column != field.name
        ]
        schema = StructType([*typed_schema(entity), *raw_text_fields])
        store.declare(
            Table("clean", schema, f"{entity.description}: the newest row per key"),
            quarantine_table(entity),
        )

    def read(self) -> DataFrame:
        return self.store.read("clean").selectExpr(
            *map(quoted, self.entity.clean_columns)
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return build_micro_batch_writer(raw_df, self.store, "upsert", self._apply)

    def _apply(self, commit: Commit, batch_df: DataFrame) -> None:
        entity = self.entity
        order = get_ordering_columns(entity, entity.clean_columns)
        run_concurrently(
            batch_df.sparkSession,
            lambda: commit.append("quarantine", get_invalid_rows(batch_df, entity)),
            lambda: _upsert_max_row_per_key(
                commit,
                self.store.tables["clean"],
                get_valid_rows(batch_df, entity),
                entity.key,
                order,
            ),
        )


class CleanAndDimensionJob:
    """Applies raw batches to the clean table, then applies the resulting changes to the dimension.

    Load batches must arrive complete and in chronological order. The dimension tracks its own offset,
    so it catches up if the job stops between the two steps.
    """

    def __init__(self, store: Store, entity: Entity):
        self.store = store
        self.clean = CleanLayer(store, entity)
        self.dimension = DimensionLayer(store, entity)

    def read(self) -> DataFrame:
        return self.dimension.read()

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        return build_micro_batch_writer(
            raw_df,
            self.store,
            "clean",
            self.clean.apply,
            afterwards=lambda: self.dimension.follow(self.clean),
        )


class FeedReplicaJob:
    """Maintains a current-state replica from a change feed, regardless of arrival order.

    Deleted keys are retained as tombstones, so an older insert that arrives late cannot restore them.
    """

    def __init__(
        self,
        store: Store,
        feed_schema: StructType,
        key: Sequence[str],
        order: Sequence[str],
    ):
        self.store = store
        self.key = key
        self.order = order
        store.declare(Table("replica", feed_schema, "The deciding change of each key"))

    def read(self) -> DataFrame:
        return (
            self.store.read("replica")
            .filter("change_action = 'INSERT'")
            .drop("change_action", "is_update")
        )

    def writer(self, feed_df: DataFrame) -> DataStreamWriter:
        return build_micro_batch_writer(
            feed_df.filter(IS_EFFECTIVE_CHANGE), self.store, "replica", self._apply
        )

    def _apply(self, commit: Commit, batch_df: DataFrame) -> None:
        _upsert_max_row_per_key(
            commit, self.store.tables["replica"], batch_df, self.key, self.order
        )


class DeduplicationJob:
    """Deduplicates source records across all files, no matter how late a duplicate arrives.

    Streaming state grows with the number of distinct records, so it must be kept off-heap. ``writer``
    sets the state store provider to RocksDB unless the stream's session already configures one.
    """

    def __init__(self, store: Store, entity: Entity):
        self.store = store
        self.entity = entity
        schema = StructType([raw_schema(entity)[name] for name in entity.raw_fields])
        store.declare(
            Table("records", schema, f"{entity.description}: each source record once")
        )

    def read(self) -> DataFrame:
        return self.store.read("records")

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        if not raw_df.sparkSession.conf.get(STATE_PROVIDER, None):
            raw_df.sparkSession.conf.set(STATE_PROVIDER, _ROCKSDB)
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. current_timestamp()
        # is constant within a micro-batch and is restored on replay, so it identifies the micro-batch.
        timestamped_df = raw_df.selectExpr(
            f"{struct_of(self.entity.raw_fields)} AS record",
            "current_timestamp() AS seen_at",
        )
        seen_times_df = aggregate(
            timestamped_df,
            ["record"],
            first_seen="min(seen_at)",
            last_seen="max(seen_at)",
        )
        new_records_df = seen_times_df.filter("first_seen = last_seen").selectExpr(
            "record.*"
        )
        return build_micro_batch_writer(
            new_records_df, self.store, "records", self._apply, output_mode="update"
        )

    def _apply(self, commit: Commit, batch_df: DataFrame) -> None:
        commit.append("records", batch_df)


class HourlyMonitorJob:
    """Counts total and late-arriving rows by the hour they were modified in the source."""

    _SCHEMA = StructType(
        [
            column(
                "hour_start", TimestampNTZType(), "Hour of the change in the source"
            ),
            column("row_count", LongType()),
            column("late_rows", LongType()),
            column(
                "last_batch_ts",
                TimestampNTZType(),
                "Latest load with a row of the hour",
            ),
        ]
    )

    def __init__(self, store: Store, entity: Entity, late_after_hours: int = 36):
        self.store = store
        self.entity = entity
        self.late_after_hours = late_after_hours
        store.declare(
            Table(
                "hourly",
                self._SCHEMA,
                f"{entity.description}: rows received per source hour",
            )
        )

    def read(self) -> DataFrame:
        return self.store.read("hourly")

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        valid_df = get_valid_rows(raw_df, self.entity).selectExpr(
            LOAD_TIME, f"{self.entity.zoneless_modified} AS modified"
        )
        counts_df = aggregate(
            valid_df.filter("modified IS NOT NULL").selectExpr(
                "*", f"{start_of_hour('modified')} AS hour_start"
            ),
            ["hour_start"],
            row_count="count(*)",
            late_rows=f"count_if({LOAD_TIME} - modified > INTERVAL {self.late_after_hours:d} HOURS)",
            last_batch_ts=f"max({LOAD_TIME})",
        )
        return build_micro_batch_writer(
            counts_df, self.store, "hourly", self._apply, output_mode="complete"
        )

    def _apply(self, commit: Commit, counts_df: DataFrame) -> None:
        commit.replace("hourly", counts_df)


def _upsert_max_row_per_key(
    commit: Commit,
    table: Table,
    incoming_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> None:
    """Upsert rows, keeping the max row per key by ``order``. Only files containing an incoming key are rewritten.

    A single shuffle, range-partitioned by key, serves both the ranking and the output file layout. Incoming
    rows are pre-aggregated if there is a hot key. Existing rows with a null key never match and are kept as is.
    """
    keys_df = incoming_df.selectExpr(*map(quoted, key))
    columns = table.schema.names
    row_count, has_hot_key = compute_size_stats(keys_df)
    existing_df = commit.take_files(
        table.name, keys_df.distinct() if has_hot_key else keys_df, row_count
    )
    candidates_df = (
        get_max_row_per_key_salted(incoming_df, key, order, columns, row_count)
        if has_hot_key
        else incoming_df
    )
    null_key_dfs = []
    if existing_df is not None:
        key_not_null = all_of(f"{quoted(name)} IS NOT NULL" for name in key)
        candidates_df = candidates_df.unionByName(existing_df.filter(key_not_null))
        null_key_dfs = [existing_df.filter(f"NOT ({key_not_null})")]
        row_count += existing_df.count()
    max_rows_df = get_max_row_per_key(
        repartition_by_range(candidates_df, key, row_count), key, order, columns
    )
    commit.append(table.name, union_all([max_rows_df, *null_key_dfs]))
