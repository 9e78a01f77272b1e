"""Warehouse pipeline that loads each entity's files through the raw, clean and dimension layers.

Each step writes its output and its feed offset in a single commit. An interrupted run is therefore
safe to restart: it processes pending work without repeating committed steps.
"""

import time
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tiffin.functions.sqltext import literal
from tiffin.functions.times import utc_now
from tiffin.model.entities import ENTITIES
from tiffin.model.schemas import column
from tiffin.model.spec import LOAD_TIME, Entity
from tiffin.operators.relational import union_all
from tiffin.plans.clean import CleanLayer, MergeCounts, OnInvalid
from tiffin.plans.dimension import DimensionLayer, HistoryCounts
from tiffin.plans.raw import OnMalformed, RawLayer
from tiffin.session import run_concurrently
from tiffin.sources.landing import Landing
from tiffin.sources.store import Store, Table

_RUN_LOG_SCHEMA = StructType(
    [
        column("run_ts", TimestampNTZType(), "Time of the run"),
        column("entity", StringType()),
        column("files_loaded", LongType(), "Landed files loaded so far"),
        column("files_rejected", LongType(), "Malformed files met so far"),
        column("raw_rows", LongType()),
        column("quarantined_rows", LongType()),
        column("clean_rows", LongType()),
        column("dimension_rows", LongType(), "Null without a dimension"),
        column(
            "current_rows",
            LongType(),
            "Current versions; equals clean_rows when the layers agree",
        ),
        column("run_files_loaded", LongType(), "Files that this run loaded"),
        column(
            "run_files_rejected",
            LongType(),
            "Malformed files that this run was the first to meet",
        ),
        column("rows_loaded", LongType()),
        column("rows_quarantined", LongType()),
        column("clean_inserted", LongType()),
        column("clean_updated", LongType()),
        column(
            "change_rows", LongType(), "Images recorded: one per insert, two per update"
        ),
        column("versions_opened", LongType(), "Null without a dimension"),
        column("versions_closed", LongType(), "Null without a dimension"),
        column("seconds", DoubleType(), "How long the load and the merges took"),
    ]
)


@dataclass(frozen=True)
class ErrorPolicy:
    """How a run handles bad input. By default it rejects malformed files, quarantines invalid rows and continues."""

    on_malformed: OnMalformed = OnMalformed.REJECT_FILE
    on_invalid: OnInvalid = OnInvalid.QUARANTINE
    unique_keys: bool = False


class EntityTables:
    """The layers of a single entity, in a dedicated store under the warehouse folder."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        entity: Entity,
        error_policy: ErrorPolicy = ErrorPolicy(),
    ):
        self.entity = entity
        self.tolerance = error_policy
        self.store = Store(spark, f"{path}/{entity.name}")
        self.store.declare(
            Table(
                "runs", _RUN_LOG_SCHEMA, f"{entity.description}: the counts of each run"
            )
        )
        self.raw = RawLayer(self.store, entity)
        self.clean = CleanLayer(
            self.store, entity, error_policy.on_invalid, error_policy.unique_keys
        )
        self.dimension = (
            DimensionLayer(self.store, entity, close_on_delete=True)
            if entity.dimension
            else None
        )

    def create_missing(self) -> None:
        """Commit the table definitions, rejecting a switch to or from legacy rules once data has been merged."""
        is_legacy = int(bool(self.entity.dimension and self.entity.dimension.legacy))
        if self.clean.feed.position and self.store.counter("legacy_rules") != is_legacy:
            raise ValueError(
                f"{self.entity.name} was merged under other rules; reset it or use another folder"
            )
        with self.store.commit() as commit:
            commit.set_counter("legacy_rules", is_legacy)

    def merge_clean(self, through: datetime | None = None) -> MergeCounts:
        """Merge the pending raw batches, up to an optional cutoff, into the clean table."""
        return self.clean.follow(self.raw, through)

    def merge_dimension(self, through: datetime | None = None) -> HistoryCounts | None:
        """Merge the clean table's pending changes, up to an optional cutoff, into the dimension if there is one."""
        return self.dimension and self.dimension.follow(self.clean, through)

    def catch_up(self) -> tuple[MergeCounts, HistoryCounts | None]:
        """Bring the clean table and the dimension up to date with the raw table."""
        return self.merge_clean(), self.merge_dimension()

    def run(
        self, landing: Landing, run_time: datetime, prefixes: Sequence[str] = ("",)
    ) -> dict[str, float | None]:
        """Load the new files under ``prefixes`` as the batch ``run_time``, merge them, and return the run metrics."""
        start_time = time.monotonic()
        entity_prefixes = self.entity.narrowed(prefixes)
        self.create_missing()
        self.store.compact_if_due()
        load_counts = (
            self.raw.load(
                landing, run_time, self.tolerance.on_malformed, entity_prefixes
            )[1:]
            if entity_prefixes
            else (0, 0, 0)
        )
        merge_counts, history_counts = self.catch_up()
        return {
            **dict(
                zip(
                    ("run_files_loaded", "run_files_rejected", "rows_loaded"),
                    load_counts,
                )
            ),
            "rows_quarantined": merge_counts.quarantined,
            "clean_inserted": merge_counts.inserted,
            "clean_updated": merge_counts.updated,
            "change_rows": merge_counts.inserted + 2 * merge_counts.updated,
            "versions_opened": history_counts and history_counts.opened,
            "versions_closed": history_counts and history_counts.closed,
            "seconds": round(time.monotonic() - start_time, 3),
        }

    def reset(self) -> None:
        """Truncate all layers and clear the feed offsets and file log, keeping the table definitions."""
        with self.store.commit() as commit:
            commit.reset()

    def reload(self, raw_df: DataFrame, run_time: datetime) -> None:
        """Reset the entity and rebuild it from raw rows, loaded as the single batch ``run_time``."""
        self.reset()
        self.raw.adopt(
            raw_df.selectExpr(
                f"* EXCEPT ({LOAD_TIME})", f"{literal(run_time)} AS {LOAD_TIME}"
            )
        )
        self.catch_up()

    def log_run(
        self, run_time: datetime, metrics: dict[str, float | None]
    ) -> DataFrame:
        """Append the run metrics and the current file and row counts to the run log, and return the new row."""
        files_df = (
            self.raw.file_log().selectExpr("file_path", "md5", "status").distinct()
        )
        tables = [
            "raw",
            "quarantine",
            "clean",
            *(["dimension", "dimension_closed"] if self.dimension else []),
        ]
        items_df = union_all(
            [
                files_df.selectExpr("status AS item"),
                *(
                    self.store.read(table).selectExpr(f"{literal(table)} AS item")
                    for table in tables
                ),
            ]
        )
        metric_exprs = [
            "count_if(item = 'LOADED') AS files_loaded",
            "count_if(item = 'REJECTED') AS files_rejected",
            "count_if(item = 'raw') AS raw_rows",
            "count_if(item = 'quarantine') AS quarantined_rows",
            "count_if(item = 'clean') AS clean_rows",
        ]
        if self.dimension:
            metric_exprs.append(
                "count_if(item IN ('dimension', 'dimension_closed')) AS dimension_rows"
            )
            metric_exprs.append("count_if(item = 'dimension') AS current_rows")
        metric_exprs += [
            f"{value} AS {name}" for name, value in metrics.items() if value is not None
        ]
        log_entry_df = items_df.selectExpr(
            f"{literal(run_time)} AS run_ts",
            f"{literal(self.entity.name)} AS entity",
            *metric_exprs,
        )
        with self.store.commit() as commit:
            return commit.append("runs", log_entry_df).rows


class Warehouse:
    """The tables of several entities under one folder. Entities are processed independently."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        entities: Iterable[Entity] = ENTITIES.values(),
        error_policy: ErrorPolicy = ErrorPolicy(),
    ):
        self.spark = spark
        self.entities = {
            entity.name: EntityTables(spark, path, entity, error_policy)
            for entity in entities
        }

    def __getitem__(self, name: str) -> EntityTables:
        return self.entities[name]

    def for_each(self, step: Callable[[EntityTables], Any]) -> list[Any]:
        """Run a step for all entities concurrently. A failure in one entity does not stop the others."""
        return run_concurrently(
            self.spark, *(partial(step, tables) for tables in self.entities.values())
        )

    def run(
        self, landing: Landing, run_time: datetime, prefixes: Sequence[str] = ("",)
    ) -> DataFrame:
        """Run the full pipeline for every entity and return the new run log rows."""
        entities = [tables.entity for tables in self.entities.values()]
        if unmatched_prefixes := [
            prefix
            for prefix in prefixes
            if not any(entity.narrowed([prefix]) for entity in entities)
        ]:
            raise ValueError(
                f"{unmatched_prefixes} lie outside the folders of {list(self.entities)}"
            )

        def run_entity(tables: EntityTables) -> DataFrame:
            return tables.log_run(run_time, tables.run(landing, run_time, prefixes))

        return union_all(self.for_each(run_entity))

    def run_log(self) -> DataFrame:
        """Return the combined run log of all entities."""
        return union_all(tables.store.read("runs") for tables in self.entities.values())


def run_warehouse(
    spark: SparkSession,
    landing_path: str,
    warehouse_path: str,
    entities: Iterable[Entity] = ENTITIES.values(),
    run_time: datetime | None = None,
    error_policy: ErrorPolicy = ErrorPolicy(),
    prefixes: Sequence[str] = ("",),
) -> DataFrame:
    """Load a landing folder into a warehouse folder and return one row of metrics per entity.

    ``run_time`` is in UTC and defaults to the current time. It must increase with each load.
    ``prefixes`` restrict the load to specific files, folders or filename prefixes; no other file is opened.
    """
    landing = Landing(spark, landing_path)
    if not landing.folder.exists():
        raise FileNotFoundError(f"there is no landing folder {landing.folder.path}")
    return Warehouse(spark, warehouse_path, entities, error_policy).run(
        landing, run_time or utc_now(), prefixes
    )
