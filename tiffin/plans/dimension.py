"""The dimension layer: SCD Type 2 history maintained from a change feed."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import literal, quoted
from tiffin.functions.times import as_zoneless
from tiffin.model.schemas import dimension_schema
from tiffin.model.spec import LOAD_TIME, Entity
from tiffin.operators.relational import union_all
from tiffin.operators.sizing import repartition_by_range, disable_broadcast_if_large
from tiffin.operators.versions import merge_history, merge_history_legacy
from tiffin.plans.clean import CleanLayer
from tiffin.plans.feeds import Feed
from tiffin.sources.store import Store, Table


@dataclass(frozen=True)
class HistoryCounts:
    """The number of versions opened and closed by one history merge."""

    opened: int = 0
    closed: int = 0


class DimensionLayer:
    """An entity's dimension and its position in a change feed whose commit timestamp column is ``time``.

    Closed versions are stored in a separate append-only table, so a merge reads and rewrites only the
    current versions, regardless of history size. ``order`` ranks the changes to one key within a
    commit, for feeds that can contain multiple changes or duplicates.
    """

    def __init__(
        self,
        store: Store,
        entity: Entity,
        time: str = "batch_ts",
        order: Sequence[str] = (),
        close_on_delete: bool = False,
    ):
        self.store = store
        self.dimension = entity.dimension
        self.feed = Feed(store, "changes", time)
        self.order = order
        self.close_on_delete = close_on_delete
        schema = dimension_schema(entity)
        store.declare(
            Table("dimension", schema, f"{entity.description}: current versions"),
            Table(
                "dimension_closed", schema, f"{entity.description}: earlier versions"
            ),
        )

    def read(self) -> DataFrame:
        """Read all versions, both current and closed."""
        return self.current().unionByName(self.store.read("dimension_closed"))

    def current(self) -> DataFrame:
        """Read the current versions without scanning the closed ones."""
        return self.store.read("dimension")

    def follow(
        self, clean: CleanLayer, through: datetime | None = None
    ) -> HistoryCounts:
        """Merge a clean table's pending changes, optionally up to and including ``through``.

        A backfill and the following merge are treated as one net change if both are pending. Duplicate
        keys left by a backfill are deduplicated to the latest row before any window is applied.
        """
        end_time = self.feed.next_stop(clean.latest_change, through)
        order = self.order
        if not end_time:
            return HistoryCounts()
        changes = clean.changes(after=self.feed.position)
        if clean.backfilled_through:
            net_time = literal(min(end_time, clean.backfill_merged_at or end_time))
            changes = changes.selectExpr(
                "* EXCEPT (batch_ts)",
                "batch_ts AS _written_at",
                f"greatest(batch_ts, {net_time}) AS batch_ts",
            )
            order = ["_written_at", LOAD_TIME, clean.entity.modified]
        return self._apply(changes, end_time, order)

    def merge(self, changes: DataFrame, inherited: DataFrame | None = None) -> None:
        """Merge the pending commits of any change feed.

        An empty dimension can be seeded with ``inherited`` versions in the same pass.
        """
        is_empty = self.store.is_empty("dimension") and self.store.is_empty(
            "dimension_closed"
        )
        end_time = self.feed.latest_pending(changes)
        if end_time or is_empty:
            self._apply(changes, end_time, self.order, inherited if is_empty else None)

    def _apply(
        self,
        changes: DataFrame,
        end_time: datetime | None,
        order: Sequence[str],
        inherited: DataFrame | None = None,
    ) -> HistoryCounts:
        dimension = self.dimension
        # Only the legacy merge ever changes a closed version.
        tables = (
            ("dimension", "dimension_closed") if dimension.legacy else ("dimension",)
        )
        with self.feed.consume(changes, end_time) as (commit, pending):
            keys = pending.selectExpr(*map(quoted, dimension.key))
            sources = [inherited, *(commit.take(table, keys) for table in tables)]
            stored = [versions for versions in sources if versions is not None]
            merged = self._merged(union_all(stored) if stored else None, pending, order)
            counts = commit.append_split(
                merged,
                quoted(dimension.current),
                *("dimension", "dimension_closed"),
                opened=self._count_pending(dimension.start),
                closed=self._count_pending(dimension.end),
            )
        return HistoryCounts(counts["opened"], counts["closed"])

    def _count_pending(self, time_column: str) -> str:
        """Return SQL that counts the versions whose ``time_column`` (start or end) is after the feed position."""
        time = (
            as_zoneless(quoted(time_column))
            if self.dimension.zoned
            else quoted(time_column)
        )
        return (
            f"count_if({time} > {literal(self.feed.position)})"
            if self.feed.position
            else f"count({quoted(time_column)})"
        )

    def _merged(
        self, stored: DataFrame | None, pending: DataFrame, order: Sequence[str]
    ) -> DataFrame:
        """Return the merged versions of the changed keys, range-partitioned by key."""
        time = self.feed.time_column
        key = self.dimension.key
        row_count = union_all(
            df.select(*key) for df in (pending, stored) if df is not None
        ).count()
        if stored is not None:
            stored = disable_broadcast_if_large(stored, row_count)
        if self.dimension.legacy:
            merged = merge_history_legacy(
                stored, pending.distinct() if order else pending, self.dimension, time
            )
        elif stored is None and not order:
            # New keys need only one window by key, which reuses the range partitioning and avoids a second shuffle.
            partitioned = repartition_by_range(pending, key, row_count)
            return merge_history(
                None, partitioned, self.dimension, time, (), self.close_on_delete
            )
        else:
            merged = merge_history(
                stored, pending, self.dimension, time, order, self.close_on_delete
            )
        return repartition_by_range(merged, key, row_count)
