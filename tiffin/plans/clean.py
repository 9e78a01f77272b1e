"""The clean layer: the latest typed row per key, its change feed, and the quarantined rows."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructType, TimestampNTZType

from tiffin.functions.sqltext import literal, quoted
from tiffin.model.schemas import (
    change_schema,
    clean_schema,
    column,
    quarantine_schema,
    raw_schema,
    release_schema,
)
from tiffin.model.spec import LOAD_TIME, Entity, UpsertRules
from tiffin.operators.newest import build_merge_source, compute_source_stats
from tiffin.operators.relational import aggregate
from tiffin.operators.upsert import (
    KEYS_PER_BATCH,
    apply_upsert_changes,
    compute_upsert_changes,
)
from tiffin.operators.validation import (
    get_invalid_rows,
    is_invalid,
    typed_key_exprs,
    get_valid_rows,
)
from tiffin.plans.feeds import Feed
from tiffin.plans.raw import RawLayer
from tiffin.scratch import WriteResult
from tiffin.session import run_concurrently
from tiffin.sources.store import Commit, Store, Table

_LAST_SURROGATE_KEY = "last_surrogate_key"
_BACKFILLED = "backfilled"
_BACKFILL_MERGED = "backfill merged"

# A backfill assigns IDs in per-task ranges, 2^33 apart. This many key blocks cover two million tasks.
_BACKFILL_BLOCKS = 1 << 16

_REJECTED_BATCH_SCHEMA = StructType(
    [
        column(LOAD_TIME, TimestampNTZType(), "Time of the batch"),
        column("invalid_rows", LongType()),
    ]
)


class OnInvalid(Enum):
    """How a merge handles an invalid row."""

    QUARANTINE = "quarantine"
    """Quarantine the row and merge the rest of its batch."""
    REFUSE_BATCH = "refuse-batch"
    """Quarantine the row and reject its entire batch. Later batches are still merged."""
    FAIL = "fail"
    """Raise an error and leave the rows pending."""


class ConstraintError(RuntimeError):
    """Raised when rows violate an enforced constraint. The merge makes no changes."""


@dataclass(frozen=True)
class MergeCounts:
    """Row counts for one merge, summed over its batches."""

    inserted: int = 0
    updated: int = 0
    quarantined: int = 0


def quarantine_table(entity: Entity) -> Table:
    """Return the definition of the quarantine table, where all jobs write invalid rows."""
    return Table(
        "quarantine",
        quarantine_schema(entity),
        f"{entity.description}: invalid raw rows and their reasons",
    )


class CleanLayer:
    """An entity's clean table. With ``unique_keys``, a duplicate key within a batch is an error."""

    def __init__(
        self,
        store: Store,
        entity: Entity,
        on_invalid: OnInvalid = OnInvalid.QUARANTINE,
        unique_keys: bool = False,
    ):
        self.store = store
        self.entity = entity
        self.feed = Feed(store, "raw", LOAD_TIME)
        self.on_invalid = on_invalid
        self.unique_keys = unique_keys
        store.declare(
            Table(
                "clean",
                clean_schema(entity),
                f"{entity.description}: the latest typed row per key",
            ),
            Table(
                "changes",
                change_schema(entity),
                f"{entity.description}: changes to the clean table",
                "batch_ts",
            ),
            Table(
                "refused",
                _REJECTED_BATCH_SCHEMA,
                f"{entity.description}: batches that were refused whole",
            ),
            Table(
                "released",
                release_schema(entity),
                f"{entity.description}: rows that left the quarantine",
            ),
            quarantine_table(entity),
        )

    def read(self) -> DataFrame:
        """Read the clean table."""
        return self.store.read("clean")

    def changes(self, after: datetime | None = None) -> DataFrame:
        """Read the change feed, optionally limited to batches later than ``after``."""
        return self.store.read("changes", after)

    def quarantined(self) -> DataFrame:
        """Read the quarantined raw rows with their ``violations``."""
        return self.store.read("quarantine")

    def released(self) -> DataFrame:
        """Read the rows released from quarantine, with their original values, ``repaired`` values and outcome."""
        return self.store.read("released")

    def refused_batches(self) -> DataFrame:
        """Read the rejected batches with their invalid row counts."""
        return self.store.read("refused")

    @property
    def latest_change(self) -> datetime | None:
        return self.store.latest_time("changes")

    @property
    def backfilled_through(self) -> datetime | None:
        """The timestamp of the last backfilled batch. After a backfill, the table may contain duplicate keys."""
        return self.store.position(_BACKFILLED)

    @property
    def backfill_merged_at(self) -> datetime | None:
        """The timestamp of the first merge after a backfill."""
        return self.store.position(_BACKFILL_MERGED)

    def follow(self, raw: RawLayer, through: datetime | None = None) -> MergeCounts:
        """Merge a stored raw table's pending batches, optionally up to and including ``through``."""
        end_time = self.feed.next_stop(raw.latest_batch, through)
        return (
            self.merge(raw.read(after=self.feed.position), end_time)
            if end_time
            else MergeCounts()
        )

    def merge(self, raw: DataFrame, through: datetime | None = None) -> MergeCounts:
        """Merge the batches in ``raw`` that are later than the last merged batch."""
        batch_times = get_batch_times(self.feed.pending(raw, through))
        if not batch_times:
            return MergeCounts()
        with self.feed.consume(raw, batch_times[-1]) as (commit, pending):
            return self.apply(commit, pending, batch_times)

    def apply(
        self,
        commit: Commit,
        raw: DataFrame,
        batch_times: Sequence[datetime] | None = None,
    ) -> MergeCounts:
        """Merge complete batches in time order within ``commit``. The caller tracks its own feed position."""
        self._check(raw)
        merge_batches = partial(
            self._merge_batches, commit, batch_times or get_batch_times(raw)
        )
        not_backfilled = Feed(self.store, _BACKFILLED, LOAD_TIME).pending(raw)
        write_quarantine = partial(
            commit.append, "quarantine", get_invalid_rows(not_backfilled, self.entity)
        )
        if self.on_invalid is OnInvalid.REFUSE_BATCH:
            invalid = write_quarantine()
            rejected = commit.append(
                "refused", aggregate(invalid.rows, [LOAD_TIME], invalid_rows="count(*)")
            )
            changes = merge_batches(raw.join(rejected.rows, LOAD_TIME, "left_anti"))
        else:
            invalid, changes = run_concurrently(
                raw.sparkSession, write_quarantine, partial(merge_batches, raw)
            )
        return MergeCounts(
            changes.metrics["inserted"],
            changes.metrics["updated"],
            invalid.metrics["row_count"],
        )

    def upsert(
        self,
        commit: Commit,
        raw: DataFrame,
        batch_times: Sequence[datetime],
        batch_expr: str = LOAD_TIME,
        rules: UpsertRules | None = None,
    ) -> WriteResult:
        """Upsert the valid rows and return the changes. ``batch_expr`` maps each row to one of ``batch_times``."""
        rules = rules or self.entity.upsert
        stored = commit.take("clean", raw.selectExpr(*typed_key_exprs(self.entity)))
        key_blocks = dict(
            zip(batch_times, self._reserve_key_blocks(commit, len(batch_times)))
        )
        stats = compute_source_stats(raw, self.entity)
        row_count = stats.row_count if stored is None else 2 * stats.row_count
        changes = commit.append(
            "changes",
            compute_upsert_changes(
                stored,
                build_merge_source(raw, self.entity, batch_expr, stats),
                rules,
                key_blocks,
                row_count,
            ),
            column(
                "is_final",
                BooleanType(),
                "Whether the merge that wrote the image left it in the table",
            ),
            inserted="count_if(NOT is_update)",
            updated="count_if(change_action = 'DELETE')",
        )
        commit.append(
            "clean", apply_upsert_changes(stored, changes.rows, rules, row_count)
        )
        return changes

    def backfill(self, raw: DataFrame, read_as: Entity | None = None) -> None:
        """Bulk load all valid rows into the empty table without deduplicating. ``read_as`` overrides field parsing.

        The rows enter the change feed as inserts just before the first batch. The raw feed position does
        not advance, so the next merge reprocesses the same rows. It treats all its batches as one, and each
        key's latest row updates every clean row with that key. No row is quarantined twice.
        """
        if self.feed.position or self.backfilled_through:
            raise ValueError(
                f"{self.entity.name}: only a table that was never filled can be backfilled"
            )
        if not (batch_times := get_batch_times(raw)):
            return
        entity = read_as or self.entity
        surrogate_key = quoted(self.entity.upsert.surrogate_key)
        with self.store.commit() as commit:
            first_key = (
                self._reserve_key_blocks(commit, _BACKFILL_BLOCKS)[0] * KEYS_PER_BATCH
                + 1
            )
            surrogate_key_expr = (
                f"{first_key}L + monotonically_increasing_id() AS {surrogate_key}"
            )
            _, appended = run_concurrently(
                raw.sparkSession,
                lambda: commit.append("quarantine", get_invalid_rows(raw, entity)),
                lambda: commit.append(
                    "clean",
                    get_valid_rows(raw, entity).selectExpr("*", surrogate_key_expr),
                ),
            )
            change_time = literal(batch_times[0] - timedelta(microseconds=1))
            metadata_exprs = (
                f"{change_time} AS batch_ts",
                "'INSERT' AS change_action",
                "false AS is_update",
            )
            commit.append("changes", appended.rows.selectExpr("*", *metadata_exprs))
            commit.move(_BACKFILLED, batch_times[-1])

    def _check(self, raw: DataFrame) -> None:
        if self.on_invalid is OnInvalid.FAIL and (
            row := get_invalid_rows(raw, self.entity).first()
        ):
            reasons = ", ".join(
                f"{violation.field} is {violation.rule}" for violation in row.violations
            )
            raise ConstraintError(
                f"{self.entity.name}: batch {row[LOAD_TIME]} has a row in which {reasons}"
            )
        if self.unique_keys:
            key_counts = aggregate(
                get_valid_rows(raw, self.entity),
                [LOAD_TIME, *self.entity.key],
                copies="count(*)",
            )
            if row := key_counts.filter("copies > 1").first():
                raise ConstraintError(
                    f"{self.entity.name}: batch {row[LOAD_TIME]} repeats the key {row[1:-1]}"
                )

    def _merge_batches(
        self, commit: Commit, batch_times: Sequence[datetime], raw: DataFrame
    ) -> WriteResult:
        if not (batch_times and self.backfilled_through) or self.backfill_merged_at:
            return self.upsert(commit, raw, batch_times)
        commit.move(_BACKFILL_MERGED, batch_times[-1])
        rules = self.entity.upsert
        guarded_rules = replace(rules, guard=rules.guard or self.entity.merged_columns)
        return self.upsert(
            commit, raw, batch_times[-1:], literal(batch_times[-1]), guarded_rules
        )

    def _reserve_key_blocks(self, commit: Commit, count: int) -> range:
        first_block = -(-self.store.counter(_LAST_SURROGATE_KEY) // KEYS_PER_BATCH)
        commit.set_counter(_LAST_SURROGATE_KEY, (first_block + count) * KEYS_PER_BATCH)
        return range(first_block, first_block + count)


def get_batch_times(raw: DataFrame) -> list[datetime]:
    """Return the distinct load timestamps in ``raw``, in ascending order."""
    return sorted(time for (time,) in raw.select(LOAD_TIME).distinct().collect())


def validate_and_quarantine(store: Store, raw: DataFrame, entity: Entity) -> DataFrame:
    """Split raw rows, unchanged, into the ``accepted`` and ``quarantine`` tables; return the quarantined rows."""
    accepted_table = Table(
        "accepted",
        raw_schema(entity),
        f"{entity.description}: raw rows that break no rule",
    )
    store.declare(accepted_table, quarantine_table(entity))
    with store.commit() as commit:
        _, quarantined = run_concurrently(
            raw.sparkSession,
            lambda: commit.append("accepted", raw.filter(f"NOT {is_invalid(entity)}")),
            lambda: commit.append("quarantine", get_invalid_rows(raw, entity)),
        )
    return quarantined.rows
