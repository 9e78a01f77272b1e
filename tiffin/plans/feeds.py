"""Track a consumer's position (high-water mark) in an append-only table."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import all_of, literal, quoted
from tiffin.sources.store import Commit, Store


@dataclass(frozen=True)
class Feed:
    """An incremental reader of rows whose ``time_column`` is after the position saved in ``store`` under ``name``.

    The position is kept in the store that the consumer writes to, so it is committed atomically with
    the data and reruns are idempotent.
    """

    store: Store
    name: str
    time_column: str

    @property
    def position(self) -> datetime | None:
        return self.store.position(self.name)

    def next_stop(
        self, latest: datetime | None, limit: datetime | None = None
    ) -> datetime | None:
        """Return the end time of the next read: ``latest`` capped at ``limit``, or None if nothing is pending by then."""
        end_time = min(latest, limit) if latest and limit else latest
        return (
            end_time
            if end_time and (self.position is None or self.position < end_time)
            else None
        )

    def pending(self, df: DataFrame, through: datetime | None = None) -> DataFrame:
        """Return the unconsumed rows, optionally up to and including ``through``, without advancing the position."""
        time = quoted(self.time_column)
        bounds = [(">", self.position), ("<=", through)]
        return df.filter(
            all_of(
                f"{time} {operator} {literal(bound)}"
                for operator, bound in bounds
                if bound
            )
        )

    def latest_pending(self, df: DataFrame) -> datetime | None:
        """Return the timestamp of the latest unconsumed row, or None if there is none."""
        return (
            self.pending(df).selectExpr(f"max({quoted(self.time_column)})").first()[0]
        )

    @contextmanager
    def consume(
        self, df: DataFrame, through: datetime | None
    ) -> Iterator[tuple[Commit, DataFrame]]:
        """Yield a commit and the pending rows up to and including ``through``; advance the position in that commit."""
        with self.store.commit() as commit:
            yield commit, self.pending(df, through) if through else df.filter("false")
            if self.next_stop(through):
                commit.move(self.name, through)

    def skip(self, through: datetime) -> None:
        """Mark all rows up to and including ``through`` as consumed, e.g. when migrating from another system."""
        if self.next_stop(through):
            with self.store.commit() as commit:
                commit.move(self.name, through)
