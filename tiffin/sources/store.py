"""Parquet tables that are committed atomically with the feed watermarks that produced them.

Spark cannot safely overwrite a table that it is reading, and plain Parquet has no transactions.
Every write therefore goes to a new folder, and a manifest records which folders make up each table.
Publishing the manifest is the only step visible to readers: a job that stops earlier has changed nothing.
A store has one writer at a time and never deletes a file.
"""

import copy
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tiffin.functions.sqltext import column_list, literal, quoted
from tiffin.model.schemas import conform_to_schema
from tiffin.operators.relational import join_lookup, union_all
from tiffin.operators.sizing import repartition_by_range
from tiffin.scratch import WriteResult, materialize, observe_metrics, new_scratch_path
from tiffin.session import run_concurrently
from tiffin.sources.folders import Folder
from tiffin.sources.manifest import Manifest, list_manifest_paths

SMALL_FILE_BYTES = 16 << 20
COMMITS_PER_COMPACTION = 24

# Broadcast up to this many keys; above that, both sides are shuffled.
BROADCAST_KEYS = 1_000_000

_PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class LateRowsError(ValueError):
    """Raised when rows are appended to a feed at or before its watermark."""


@dataclass(frozen=True)
class Table:
    """A table definition. A table with a ``time_column`` can be consumed as a feed ordered by that column."""

    name: str
    schema: StructType
    comment: str
    time_column: str | None = None


class Store:
    """A snapshot of the tables under one folder, as of when the store was opened or last committed to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.tables: dict[str, Table] = {}
        self._manifest = Manifest.latest(self.folder)

    def declare(self, *tables: Table) -> None:
        """Register tables. New tables read as empty, and the next commit publishes them."""
        self.tables.update({table.name: table for table in tables})

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest.version

    @property
    def generation(self) -> int:
        """The number of resets so far. Progress tracked outside the manifest is scoped to a generation."""
        return self._manifest.generation

    def position(self, feed: str) -> datetime | None:
        """Return the feed's watermark: the timestamp through which it has been consumed."""
        return self._manifest.positions.get(feed)

    def counter(self, name: str) -> int:
        """Return a counter stored in the manifest, or zero if it has not been set."""
        return self._manifest.counters.get(name, 0)

    def is_empty(self, table: str) -> bool:
        return not self._folders(table)

    def latest_time(self, table: str) -> datetime | None:
        """Return the maximum value of the table's time column, without reading the table."""
        return max(self._folders(table).values(), default=None)

    def read(self, table: str, after: datetime | None = None) -> DataFrame:
        """Read the table, or only its rows later than ``after``, pruning older folders without listing them."""
        if after is None:
            return self.scan(table, self._folders(table))
        df = self.scan(
            table,
            [
                path
                for path, max_time in self._folders(table).items()
                if max_time > after
            ],
        )
        return df.filter(f"{quoted(self.tables[table].time_column)} > {literal(after)}")

    def scan(
        self, table: str, paths: Iterable[str], *extra_fields: StructField
    ) -> DataFrame:
        """Read the given store paths using a table's declared schema plus any ``extra_fields`` written there."""
        schema = StructType([*self.tables[table].schema, *extra_fields])
        full_paths = [self.folder.child(path) for path in paths]
        if not full_paths:
            return self.spark.sql("SELECT NULL WHERE false").to(schema)
        return self.spark.read.schema(schema).parquet(*full_paths)

    def compact(self) -> None:
        """Compact the small files that appends and updates have left in each table. Large files are not rewritten."""
        with self.commit() as commit:
            run_concurrently(
                self.spark,
                *(partial(commit.gather_small_files, table) for table in self.tables),
            )
            commit.set_counter("compacted_at", self.version + 1)

    def compact_if_due(self) -> None:
        """Compact the store if enough commits have accumulated since the last compaction.

        Recurring jobs call this after each step, so that the file count grows with data volume rather than with time.
        """
        if self.version - self.counter("compacted_at") >= COMMITS_PER_COMPACTION:
            self.compact()

    def unused_paths(self) -> list[str]:
        """List superseded or uncommitted writes and old manifests, for a retention job to expire between runs."""
        paths_by_table = self._manifest.folders
        referenced_paths = {path for paths in paths_by_table.values() for path in paths}
        parents = {
            *paths_by_table,
            *(
                str(parent)
                for path in referenced_paths
                for parent in PurePosixPath(path).parents[:-1]
            ),
        }
        orphaned_paths = (
            {entry for parent in parents for entry in self.folder.visible(parent)}
            - referenced_paths
            - parents
        )
        return [
            self.folder.child(path)
            for path in [
                *sorted(orphaned_paths),
                *list(list_manifest_paths(self.folder))[1:],
            ]
        ]

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage changes and publish them atomically if the block exits without an error."""
        manifest = copy.deepcopy(self._manifest)
        for name, table in self.tables.items():
            manifest.declarations[name] = {
                "comment": table.comment,
                "schema": table.schema.jsonValue(),
            }
            manifest.folders.setdefault(name, {})
        yield Commit(self, manifest)
        if manifest != self._manifest:
            manifest.publish(self.folder)
            self._manifest = manifest

    def _folders(self, table: str) -> dict[str, datetime | None]:
        return self._manifest.folders.get(table, {})


class Commit:
    """Staged changes to a store that are not yet visible to readers. Different tables may be written concurrently."""

    def __init__(self, store: Store, manifest: Manifest):
        self._store = store
        self._manifest = manifest

    def append(
        self, table: str, df: DataFrame, *extra_fields: StructField, **metrics: str
    ) -> WriteResult:
        """Append rows, conformed to the declared schema, and compute aggregate metrics while writing.

        The metrics always include ``row_count``. If the store consumes the table as a feed under the
        table's name, rows at or before its watermark are rejected, because they would never be read.
        ``extra_fields`` are additional columns that are returned with the written rows but are not part of the table.
        """
        result = self._write(table, df, metrics, *extra_fields)
        min_time = result.metrics.get("earliest")
        watermark = self._store.position(table)
        if min_time and watermark and datetime.fromisoformat(min_time) <= watermark:
            raise LateRowsError(
                f"{table} is consumed through {watermark}, so it cannot take rows of {min_time}"
            )
        return result

    def replace(self, table: str, df: DataFrame) -> WriteResult:
        """Overwrite the table with ``df``, which may be derived from the table's current contents."""
        self._manifest.folders[table].clear()
        return self._write(table, df, {})

    def append_split(
        self,
        df: DataFrame,
        condition: str,
        true_table: str,
        false_table: str,
        **metrics: str,
    ) -> dict:
        """Route each row by ``condition`` to one of two tables with the same schema in one pass, and return the metrics."""
        observed_df, observation = observe_metrics(df, **metrics)
        target_table_expr = (
            f"if({condition}, {literal(true_table)}, {literal(false_table)})"
        )
        for table, path in self._write_split(
            true_table, observed_df, target_table_expr
        ).items():
            self._manifest.folders[table][path] = None
        return observation.get

    def take(self, table: str, keys_df: DataFrame) -> DataFrame | None:
        """Delete the rows that match any of the keys and return them, or None if there are no matches.

        An update is a ``take`` followed by an ``append``. Only files that contain a matching key are
        rewritten, and only the key columns are read to find them. Callers range-partition appends by key,
        so related keys share files and rows that no longer change are not rewritten. With up to
        ``BROADCAST_KEYS`` keys, the stored rows are filtered without a shuffle or a sort.
        """
        if not self._manifest.folders[table]:
            return None
        distinct_keys_df, key_metrics = materialize(keys_df.distinct(), "keys")
        candidates_df = self.take_files(
            table, distinct_keys_df, key_metrics["row_count"]
        )
        if candidates_df is None:
            return None
        if key_metrics["row_count"] <= BROADCAST_KEYS:
            split_paths = self._write_filtered(table, candidates_df, distinct_keys_df)
        else:
            flagged_df = _range_partition_and_flag_keys(
                candidates_df,
                distinct_keys_df,
                candidates_df.count() + key_metrics["row_count"],
            )
            split_paths = self._write_split(
                table, flagged_df, "if(_wanted, 'taken', 'kept')"
            )
        if "kept" in split_paths:
            self._manifest.folders[table][split_paths["kept"]] = None
        return self._store.scan(table, [split_paths["taken"]])

    def take_files(
        self, table: str, keys_df: DataFrame, key_count: int
    ) -> DataFrame | None:
        """Remove the files containing any of the ``key_count`` keys and return all their rows, or None if none match."""
        if not self._manifest.folders[table]:
            return None
        hinted_keys_df = keys_df.hint(
            "broadcast" if key_count <= BROADCAST_KEYS else "merge"
        )
        matched_files = self._files_of(
            join_lookup(
                self._with_files(table), hinted_keys_df, keys_df.columns, "left_semi"
            )
        )
        return self._detach(table, matched_files) if matched_files else None

    def gather_small_files(self, table: str) -> None:
        """Compact a table's small files, if it has more than one, into a single folder of evenly sized files."""
        if self._manifest.folders[table]:
            small_files = self._files_of(
                self._with_files(table).filter(f"_file_bytes < {SMALL_FILE_BYTES}")
            )
            if len(small_files) > 1:
                self._write(
                    table, self._detach(table, small_files).hint("rebalance"), {}
                )

    def reset(self) -> None:
        """Truncate every table, keeping its declaration, and clear all watermarks and counters."""
        for state in (
            *self._manifest.folders.values(),
            self._manifest.positions,
            self._manifest.counters,
        ):
            state.clear()
        self._manifest.generation += 1

    def move(self, feed: str, watermark: datetime) -> None:
        """Record that a feed has been consumed through ``watermark``."""
        self._manifest.positions[feed] = watermark

    def set_counter(self, name: str, value: int) -> None:
        self._manifest.counters[name] = value

    def _write(
        self,
        table: str,
        df: DataFrame,
        metrics: dict[str, str],
        *extra_fields: StructField,
    ) -> WriteResult:
        table_def = self._store.tables[table]
        path = _new_path(table)
        if table_def.time_column:
            time_column = quoted(table_def.time_column)
            metrics = {
                **metrics,
                "earliest": f"string(min({time_column}))",
                "latest": f"string(max({time_column}))",
            }
        observed_df, observation = observe_metrics(
            conform_to_schema(df, StructType([*table_def.schema, *extra_fields])),
            **metrics,
        )
        observed_df.write.options(**_PARQUET_OPTIONS).parquet(
            self._store.folder.child(path)
        )
        metric_values = observation.get
        if metric_values["row_count"]:
            max_time = (
                datetime.fromisoformat(metric_values["latest"])
                if table_def.time_column
                else None
            )
            self._manifest.folders[table][path] = max_time
        return WriteResult(
            self._store.scan(table, [path], *extra_fields), metric_values
        )

    def _write_split(
        self, table: str, df: DataFrame, split_expr: str
    ) -> dict[str, str]:
        """Write rows partitioned by ``split_expr`` and return the path for each partition value."""
        path = _new_path(table)
        schema = StructType(
            [*self._store.tables[table].schema, StructField("split", StringType())]
        )
        labelled_df = conform_to_schema(
            df.selectExpr("*", f"{split_expr} AS split"), schema
        )
        labelled_df.write.options(**_PARQUET_OPTIONS).partitionBy("split").parquet(
            self._store.folder.child(path)
        )
        partition_names = [
            name for name in self._store.folder.names(path) if name.startswith("split=")
        ]
        return {
            name.removeprefix("split="): f"{path}/{name}" for name in partition_names
        }

    def _write_filtered(
        self, table: str, df: DataFrame, keys_df: DataFrame
    ) -> dict[str, str]:
        """Write rows matching the broadcast keys as ``taken`` and the rest as ``kept``; return the non-empty splits' paths."""
        path = _new_path(table)
        schema = self._store.tables[table].schema

        def write_partition(split: str, join_type: str) -> dict[str, str]:
            observed_df, observation = observe_metrics(
                conform_to_schema(
                    df.join(keys_df.hint("broadcast"), keys_df.columns, join_type),
                    schema,
                )
            )
            observed_df.write.options(**_PARQUET_OPTIONS).parquet(
                self._store.folder.child(f"{path}/split={split}")
            )
            return (
                {split: f"{path}/split={split}"} if observation.get["row_count"] else {}
            )

        steps = partial(write_partition, "taken", "left_semi"), partial(
            write_partition, "kept", "left_anti"
        )
        matched_paths, unmatched_paths = run_concurrently(self._store.spark, *steps)
        return matched_paths | unmatched_paths

    def _with_files(self, table: str) -> DataFrame:
        table_df = self._store.scan(table, self._manifest.folders[table])
        return table_df.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.file_size AS _file_bytes"
        )

    def _files_of(self, df: DataFrame) -> set[str]:
        """Return the source file paths, relative to the store, of rows read with ``_with_files``."""
        file_rows = df.select("_file").distinct().collect()
        return {
            unquote(path).removeprefix(self._store.folder.child(""))
            for (path,) in file_rows
        }

    def _detach(self, table: str, files: set[str]) -> DataFrame:
        """Remove files from a table's manifest entry, keeping their sibling files, and return the removed rows."""
        paths = self._manifest.folders[table]
        for folder in {file.rpartition("/")[0] for file in files} & paths.keys():
            paths.update(
                dict.fromkeys(self._store.folder.visible(folder), paths.pop(folder))
            )
        for file in files:
            del paths[file]
        return self._store.scan(table, sorted(files))


def new_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the cluster's shared scratch folder."""
    return Store(spark, new_scratch_path(spark, label))


def save_table(df: DataFrame, path: str, name: str, comment: str) -> DataFrame:
    """Create or replace a table with the schema and rows of ``df`` and read it back."""
    store = Store(df.sparkSession, path)
    store.declare(Table(name, df.schema, comment))
    with store.commit() as commit:
        return commit.replace(name, df).rows


def _range_partition_and_flag_keys(
    df: DataFrame, keys_df: DataFrame, row_count: int
) -> DataFrame:
    """Range-partition rows by key and flag those matching ``keys_df`` as ``_wanted``. Rows and keys share one shuffle."""
    combined_df = repartition_by_range(
        union_all([df, keys_df.dropna().selectExpr("*", "true AS _is_key")]),
        keys_df.columns,
        row_count,
    )
    key_first_window = f"(PARTITION BY {column_list(keys_df.columns)} ORDER BY _is_key NULLS LAST ROWS UNBOUNDED PRECEDING)"
    return combined_df.selectExpr(
        "*", f"first(_is_key) OVER {key_first_window} AS _wanted"
    ).filter("_is_key IS NULL")


def _new_path(table: str) -> str:
    return f"{table}/{uuid.uuid4().hex}"
