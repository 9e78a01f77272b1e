"""Choose partition counts and join strategies from row counts.

Spark estimates size from compressed bytes, but warehouse rows are ten to twenty times larger once
decompressed for a sort or a broadcast. Sizing by row count keeps task memory constant as a table grows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import column_list, quoted
from tiffin.operators.relational import aggregate, get_max_row_per_key

ROWS_PER_TASK = 150_000

_STATS_BUCKETS = 1024


class SizeStats(NamedTuple):
    """The total row count, and whether a single key may exceed the target number of rows per task."""

    row_count: int
    has_hot_key: bool


def compute_size_stats(keys_df: DataFrame) -> SizeStats:
    """Count rows in a fixed number of hash buckets. An oversized bucket indicates a hot key."""
    buckets = keys_df.selectExpr(f"pmod(xxhash64(*), {_STATS_BUCKETS}) AS bucket")
    sizes = [
        size for _, size in aggregate(buckets, ["bucket"], size="count(*)").collect()
    ]
    return SizeStats(
        sum(sizes), max(sizes, default=0) > sum(sizes) / _STATS_BUCKETS + ROWS_PER_TASK
    )


def repartition_by_hash(df: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    """Hash-partition by ``key``, sizing partitions from the approximate ``row_count``."""
    return (
        df.repartition(_get_partition_count(df, row_count), *key)
        if row_count > ROWS_PER_TASK
        else df.repartition(*key)
    )


def repartition_by_range(
    df: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition by ``key``, sizing partitions from the approximate ``row_count``."""
    if row_count > ROWS_PER_TASK:
        return df.repartitionByRange(_get_partition_count(df, row_count), *key)
    return df.repartitionByRange(*key)


def get_max_row_per_key_salted(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Run ``get_max_row_per_key`` on about ``row_count`` rows, salting them to bound task size under skew.

    Rows are first pre-aggregated in evenly sized partitions. The salt is a hash of the row and its input
    partition ID, because Spark sorts a whole input partition before round-robin repartitioning. Exact
    duplicates are collapsed before any sort.
    """
    required_cols = list(dict.fromkeys([*key, *order, *columns]))
    num_partitions = _get_partition_count(df, row_count)
    salt_expr = f"CAST(pmod(xxhash64(spark_partition_id(), {column_list(required_cols)}), {num_partitions}) AS INT) AS _share"
    salted_df = df.selectExpr(*map(quoted, required_cols), salt_expr).repartitionById(
        num_partitions, "_share"
    )
    # Catalyst would optimize away a plain distinct below a max aggregate.
    deduped_df = aggregate(
        salted_df, ["_share", *required_cols], _copies="count(*)"
    ).filter("_copies > 0")
    partial_max_df = get_max_row_per_key(
        deduped_df, [*key, "_share"], order, required_cols
    )
    return get_max_row_per_key(
        repartition_by_hash(partial_max_df, key, row_count), key, order, columns
    )


def disable_broadcast_if_large(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast if the row count is large, regardless of size on disk."""
    return df.hint("merge") if row_count > ROWS_PER_TASK else df


def _get_partition_count(df: DataFrame, row_count: int) -> int:
    """Return the number of partitions needed for ``row_count``, rounded up to a multiple of the core count."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-row_count // (ROWS_PER_TASK * cores))) * cores
