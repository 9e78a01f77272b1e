"""Skew-resistant aggregations and joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tiffin.functions.sqltext import (
    all_of,
    any_of,
    column_list,
    literal,
    quoted,
    struct_of,
)


def aggregate(df: DataFrame, group_cols: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by ``group_cols`` and compute the named SQL aggregates."""
    return df.groupBy(*map(quoted, group_cols)).agg(
        *(expr(f"{sql} AS {quoted(name)}") for name, sql in aggregates.items())
    )


def create_literal_df(
    spark: SparkSession, column_names: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from inline literals, so Spark knows its size and starts no Python worker."""
    values_sql = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"VALUES {values_sql} AS constants ({column_list(column_names)})")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_max_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    **aggregates: str,
) -> DataFrame:
    """Return the ``columns`` of each key's maximum row by ``order`` (nulls lowest), plus any ``aggregates``.

    This uses an aggregate rather than a window: with partial aggregation, each task shuffles only
    one row for a hot key.
    """
    struct_cols = [
        name for name in dict.fromkeys([*order, *columns]) if name not in key
    ]
    grouped_df = aggregate(
        df, key, _greatest=f"max({struct_of(struct_cols)})", **aggregates
    )
    select_exprs = [
        quoted(name) if name in key else f"_greatest.{quoted(name)} AS {quoted(name)}"
        for name in columns
    ]
    return grouped_df.selectExpr(*select_exprs, *map(quoted, aggregates))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    where: str = "true",
    spread_nulls_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``join_keys``, which may be skewed on one side.

    Null keys never match, and ``where`` is an additional join condition. Spark broadcasts ``lookup_df``
    only if its measured size is small, and otherwise splits skewed partitions. Splitting requires both
    inputs to come directly from a shuffle that no later step relies on, which is not the case when
    ``lookup_df`` was just grouped by the join keys. Null-safe equality gives the join its own shuffle.
    If many keys are null, ``spread_nulls_by`` names columns used to salt those rows across all partitions.
    """
    aliases = {name: f"_lookup_{position}" for position, name in enumerate(join_keys)}
    right_df = lookup_df.filter(
        all_of(f"{quoted(name)} IS NOT NULL" for name in join_keys)
    ).withColumnsRenamed(aliases)
    conditions = [
        *(f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()),
        where,
    ]
    if spread_nulls_by:
        left_is_null, right_is_null = (
            any_of(f"{quoted(name)} IS NULL" for name in names)
            for names in (join_keys, aliases.values())
        )
        conditions.append(
            f"if({left_is_null}, hash({column_list(spread_nulls_by)}), 0) = if({right_is_null}, 1, 0)"
        )
    joined_df = df.join(right_df, expr(all_of(conditions)), how)
    return joined_df.drop(*aliases.values())


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row, without shuffling a whole group to one task.

    Rows with a null in ``group_cols`` belong to no group and get null aggregates.
    """
    return join_lookup(df, aggregate(df, group_cols, **aggregates), group_cols)
