"""Exact row numbers, ranks and medians, computed without sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import column_list, quoted
from tiffin.operators.relational import aggregate, join_lookup
from tiffin.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_ROW_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at ``after + 1``.

    Rows are range-partitioned, sorted and materialized, so their positions are stable across task retries.
    Only the row count of each partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = sorted_df.selectExpr(
        "*",
        "spark_partition_id() AS _range",
        f"monotonically_increasing_id() & {(1 << _ROW_POSITION_BITS) - 1} AS _place",
    )
    materialized_df = materialize(indexed_df, "numbering").rows
    partition_sizes = dict(
        aggregate(materialized_df, ["_range"], size="count(*)").collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=after + 1,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return materialized_df.selectExpr(
        f"{offset_expr} + _place AS {quoted(output_col)}", "* EXCEPT (_range, _place)"
    )


def rank_by_count(
    df: DataFrame, group_cols: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Rank rows within their group by ``count_col`` descending; ties share a rank.

    The window runs over a group's distinct counts. Counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values, regardless of the number of rows in the group.
    """
    tie_counts = aggregate(df, [*group_cols, count_col], _ties="count(*)")
    running_count = f"sum(_ties) OVER (PARTITION BY {column_list(group_cols)} ORDER BY {quoted(count_col)} DESC)"
    ranks = tie_counts.selectExpr(
        "* EXCEPT (_ties)", f"{running_count} - _ties + 1 AS {quoted(output_col)}"
    )
    return join_lookup(df, ranks, [*group_cols, count_col])


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    bin_width: int,
) -> DataFrame:
    """Compute the exact median of a fixed-point column per group, as a double.

    A histogram identifies the one or two bins that contain the median. Only the distinct values
    in those bins are sorted, and the bin width bounds how many there can be.
    """
    value_expr = quoted(value_col)
    binned_df = df.filter(f"{value_expr} IS NOT NULL").selectExpr(
        "*", f"{value_expr} DIV {bin_width} AS _band"
    )
    bin_key = [*group_cols, "_band"]
    contains_median = "2 * _before <= _total AND _total <= 2 * (_before + _size)"

    histogram = aggregate(binned_df, bin_key, _size="count(*)").selectExpr(
        "*",
        f"sum(_size) OVER (PARTITION BY {column_list(group_cols)} ORDER BY _band) - _size AS _before",
        f"sum(_size) OVER (PARTITION BY {column_list(group_cols)}) AS _total",
    )
    median_bins = histogram.filter(contains_median).selectExpr(
        *map(quoted, bin_key), "_total", "_before AS _below_band"
    )
    value_counts = join_lookup(
        aggregate(binned_df, [*bin_key, value_col], _size="count(*)"),
        median_bins,
        bin_key,
        "inner",
    ).selectExpr(
        "*",
        f"_below_band + sum(_size) OVER (PARTITION BY {column_list(bin_key)} ORDER BY {value_expr}) - _size AS _before",
    )
    return aggregate(
        value_counts.filter(contains_median),
        group_cols,
        **{output_col: f"CAST(avg({value_expr}) AS DOUBLE)"},
    )
