"""Build validity periods from each key's timestamped rows.

All functions expect at most one row per key and timestamp. With batch timestamps a key has few rows,
so ``build_periods`` uses a single window. With timestamps from the data a key may be heavily skewed,
and ``build_sliced_periods`` gives the same result without shuffling all of its rows to one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import column_list, quoted, struct_of
from tiffin.functions.times import EPOCH, seconds_between

# A second holds at most a million distinct timestamps, and an hour the boundary rows of 3,600 one-second slices.
SLICE_SECONDS = (1, 3600)


def build_periods(
    df: DataFrame, key: Sequence[str], time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the rows where ``attributes`` change, with ``valid_from`` and ``valid_to`` (null if open-ended)."""
    window = f"(PARTITION BY {column_list(key)} ORDER BY valid_from)"
    changed_df = _drop_consecutive_duplicates(
        df.withColumnRenamed(time_col, "valid_from"), attributes, window
    )
    return changed_df.selectExpr("*", f"lead(valid_from) OVER {window} AS valid_to")


def build_sliced_periods(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    attributes: Sequence[str] | None = None,
    slice_seconds: Sequence[int] = SLICE_SECONDS,
) -> DataFrame:
    """Build validity periods like ``build_periods``, for any number of rows per key.

    Without ``attributes``, every row starts a period. Periods are computed within short time slices,
    then longer ones, and finally across the whole key; each slice length must be a multiple of the
    previous one. At most three rows per slice propagate to the next level: the last, whose end is still
    open, the first, which may continue a period from the previous slice, and the second, which would
    then end that period.
    """
    df = df.withColumnRenamed(time_col, "valid_from").selectExpr(
        "*", "NULL AS valid_to", "NULL AS _slice", "true AS _goes_on", "1 AS _place"
    )
    window = f"(PARTITION BY {column_list(key)}, _slice ORDER BY valid_from)"
    slice_exprs = [
        *(
            f"{seconds_between(EPOCH, 'valid_from')} DIV {length}"
            for length in slice_seconds
        ),
        "0",
    ]
    for level, slice_expr in enumerate(slice_exprs):
        slice_id = f"({slice_expr}) * {len(slice_exprs)} + {level}"
        df = df.selectExpr(
            "* EXCEPT (_slice)", f"if(_goes_on, {slice_id}, _slice) AS _slice"
        )
        if attributes:
            df = _drop_consecutive_duplicates(
                df, attributes, window, among="_goes_on AND _place = 1"
            )
        df = df.selectExpr(
            "* EXCEPT (valid_to, _place)",
            f"coalesce(valid_to, lead(valid_from) OVER {window}) AS valid_to",
            f"row_number() OVER {window} AS _place",
        ).selectExpr(
            "* EXCEPT (_goes_on)",
            "_goes_on AND (_place <= 2 OR valid_to IS NULL) AS _goes_on",
        )
    return df.drop("_slice", "_goes_on", "_place")


def period_contains(
    ts_expr: str, start_col: str = "valid_from", end_col: str = "valid_to"
) -> str:
    """Return a SQL predicate testing whether a timestamp is in [start, end). A null end is unbounded."""
    return f"{quoted(start_col)} <= {ts_expr} AND ({quoted(end_col)} IS NULL OR {ts_expr} < {quoted(end_col)})"


def _drop_consecutive_duplicates(
    df: DataFrame, attributes: Sequence[str], window: str, among: str = "true"
) -> DataFrame:
    """Drop rows that satisfy the ``among`` predicate and have the same ``attributes`` as the previous row in the window."""
    attributes_struct = struct_of(attributes)
    flagged_df = df.selectExpr(
        "*",
        f"{among} AND {attributes_struct} <=> lag({attributes_struct}) OVER {window} AS _repeats",
    )
    return flagged_df.filter("NOT _repeats").drop("_repeats")
