"""Upsert any number of batches in one pass (slowly changing dimension, type 1).

Merging batches one at a time would rewrite the table once per batch. Instead, window functions over
each target row and its matching source rows, in batch order, give the same result along with every
intermediate change. The output is a change feed whose final post-images are the table's new rows.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import column_list, literal, quoted, struct_of
from tiffin.model.spec import UpsertRules
from tiffin.operators.relational import union_all
from tiffin.operators.sizing import (
    repartition_by_hash,
    repartition_by_range,
    disable_broadcast_if_large,
)

# Each batch has a block of surrogate keys, and its new rows are hashed into buckets. Bucket n assigns
# the block's keys n, n + KEY_BUCKETS, ... so assignment needs neither a global sort nor a counting pass,
# and a row's surrogate key depends only on its first batch, not on which batches are merged together.
KEYS_PER_BATCH = 1 << 38
KEY_BUCKETS = 1 << 16


def key_bucket_expr(row_key_sql: str) -> str:
    """Return the SQL expression for a row's hash bucket, given its comma-separated key columns."""
    return f"pmod(xxhash64({row_key_sql}), {KEY_BUCKETS})"


def with_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""
    existing_cols = set(df.columns)
    default_exprs = [
        f"{expr} AS {quoted(name)}"
        for name, expr in defaults.items()
        if name not in existing_cols
    ]
    return df.selectExpr("*", *default_exprs) if default_exprs else df


def compute_upsert_changes(
    target_df: DataFrame | None,
    source_df: DataFrame,
    rules: UpsertRules,
    key_blocks: Mapping[datetime, int] | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Compute the change feed produced by merging ``source_df`` in batch order.

    ``source_df`` must have at most one row per key and ``batch_ts``, and may already include the key
    bucket ``_lane``. ``target_df`` holds the table's existing rows for those keys. ``key_blocks`` maps
    each batch to the index of an unused block of surrogate keys; without it, new rows get a null
    surrogate key. ``row_count`` is the approximate total of both inputs and is used to size partitions.

    The result has ``batch_ts``, ``change_action``, ``is_update``, ``is_final`` and the table's columns.
    An update is a DELETE of the pre-image and an INSERT of the post-image. Rows marked ``is_final``
    are those left in the table after the last batch.
    """
    control_cols = ("_lane", "batch_ts", *rules.key, *rules.on_insert.values())
    data_cols = [name for name in source_df.columns if name not in control_cols]
    update_cols = [name for name in data_cols if name not in rules.insert_only]
    preserved_cols = [
        name
        for name in dict.fromkeys([*data_cols, *rules.defaults])
        if name not in update_cols
    ]

    # A backfilled table may contain duplicate keys. Each such row gets its own window partition.
    row_key_sql = column_list(
        rules.key if target_df is None else [*rules.key, rules.surrogate_key]
    )
    window = f"(PARTITION BY _lane, {row_key_sql} ORDER BY batch_ts)"
    df = _match_source_to_target(
        target_df, with_defaults(source_df, rules.defaults), rules, row_count
    )
    if target_df is not None or "_lane" not in source_df.columns:
        df = repartition_by_hash(
            df.drop("_lane").selectExpr(
                "*", f"{key_bucket_expr(row_key_sql)} AS _lane"
            ),
            ["_lane"],
            row_count,
        )
    if rules.on_insert:
        df = _with_insert_values(df, rules, window)
    if rules.guard:
        df = _drop_unchanged_rows(df, rules, window)

    changes_df = df.selectExpr(
        *map(quoted, ["_lane", "batch_ts", rules.surrogate_key, *rules.key]),
        *(
            f"first({name}) OVER {window} AS {name}"
            for name in map(quoted, preserved_cols)
        ),
        f"lag({struct_of(update_cols)}) OVER {window} AS _old",
        f"{struct_of(update_cols)} AS _new",
        f"lead(batch_ts) OVER {window} IS NULL AS _is_last",
        f"first(batch_ts) OVER {window} AS _first_batch",
    ).filter("batch_ts IS NOT NULL")
    keyed_df = _with_surrogate_keys(
        changes_df, quoted(rules.surrogate_key), row_key_sql, key_blocks or {}
    )
    return _to_change_rows(
        keyed_df, [rules.surrogate_key, *rules.key, *preserved_cols], update_cols
    )


def apply_upsert_changes(
    target_df: DataFrame | None,
    changes_df: DataFrame,
    rules: UpsertRules,
    row_count: int = 0,
) -> DataFrame:
    """Apply changes from ``compute_upsert_changes`` to ``target_df`` and range-partition the result by key."""
    final_images = changes_df.filter("is_final").drop(
        "change_action", "is_update", "is_final"
    )
    row_key = [*rules.key, rules.surrogate_key]
    if target_df is None:
        return repartition_by_range(
            final_images.drop("batch_ts"), row_key, row_count
        ).sortWithinPartitions(*row_key)
    partitioned_df = repartition_by_range(
        union_all([final_images, target_df]), row_key, row_count
    )
    is_last = f"lead(batch_ts) OVER (PARTITION BY {column_list(row_key)} ORDER BY batch_ts) IS NULL AS _is_last"
    return (
        partitioned_df.selectExpr("*", is_last)
        .filter("_is_last")
        .drop("batch_ts", "_is_last")
    )


def _match_source_to_target(
    target_df: DataFrame | None,
    source_df: DataFrame,
    rules: UpsertRules,
    row_count: int,
) -> DataFrame:
    """Add any matching surrogate key to each source row, then union with the target rows (null ``batch_ts``)."""
    if target_df is None:
        return source_df.selectExpr(
            "*", f"CAST(NULL AS BIGINT) AS {quoted(rules.surrogate_key)}"
        )
    target_keys = disable_broadcast_if_large(
        target_df.select(*rules.key, rules.surrogate_key), row_count
    )
    return union_all([source_df.join(target_keys, list(rules.key), "left"), target_df])


def _with_insert_values(df: DataFrame, rules: UpsertRules, window: str) -> DataFrame:
    is_insert = f"batch_ts IS NOT NULL AND row_number() OVER {window} = 1"
    value_exprs = [
        f"if({is_insert}, {quoted(insert_col)}, {quoted(name)}) AS {quoted(name)}"
        for name, insert_col in rules.on_insert.items()
    ]
    return df.selectExpr(f"* EXCEPT ({column_list(rules.on_insert)})", *value_exprs)


def _drop_unchanged_rows(df: DataFrame, rules: UpsertRules, window: str) -> DataFrame:
    """Drop rows whose change-detection (guard) columns are unchanged.

    Equality is transitive, so comparing with the previous row is equivalent to comparing with the last
    applied row. The ``guard_blind_to_null`` column needs extra handling: within a run of otherwise equal
    rows, a stored null is never replaced, and a stored value is always the last non-null value seen.
    """
    guard_struct = struct_of(rules.guard)
    flagged_df = df.selectExpr(
        "*", f"NOT ({guard_struct} <=> lag({guard_struct}) OVER {window}) AS _differs"
    )
    if rules.guard_blind_to_null is None:
        return flagged_df.filter("_differs")
    value_expr = quoted(rules.guard_blind_to_null)
    run_starts_non_null = (
        f"last(if(_differs, {value_expr} IS NOT NULL, NULL), true) OVER {window}"
    )
    filled_df = flagged_df.selectExpr(
        "*",
        f"if({run_starts_non_null}, last({value_expr}, true) OVER {window}, NULL) AS _held",
    )
    return filled_df.selectExpr("*", f"lag(_held) OVER {window} AS _before").filter(
        f"_differs OR {value_expr} != _before"
    )


def _with_surrogate_keys(
    changes_df: DataFrame,
    surrogate_key: str,
    row_key_sql: str,
    key_blocks: Mapping[datetime, int],
) -> DataFrame:
    """Assign each new key the next surrogate key in its bucket. The running insert count increments once per new key."""
    if not key_blocks:
        return changes_df
    bucket_window = f"(PARTITION BY _lane, _first_batch ORDER BY {row_key_sql}, batch_ts ROWS UNBOUNDED PRECEDING)"
    block_expr = f"map({', '.join(f'{literal(batch_ts)}, {block}L' for batch_ts, block in key_blocks.items())})[_first_batch]"
    new_key_expr = f"{block_expr} * {KEYS_PER_BATCH} + 1 + _lane + (count_if(_old IS NULL) OVER {bucket_window} - 1) * {KEY_BUCKETS}"
    return changes_df.selectExpr(
        f"* EXCEPT ({surrogate_key})",
        f"coalesce({surrogate_key}, {new_key_expr}) AS {surrogate_key}",
    )


def _to_change_rows(
    changes_df: DataFrame, shared_cols: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """Emit one change feed row per insert and two per update. The pre- and post-image have the same ``shared_cols``."""
    exploded_df = changes_df.selectExpr(
        "*", "explode(if(_old IS NULL, array(true), array(false, true))) AS _is_new"
    )
    return exploded_df.selectExpr(
        "batch_ts",
        "if(_is_new, 'INSERT', 'DELETE') AS change_action",
        "_old IS NOT NULL AS is_update",
        "_is_new AND _is_last AS is_final",
        *map(quoted, shared_cols),
        *(
            f"if(_is_new, _new.{name}, _old.{name}) AS {name}"
            for name in map(quoted, update_cols)
        ),
    )
