"""Deduplicate raw rows by keeping the latest valid row per key.

Rows are ordered by batch, then source modification time, file time, file name, the raw text of each
field, and finally file checksum. The maximum is the latest, and nulls sort lowest. Only identical
rows tie, so results never depend on input order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import all_of, column_list, quoted
from tiffin.functions.times import EPOCH
from tiffin.model.spec import (
    AUDIT_COLUMNS,
    FILE_MD5,
    FILE_NAME,
    FILE_TIME,
    LOAD_TIME,
    Entity,
)
from tiffin.operators.relational import get_max_row_per_key
from tiffin.operators.sizing import (
    SizeStats,
    repartition_by_hash,
    compute_size_stats,
    get_max_row_per_key_salted,
)
from tiffin.operators.upsert import key_bucket_expr
from tiffin.operators.validation import get_valid_rows


def get_ordering_columns(entity: Entity, columns: Sequence[str]) -> list[str]:
    """Return the columns that order typed rows by recency.

    Raw text after the last requested field cannot affect the requested ``columns``, so it is
    omitted to avoid reading and shuffling it.
    """
    remaining_cols = set(columns) - {*entity.key, entity.modified, *AUDIT_COLUMNS}
    if FILE_MD5 in columns:
        remaining_cols.add(FILE_MD5)
    order_cols = [LOAD_TIME, entity.modified, FILE_TIME, FILE_NAME]
    for field in entity.fields:
        if remaining_cols:
            order_cols.append(field.text_column)
            remaining_cols.discard(field.name)
    return [*order_cols, FILE_MD5] if FILE_MD5 in columns else order_cols


def recency_expr(entity: Entity) -> str:
    """Return a SQL struct expression that orders raw rows by recency, whether or not they are valid."""
    modified_expr = entity.field(entity.modified).expression
    tie_breakers = column_list([FILE_TIME, FILE_NAME, *entity.raw_fields, FILE_MD5])
    return f"struct({LOAD_TIME}, {modified_expr} AS _modified, {tie_breakers})"


def get_latest_per_batch(
    raw_df: DataFrame,
    entity: Entity,
    columns: Sequence[str],
    batch_expr: str = LOAD_TIME,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Return the key, ``batch_ts`` and ``columns`` of the latest valid row per key and batch.

    Even a hot key keeps at most one row per batch, so downstream windows by key are bounded
    by the number of loads. ``batch_expr`` can group several loads into one batch. If the input is
    already partitioned by columns derived from the key, pass them as ``dealt_by`` to avoid another shuffle.
    """
    valid_df = _get_valid_rows_with_batch_ts(raw_df, entity, batch_expr, dealt_by)
    group_cols = [*dealt_by, *entity.key, "batch_ts"]
    return get_max_row_per_key(
        valid_df,
        group_cols,
        get_ordering_columns(entity, columns),
        list(dict.fromkeys([*group_cols, *columns])),
    )


def build_merge_source(
    raw_df: DataFrame,
    entity: Entity,
    batch_expr: str = LOAD_TIME,
    size: SizeStats | None = None,
) -> DataFrame:
    """Return the latest valid row per key and batch, with the columns needed by the entity's upsert.

    If ``size`` is given, rows are repartitioned before sorting to bound the size of each task. They are
    partitioned directly by the upsert's key buckets, unless a hot key requires salted pre-aggregation.
    """
    if size is None:
        return get_latest_per_batch(raw_df, entity, entity.merge_inputs, batch_expr)
    if not size.has_hot_key:
        bucketed_df = repartition_by_hash(
            _with_key_buckets(raw_df, entity), ["_lane"], size.row_count
        )
        return get_latest_per_batch(
            bucketed_df, entity, entity.merge_inputs, batch_expr, dealt_by=["_lane"]
        )
    group_cols = [*entity.key, "batch_ts"]
    order_cols = get_ordering_columns(entity, entity.merge_inputs)
    columns = list(dict.fromkeys([*group_cols, *entity.merge_inputs]))
    return get_max_row_per_key_salted(
        _get_valid_rows_with_batch_ts(raw_df, entity, batch_expr),
        group_cols,
        order_cols,
        columns,
        size.row_count,
    )


def compute_source_stats(raw_df: DataFrame, entity: Entity) -> SizeStats:
    """Compute size statistics for the raw rows with a parseable key. Only the key fields are read."""
    return compute_size_stats(_with_key_buckets(raw_df, entity).select("_lane"))


def get_current_rows(
    raw_df: DataFrame, entity: Entity, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the key and ``columns`` of each key's latest row, with aggregates over all its valid rows.

    Insert-only columns keep their originally inserted values, as in the clean table.
    """
    insert_only_aggs = {}
    for name in [name for name in columns if name in entity.upsert.insert_only]:
        tie_breakers = column_list(get_ordering_columns(entity, [name])[1:])
        insert_only_aggs[name] = (
            f"max_by({quoted(name)}, struct({EPOCH} - {LOAD_TIME}, {tie_breakers}))"
        )
    latest_cols = [
        name
        for name in dict.fromkeys([*entity.key, *columns])
        if name not in insert_only_aggs
    ]
    order_cols = get_ordering_columns(entity, latest_cols)
    return get_max_row_per_key(
        get_valid_rows(raw_df, entity),
        entity.key,
        order_cols,
        latest_cols,
        **insert_only_aggs,
        **aggregates,
    )


def get_latest_by_source_time(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return each key's most recently modified valid row across all batches, with the key's ``row_count``."""
    order_cols = [entity.modified, *get_ordering_columns(entity, entity.clean_columns)]
    return get_max_row_per_key(
        get_valid_rows(raw_df, entity),
        entity.key,
        order_cols,
        entity.clean_columns,
        row_count="count(*)",
    )


def _get_valid_rows_with_batch_ts(
    raw_df: DataFrame,
    entity: Entity,
    batch_expr: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    return get_valid_rows(raw_df, entity, passthrough_cols).selectExpr(
        "*", f"{batch_expr} AS batch_ts"
    )


def _with_key_buckets(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Add each raw row's key bucket as ``_lane``. Rows without a parseable key are invalid and are dropped."""
    key_exprs = {f"_key_{name}": entity.field(name).expression for name in entity.key}
    keyed_df = raw_df.selectExpr(
        "*", *(f"{expr} AS {quoted(name)}" for name, expr in key_exprs.items())
    )
    has_key = all_of(f"{quoted(name)} IS NOT NULL" for name in key_exprs)
    bucket_expr = f"explode(if({has_key}, array({key_bucket_expr(column_list(key_exprs))}), NULL)) AS _lane"
    return keyed_df.selectExpr(f"* EXCEPT ({column_list(key_exprs)})", bucket_expr)
