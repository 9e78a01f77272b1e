"""Reports on the row-level and column-level effects of merging raw batches into a clean table."""

from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import column_list, literal, quoted, struct_of, unpivot
from tiffin.functions.times import as_zoneless
from tiffin.model.spec import FILE_NAME, LOAD_TIME, Dimension, Entity
from tiffin.operators.changes import compare_snapshots, build_feed_from_snapshots
from tiffin.operators.newest import get_current_rows, get_latest_per_batch
from tiffin.operators.relational import aggregate, union_all
from tiffin.operators.validation import is_invalid, get_typed_rows, get_valid_rows
from tiffin.reports import RawTables


def merge_counts(tables: RawTables) -> DataFrame:
    """Count invalid, superseded, inserted, updated and unchanged rows per entity and batch."""
    source_rows = union_all(
        get_typed_rows(raw, entity).selectExpr(
            f"{literal(entity.name)} AS entity",
            f"{LOAD_TIME} AS batch_ts",
            f"if(is_valid, {entity.key_text}, NULL) AS valid_key",
        )
        for entity, raw in tables
    )
    key_counts = aggregate(
        source_rows, ["entity", "valid_key", "batch_ts"], copies="count(*)"
    ).selectExpr(
        "*",
        "if(valid_key IS NULL, 0, row_number() OVER (PARTITION BY entity, valid_key ORDER BY batch_ts)) AS arrival",
    )
    unchanged_dfs = [
        _get_unchanged_rows(raw, entity)
        for entity, raw in tables
        if entity.upsert.guard
    ]
    return aggregate(
        union_all([key_counts, *unchanged_dfs]),
        ["entity", "batch_ts"],
        source_rows="sum(copies)",
        invalid_rows="sum(if(arrival = 0, copies, 0))",
        superseded_rows="sum(if(arrival > 0, copies - 1, 0))",
        inserted="count_if(arrival = 1)",
        updated="count_if(arrival > 1) - count_if(arrival IS NULL)",
        unchanged="count_if(arrival IS NULL)",
    )


def _get_unchanged_rows(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return one row, with no ``arrival`` column, per update skipped because its guard columns are unchanged."""
    guard_struct = struct_of(entity.upsert.guard)
    compared = get_latest_per_batch(raw, entity, entity.upsert.guard).selectExpr(
        "batch_ts",
        f"{guard_struct} = lag({guard_struct}) OVER {_key_batch_window(entity)} AS is_unchanged",
    )
    return compared.filter("is_unchanged").selectExpr(
        f"{literal(entity.name)} AS entity", "batch_ts"
    )


def batch_activity(
    raw: DataFrame, changes: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Count each batch's inserts, updates, and versions opened and closed, from a stored change feed and dimension."""
    period_columns = map(quoted, (dimension.start, dimension.end))
    start, end = map(as_zoneless, period_columns) if dimension.zoned else period_columns
    after_images = changes.filter("change_action = 'INSERT'")
    events = union_all(
        [
            raw.selectExpr(f"{LOAD_TIME} AS batch_ts", "'loaded' AS event"),
            after_images.selectExpr(
                "batch_ts", "if(is_update, 'updated', 'inserted') AS event"
            ),
            versions.selectExpr(
                unpivot(["batch_ts", "event"], [(start, "'opened'"), (end, "'closed'")])
            ),
        ]
    )
    return aggregate(
        events.filter("batch_ts IS NOT NULL"),
        ["batch_ts"],
        clean_inserted="count_if(event = 'inserted')",
        clean_updated="count_if(event = 'updated')",
        versions_opened="count_if(event = 'opened')",
        versions_closed="count_if(event = 'closed')",
    )


def duplicate_keys(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return keys duplicated within a batch, their distinct row counts, and whether an earlier batch had the key."""
    non_key_struct = struct_of(
        field.name for field in entity.fields if field.name not in entity.key
    )
    key_counts = aggregate(
        get_valid_rows(raw, entity).withColumnRenamed(LOAD_TIME, "batch_ts"),
        ["batch_ts", *entity.key],
        row_count="count(*)",
        distinct_rows=f"count(DISTINCT {non_key_struct})",
        files=f"count(DISTINCT {FILE_NAME})",
    )
    return key_counts.selectExpr(
        "*", f"row_number() OVER {_key_batch_window(entity)} > 1 AS key_known"
    ).filter("row_count > 1")


def file_row_outcomes(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count each file's rows by outcome: rejected, superseded within the batch, overwritten later or still live."""
    loaded = raw.selectExpr(
        FILE_NAME, f"if({is_invalid(entity)}, 'rejected', 'valid') AS fate"
    )
    merged = get_latest_per_batch(raw, entity, [FILE_NAME]).selectExpr(
        FILE_NAME,
        f"if(lead(batch_ts) OVER {_key_batch_window(entity)} IS NULL, 'live', 'overwritten') AS fate",
    )
    return aggregate(
        loaded.unionByName(merged).withColumnRenamed(FILE_NAME, "file_name"),
        ["file_name"],
        row_count="count_if(fate IN ('rejected', 'valid'))",
        rejected_rows="count_if(fate = 'rejected')",
        superseded_rows="count_if(fate = 'valid') - count_if(fate IN ('overwritten', 'live'))",
        overwritten_rows="count_if(fate = 'overwritten')",
        live_rows="count_if(fate = 'live')",
    )


def stale_overwrites(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return merges that overwrote newer data with stale data, marked ``healed`` if a later batch caught up."""
    modified_column = quoted(entity.modified)
    descending_window = f"PARTITION BY {column_list(entity.key)} ORDER BY batch_ts DESC"
    merges = get_latest_per_batch(raw, entity, [FILE_NAME, entity.modified]).selectExpr(
        "*",
        f"lead({modified_column}) OVER ({descending_window}) AS _lost",
        f"max({modified_column}) OVER ({descending_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _latest_since",
    )
    return merges.filter(f"{modified_column} < _lost").selectExpr(
        *map(quoted, entity.key),
        "batch_ts",
        f"{FILE_NAME} AS file_name",
        f"{modified_column} AS {quoted('stale_' + entity.modified)}",
        f"_lost AS {quoted('lost_' + entity.modified)}",
        "(_latest_since >= _lost) IS TRUE AS healed",
    )


def attribute_changes(raw: DataFrame, entity: Entity) -> DataFrame:
    """Count keys whose value changed per batch and tracked column, and how many changed to or from null."""
    tracked_columns = entity.dimension.attributes
    rows_with_previous = get_latest_per_batch(raw, entity, tracked_columns).selectExpr(
        "*",
        f"lag({struct_of(tracked_columns)}) OVER {_key_batch_window(entity)} AS _old",
    )
    comparisons = [
        (
            literal(name),
            f"NOT ({column} <=> _old.{column})",
            f"{column} IS NULL",
            f"_old.{column} IS NULL",
        )
        for name, column in zip(tracked_columns, map(quoted, tracked_columns))
    ]
    column_diffs = rows_with_previous.filter(
        f"_old != {struct_of(tracked_columns)}"
    ).selectExpr(
        "batch_ts",
        unpivot(["column_name", "has_changed", "is_null", "was_null"], comparisons),
    )
    return aggregate(
        column_diffs.filter("has_changed"),
        ["batch_ts", "column_name"],
        changed_keys="count(*)",
        to_null="count_if(is_null)",
        from_null="count_if(was_null)",
    )


def changes_since(raw: DataFrame, entity: Entity, cutoff: datetime) -> DataFrame:
    """Return the keys inserted or changed after ``cutoff``, and which tracked columns differ."""
    columns = [
        name
        for name in entity.dimension.attributes
        if name not in entity.upsert.insert_only
    ]
    before = get_current_rows(
        raw.filter(f"{LOAD_TIME} <= {literal(cutoff)}"), entity, columns
    )
    # A key with no row after the cutoff is unchanged, so the two sides can read disjoint batches.
    after = get_current_rows(
        raw.filter(f"{LOAD_TIME} > {literal(cutoff)}"), entity, [*columns, LOAD_TIME]
    )
    diff = compare_snapshots(before, after, entity.key, columns, carry=[LOAD_TIME])
    return diff.filter("change_type IN ('INSERT', 'UPDATE')").withColumnRenamed(
        LOAD_TIME, "last_batch_ts"
    )


def net_feed_since(raw: DataFrame, entity: Entity, cutoff: datetime) -> DataFrame:
    """Build the net change feed for the tracked columns, from the snapshot at ``cutoff`` to the current state."""
    columns = entity.dimension.attributes
    before = get_current_rows(
        raw.filter(f"{LOAD_TIME} <= {literal(cutoff)}"), entity, columns
    )
    return build_feed_from_snapshots(
        before, get_current_rows(raw, entity, columns), entity.key, columns
    )


def _key_batch_window(entity: Entity) -> str:
    return f"(PARTITION BY {column_list(entity.key)} ORDER BY batch_ts)"
