"""Reports on load history, source files and backlog, derived from the raw tables' audit columns."""

from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import case_when, literal, unpivot
from tiffin.functions.times import seconds_between
from tiffin.model.spec import FILE_MD5, FILE_NAME, FILE_TIME, LOAD_TIME, Entity
from tiffin.operators.relational import (
    aggregate,
    create_literal_df,
    join_lookup,
    union_all,
    with_group_aggregates,
)
from tiffin.operators.validation import get_valid_rows
from tiffin.reports import RawTables
from tiffin.sources.landing import FILE_FOLDER_EXPR, is_in_entity_folders

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def preview(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` arbitrary rows, with the total row count as ``table_rows``."""
    return df.limit(limit).withColumn("table_rows", df.selectExpr("count(*)").scalar())


def load_history(tables: RawTables, hours: int = 1) -> DataFrame:
    """Return the files loaded within ``hours`` hours of the latest load across all tables."""
    audit_rows = _union_audit_rows(tables)
    cutoff = audit_rows.selectExpr(
        f"max(loaded_at) - INTERVAL {hours:d} HOURS"
    ).first()[0]
    return _aggregate_file_loads(audit_rows.filter(f"loaded_at >= {literal(cutoff)}"))


def resent_files(tables: RawTables) -> DataFrame:
    """Return file loads whose checksum duplicates an earlier load into the same table, with the original load."""
    loads = with_group_aggregates(
        _aggregate_file_loads(_union_audit_rows(tables)),
        ["entity", "file_md5"],
        original="min(struct(loaded_at, file_name))",
    )
    return loads.filter("struct(loaded_at, file_name) != original").selectExpr(
        "entity",
        "file_name",
        "file_md5",
        "loaded_at",
        "original.file_name AS original_file_name",
        "original.loaded_at AS original_loaded_at",
        "row_count",
    )


def pending_counts(tables: RawTables, consumed_through: datetime) -> DataFrame:
    """Return each raw table's row count and the backlog loaded after ``consumed_through``."""
    loads = _aggregate_file_loads(_union_audit_rows(tables)).selectExpr(
        "*", f"loaded_at > {literal(consumed_through)} AS is_pending"
    )
    all_entities = create_literal_df(
        loads.sparkSession, ["entity"], [(entity.name,) for entity, _ in tables]
    )
    return aggregate(
        union_all([loads, all_entities]),
        ["entity"],
        table_rows="coalesce(sum(row_count), 0)",
        pending_rows="sum(if(is_pending, row_count, 0))",
        pending_batches="count(DISTINCT if(is_pending, loaded_at, NULL))",
        pending_files="count(DISTINCT if(is_pending, file_name, NULL))",
        oldest_pending_ts="min(if(is_pending, loaded_at, NULL))",
    )


def load_plan(archive: DataFrame, tables: RawTables) -> DataFrame:
    """Classify each archived file as LOADED, REWRITTEN, COPY, NEW or IGNORED (no matching entity)."""
    entity_expr = case_when(
        (is_in_entity_folders([entity]), literal(entity.name)) for entity, _ in tables
    )
    files = archive.selectExpr(
        "file_path", f"{entity_expr} AS entity", "md5(content) AS md5"
    )

    def unpivot_match_keys(path: str, md5: str) -> str:
        """Build SQL that emits three match keys in priority order: path and MD5, path only, MD5 only."""
        return unpivot(
            ["likeness", "same_path", "same_md5"],
            [("1", path, md5), ("2", path, "''"), ("3", "''", md5)],
        )

    join_keys = ["entity", "likeness", "same_path", "same_md5"]
    loads = _aggregate_file_loads(_union_audit_rows(tables)).selectExpr(
        "*", unpivot_match_keys("file_name", "file_md5")
    )
    latest_loads = aggregate(loads, join_keys, loaded_at="max(loaded_at)")
    matches = join_lookup(
        files.selectExpr("*", unpivot_match_keys("file_path", "md5")),
        latest_loads,
        join_keys,
    )
    best_matches = aggregate(
        matches,
        ["file_path", "entity", "md5"],
        best="min(if(loaded_at IS NULL, NULL, struct(likeness, loaded_at)))",
    )
    return best_matches.selectExpr(
        "* EXCEPT (best)",
        "coalesce(elt(best.likeness, 'LOADED', 'REWRITTEN', 'COPY'), if(entity IS NULL, 'IGNORED', 'NEW')) AS status",
        "best.loaded_at AS last_loaded_at",
    )


def folder_loads(file_log: DataFrame) -> DataFrame:
    """Summarize the outcome of each landing folder's all-or-nothing load from the run's file log."""
    new_files = file_log.filter("status IN ('LOADED', 'REJECTED', 'ABORTED')")
    return aggregate(
        new_files.selectExpr("*", f"{FILE_FOLDER_EXPR} AS folder"),
        ["folder"],
        status="if(bool_and(status = 'LOADED'), 'LOADED', 'ABORTED')",
        new_files="count(*)",
        bad_files="count_if(status = 'REJECTED')",
        first_bad_file="min(if(status = 'REJECTED', file_path, NULL))",
        rows_loaded="sum(if(status = 'LOADED', records, 0))",
    )


def lag_quantiles(raw: DataFrame, entity: Entity) -> DataFrame:
    """Return the p50, p90, p99 and maximum lag per batch, in seconds from source change to load."""
    lag_expr = (
        f"CAST(floor({seconds_between(entity.zoneless_modified, LOAD_TIME)}) AS BIGINT)"
    )
    lags = get_valid_rows(raw, entity).selectExpr(
        f"{LOAD_TIME} AS batch_ts", f"{lag_expr} AS seconds"
    )
    lag_stats = aggregate(
        lags,
        ["batch_ts"],
        row_count="count(seconds)",
        quantiles=f"percentile_approx(seconds, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
        max_lag_seconds="max(seconds)",
    )
    return lag_stats.filter("row_count > 0").selectExpr(
        "batch_ts",
        "row_count",
        "quantiles[0] AS p50_seconds",
        "quantiles[1] AS p90_seconds",
        "quantiles[2] AS p99_seconds",
        "max_lag_seconds",
    )


def _union_audit_rows(tables: RawTables) -> DataFrame:
    return union_all(
        raw.selectExpr(
            f"{literal(entity.name)} AS entity",
            f"{FILE_NAME} AS file_name",
            f"{FILE_MD5} AS file_md5",
            f"{LOAD_TIME} AS loaded_at",
            FILE_TIME,
        )
        for entity, raw in tables
    )


def _aggregate_file_loads(audit_rows: DataFrame) -> DataFrame:
    group_keys = ["entity", "file_name", "file_md5", "loaded_at"]
    return aggregate(
        audit_rows,
        group_keys,
        file_modified_at=f"max({FILE_TIME})",
        row_count="count(*)",
    )
