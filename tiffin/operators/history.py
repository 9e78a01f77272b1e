"""Query, audit and rebuild SCD type 2 history that may be inconsistent or out of order.

The number of versions per key is unbounded, so no step shuffles all of a key's rows to one task.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.functions.hashing import content_digest
from tiffin.functions.sqltext import any_of, column_list, literal, quoted
from tiffin.functions.times import ntz_to_utc
from tiffin.model.spec import Dimension, Entity
from tiffin.operators.newest import get_ordering_columns
from tiffin.operators.relational import (
    aggregate,
    get_max_row_per_key,
    join_lookup,
    with_group_aggregates,
)
from tiffin.operators.timeline import period_contains, build_sliced_periods
from tiffin.operators.validation import get_valid_rows
from tiffin.operators.versions import periods_to_versions, version_key_expr


def get_versions_as_of(
    versions: DataFrame, dimension: Dimension, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the versions valid at each timestamp. ``covering_rows`` above one indicates overlapping versions."""
    ts_exprs = [
        ntz_to_utc(literal(ts)) if dimension.zoned else literal(ts)
        for ts in dict.fromkeys(timestamps)
    ]
    candidates_df = versions.filter(
        any_of(
            period_contains(expr, dimension.start, dimension.end) for expr in ts_exprs
        )
    )
    as_of_df = (
        candidates_df.selectExpr(f"explode(array({', '.join(ts_exprs)})) AS as_of", "*")
        .filter(period_contains("as_of", dimension.start, dimension.end))
        .selectExpr(
            "as_of",
            *map(quoted, [*dimension.key, *dimension.attributes, dimension.start]),
        )
    )
    return with_group_aggregates(
        as_of_df, ["as_of", *dimension.key], covering_rows="count(*)"
    )


def compute_hash_keys(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each version's legacy content digest, the number of rows sharing it, and a hash key that is safe to use."""
    digests = versions.selectExpr(
        *map(quoted, [*dimension.key, dimension.start]),
        f"{content_digest([*dimension.key, *dimension.attributes])} AS content_sha1",
        f"{version_key_expr(dimension)} AS version_hk",
    )
    digest_counts = aggregate(digests, ["content_sha1"], rows_sharing="count(*)")
    joined_df = join_lookup(
        digests, digest_counts, ["content_sha1"], spread_nulls_by=["version_hk"]
    )
    return joined_df.selectExpr("* EXCEPT (version_hk)", "version_hk")


def audit_history(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the keys with inconsistent history, with a count for each type of issue.

    Versions are ordered by start and then by end, open-ended ones last, and each is compared with the
    next. Among versions that share a start, all but the last are followed by that same start, so
    they are counted in an aggregate and only the last is compared with the next distinct start.
    """
    start = quoted(dimension.start)
    end = quoted(dimension.end)
    current = quoted(dimension.current)
    stats_by_start = aggregate(
        versions,
        [*dimension.key, dimension.start],
        versions="count(*)",
        current_versions=f"count_if({current})",
        reversed_periods=f"count_if({end} < {start})",
        bad_periods=f"count_if({end} <= {start})",
        flag_conflicts=f"count_if({current} = ({end} IS NOT NULL))",
        last_end=f"if(count({end}) = count(*), max({end}), NULL)",
    )
    periods = build_sliced_periods(
        stats_by_start, dimension.key, dimension.start
    ).withColumnRenamed("valid_to", "next_start")
    same_start_gaps = "reversed_periods - if(last_end < valid_from, 1, 0)"
    same_start_overlaps = "versions - bad_periods - if(last_end <= valid_from, 0, 1)"
    audit_df = aggregate(
        periods,
        dimension.key,
        versions="sum(versions)",
        current_versions="sum(current_versions)",
        gap_count=f"sum({same_start_gaps} + if(last_end < next_start, 1, 0))",
        overlap_count=f"sum({same_start_overlaps} + if(next_start IS NULL OR last_end <= next_start, 0, 1))",
        bad_periods="sum(bad_periods)",
        flag_conflicts="sum(flag_conflicts)",
    )
    return audit_df.filter(
        "current_versions != 1 OR gap_count + overlap_count + bad_periods + flag_conflicts > 0"
    )


def repair_history(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Rebuild a contiguous history for each key, using only the start times and attributes.

    Versions with the same start are deduplicated by keeping the maximum by attributes, and
    consecutive versions with identical attributes are merged.
    """
    dedup_key = [*dimension.key, dimension.start]
    deduped_df = get_max_row_per_key(
        versions, dedup_key, dimension.attributes, [*dedup_key, *dimension.attributes]
    )
    return periods_to_versions(
        build_sliced_periods(
            deduped_df, dimension.key, dimension.start, dimension.attributes
        ),
        dimension,
    )


def build_history_by_source_time(
    raw_df: DataFrame, entity: Entity, fallback_time: str
) -> DataFrame:
    """Build versions that start at the source modification time rather than the load time.

    A row without a modification time uses the ``fallback_time`` column, or is dropped if that is null too.
    """
    attributes = [
        name
        for name in entity.dimension.attributes
        if name not in entity.upsert.insert_only
    ]
    dedup_key = [*entity.key, "_at"]
    order_cols = get_ordering_columns(entity, attributes)
    valid_df = get_valid_rows(raw_df, entity).selectExpr(
        "*", f"coalesce({column_list([entity.modified, fallback_time])}) AS _at"
    )
    deduped_df = get_max_row_per_key(
        valid_df.filter("_at IS NOT NULL"),
        dedup_key,
        order_cols,
        [*dedup_key, *attributes],
    )
    return build_sliced_periods(deduped_df, entity.key, "_at", attributes).selectExpr(
        *map(quoted, [*entity.key, *attributes]),
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
