"""Merge changes into a slowly changing dimension (SCD Type 2).

Both merges apply any number of commits in one pass, with the same result as applying them in order.
Changes are deduplicated per key and commit before any window, and stored versions are only joined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.functions.hashing import content_digest, row_hash
from tiffin.functions.sqltext import all_of, column_list, quoted, struct_of
from tiffin.functions.times import ntz_to_utc
from tiffin.model.spec import Dimension
from tiffin.operators.changes import IS_EFFECTIVE_CHANGE
from tiffin.operators.relational import (
    aggregate,
    get_max_row_per_key,
    join_lookup,
    union_all,
)
from tiffin.operators.timeline import build_periods


def version_key_expr(dimension: Dimension) -> str:
    """Return the SQL for a version's hash key. It includes the start time, so a recurring value gets a new key."""
    return row_hash([*dimension.key, *dimension.attributes, dimension.start])


def periods_to_versions(periods: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert periods with ``valid_from`` and ``valid_to`` columns to dimension rows."""
    versions = periods.selectExpr(
        *map(quoted, [*dimension.key, *dimension.attributes]),
        f"valid_from AS {quoted(dimension.start)}",
        f"valid_to AS {quoted(dimension.end)}",
        f"valid_to IS NULL AS {quoted(dimension.current)}",
    )
    return versions.selectExpr(
        f"{version_key_expr(dimension)} AS {quoted(dimension.hash_key)}", "*"
    )


def merge_history(
    stored: DataFrame | None,
    feed: DataFrame,
    dimension: Dimension,
    time: str,
    order: Sequence[str] = (),
    close_on_delete: bool = False,
) -> DataFrame:
    """Merge ``feed`` into the ``stored`` versions and return all versions. Closed versions never change.

    For each key and ``time``, the last post-image by ``order`` is used; without ``order`` the feed must
    contain only one. An image equal to a current version is a no-op. Any other closes the key's current
    versions and opens a new one. Hard deletes are ignored, or only close versions if ``close_on_delete`` is set.
    """
    key = list(dimension.key)
    attributes = list(dimension.attributes)
    changes = _conform_feed(
        feed.filter(
            IS_EFFECTIVE_CHANGE if close_on_delete else "change_action = 'INSERT'"
        ),
        dimension,
        time,
    )
    if order:
        changes = get_max_row_per_key(
            changes, [*key, "_at"], order, [*key, "_at", "change_action", *attributes]
        )
    states = changes.selectExpr(
        *map(quoted, key),
        "_at",
        f"if(change_action = 'INSERT', {struct_of(attributes)}, NULL) AS _image",
    )
    if stored is None:
        return _open_versions(states, dimension)

    states = _drop_leading_unchanged_states(states, stored, dimension)
    close_times = aggregate(states, key, _closed_at="min(_at)")
    existing = join_lookup(stored, close_times, key, where=quoted(dimension.current))
    return _close_versions(existing, dimension, "_closed_at IS NOT NULL").unionByName(
        _open_versions(states, dimension)
    )


def merge_history_legacy(
    stored: DataFrame | None, feed: DataFrame, dimension: Dimension, time: str
) -> DataFrame:
    """Run the legacy merge, where a change matches every version with the same key and ``match_on`` attributes.

    An update's pre-image closes all matching versions, including those already closed. A post-image
    opens a version only if nothing matched before its commit, and a null attribute never matches.
    Because versions are never removed, it is enough to know for each match key whether it is stored,
    when it was first inserted and when it was last closed.
    """
    match_columns = [*dimension.key, *dimension.legacy.match_on]
    all_not_null = all_of(f"{quoted(name)} IS NOT NULL" for name in match_columns)
    match_expr = f"if({all_not_null}, {struct_of(match_columns)}, NULL) AS _match"

    changes = _conform_feed(feed, dimension, time)
    candidates = changes.filter("change_action = 'INSERT'").selectExpr(
        f"xxhash64({content_digest(dimension.legacy.hashed)}) AS {quoted(dimension.hash_key)}",
        *map(quoted, [*dimension.key, *dimension.attributes]),
        f"_at AS {quoted(dimension.start)}",
        f"NULL AS {quoted(dimension.end)}",
        f"true AS {quoted(dimension.current)}",
        match_expr,
        "_at AS _inserted_at",
    )
    if stored is not None:
        candidates = union_all([stored.selectExpr("*", match_expr), candidates])
    close_events = changes.filter("change_action = 'DELETE' AND is_update").selectExpr(
        match_expr, "_at AS _closing_at"
    )
    occurrences = candidates.selectExpr(
        "_match", "_inserted_at", "_inserted_at IS NULL AS _is_stored"
    )
    match_stats = aggregate(
        union_all([occurrences, close_events]),
        ["_match"],
        _opened_at="if(bool_or(_is_stored), NULL, min(_inserted_at))",
        _closed_at="max(_closing_at)",
        _has_repeats="max(_inserted_at) IS NOT NULL AND (bool_or(_is_stored) OR min(_inserted_at) < max(_inserted_at))",
    ).filter("_has_repeats OR _closed_at IS NOT NULL")
    versions = join_lookup(
        candidates,
        match_stats,
        ["_match"],
        spread_nulls_by=[*dimension.key, dimension.start],
    ).filter(
        "_inserted_at IS NULL OR _has_repeats IS NOT TRUE OR _inserted_at = _opened_at"
    )
    existed_before_close = "_inserted_at IS NULL OR _inserted_at < _closed_at"
    return _close_versions(
        versions, dimension, all_of(["_closed_at IS NOT NULL", existed_before_close])
    )


def _conform_feed(feed: DataFrame, dimension: Dimension, time: str) -> DataFrame:
    """Cast the feed to the dimension's types and expose each change's timestamp as ``_at``."""
    return feed.selectExpr(
        f"* EXCEPT ({column_list([time, *dimension.as_text])})",
        *(
            f"CAST({name} AS STRING) AS {name}"
            for name in map(quoted, dimension.as_text)
        ),
        f"{ntz_to_utc(quoted(time)) if dimension.zoned else quoted(time)} AS _at",
    )


def _drop_leading_unchanged_states(
    states: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Drop each key's leading states that are identical to one of its current versions."""
    current = stored.filter(quoted(dimension.current))
    current_images = current.selectExpr(
        *map(quoted, dimension.key), f"{struct_of(dimension.attributes)} AS _image"
    ).distinct()
    flagged = states.join(
        current_images.selectExpr("*", "true AS _is_held"),
        [*dimension.key, "_image"],
        "left",
    )
    has_changed = f"bool_or(_is_held IS NULL) OVER (PARTITION BY {column_list(dimension.key)} ORDER BY _at)"
    return flagged.selectExpr("*", f"{has_changed} AS _counts").filter("_counts")


def _open_versions(states: DataFrame, dimension: Dimension) -> DataFrame:
    periods = build_periods(states, dimension.key, "_at", ["_image"]).filter(
        "_image IS NOT NULL"
    )
    return periods_to_versions(periods.selectExpr("*", "_image.*"), dimension)


def _close_versions(
    versions: DataFrame, dimension: Dimension, condition: str
) -> DataFrame:
    """Close the versions that match ``condition``, using ``_closed_at`` as the end time."""
    end = quoted(dimension.end)
    current = quoted(dimension.current)
    return versions.selectExpr(
        *map(
            quoted,
            [
                dimension.hash_key,
                *dimension.key,
                *dimension.attributes,
                dimension.start,
            ],
        ),
        f"if({condition}, _closed_at, {end}) AS {end}",
        f"if({condition}, false, {current}) AS {current}",
    )
