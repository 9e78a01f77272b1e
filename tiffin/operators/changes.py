"""Operators for change data capture (CDC) feeds, whose rows have ``change_action`` and ``is_update``.

INSERT marks a post-image and DELETE a pre-image. An update is one of each, both with ``is_update`` set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import (
    all_of,
    case_when,
    column_list,
    literal,
    quoted,
    struct_of,
)
from tiffin.operators.relational import aggregate

# Changes that determine a key's resulting state: post-images and deletes that are not part of an update.
IS_EFFECTIVE_CHANGE = (
    "change_action = 'INSERT' OR (change_action = 'DELETE' AND NOT is_update)"
)


def select_changes(
    feed_df: DataFrame, action: str | None = None, is_update: bool | None = None
) -> DataFrame:
    """Filter changes by action and update flag (None matches any), and deduplicate redelivered rows."""
    conditions = [] if action is None else [f"change_action = {literal(action)}"]
    if is_update is not None:
        conditions.append("is_update" if is_update else "NOT is_update")
    return feed_df.filter(all_of(conditions)).distinct()


def compute_net_changes(
    feed_df: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collapse a feed to one net change per key, from its initial state to its final state."""
    return _to_change_rows(_compute_net_images(feed_df, key, order, columns), key)


def find_feed_gaps(
    feed_df: DataFrame,
    current_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Find commits that are inconsistent with a key's previous state, which indicates lost changes.

    The feed is ordered by ``commit_ts`` and ``change_id``, with ``current_df`` as the initial state. The
    ``problem`` is UNKNOWN_ROW for a pre-image with no existing row, WRONG_OLD_IMAGE for one that differs
    from the existing row, and MISSING_OLD_IMAGE for a post-image whose existing row was never deleted.
    """
    commits_df = _compute_net_images(
        feed_df, [*key, "commit_ts"], ["change_id"], columns
    )
    window_spec = f"(PARTITION BY {column_list(key)} ORDER BY commit_ts)"
    lagged_df = commits_df.selectExpr(
        "*",
        f"row_number() OVER {window_spec} = 1 AS _is_first",
        f"lag(_new) OVER {window_spec} AS _left_behind",
    )
    current_images_df = current_df.selectExpr(
        *map(quoted, key), f"{struct_of(columns)} AS _old", "true AS _is_held"
    ).distinct()
    current_keys_df = current_df.selectExpr(
        *map(quoted, key), "true AS _is_known"
    ).distinct()
    row_existed = "if(_is_first, _is_known IS NOT NULL, _left_behind IS NOT NULL)"
    problem_expr = case_when(
        [
            ("_old IS NULL", f"if({row_existed}, 'MISSING_OLD_IMAGE', NULL)"),
            (f"NOT {row_existed}", "'UNKNOWN_ROW'"),
            (
                "if(_is_first, _is_held IS NULL, _old != _left_behind)",
                "'WRONG_OLD_IMAGE'",
            ),
        ]
    )
    joined_df = lagged_df.join(current_keys_df, list(key), "left").join(
        current_images_df, [*key, "_old"], "left"
    )
    return joined_df.selectExpr(
        *map(quoted, key), "commit_ts", f"{problem_expr} AS problem"
    ).filter("problem IS NOT NULL")


def build_feed_from_snapshots(
    before_df: DataFrame,
    after_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Build a change feed from the differences between two snapshots of a keyed table."""
    return _to_change_rows(_join_snapshots(before_df, after_df, key, columns), key)


def compare_snapshots(
    before_df: DataFrame,
    after_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key in either snapshot, passing through the ``carry`` columns of ``after_df``.

    ``change_type`` is INSERT, DELETE, UPDATE or SAME; an update lists its ``changed_columns``.
    """
    changed_name_exprs = ", ".join(
        f"if(_old.{quoted(name)} <=> _new.{quoted(name)}, NULL, {literal(name)})"
        for name in columns
    )
    return _join_snapshots(before_df, after_df, key, columns, carry).selectExpr(
        *map(quoted, key),
        """CASE WHEN _old IS NULL THEN 'INSERT' WHEN _new IS NULL THEN 'DELETE'
                WHEN _old = _new THEN 'SAME' ELSE 'UPDATE' END AS change_type""",
        f"if(_old != _new, concat_ws(',', {changed_name_exprs}), NULL) AS changed_columns",
        *map(quoted, carry),
    )


def _compute_net_images(
    feed_df: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the net pre-image (``_old``) and post-image (``_new``) for each group of changes."""
    change_struct = (
        f"struct({column_list(order)}, change_action, {struct_of(columns)} AS image)"
    )
    first_last_df = aggregate(
        feed_df.filter("change_action IN ('INSERT', 'DELETE')"),
        group_by,
        _first=f"min({change_struct})",
        _last=f"max({change_struct})",
    )
    return first_last_df.selectExpr(
        *map(quoted, group_by),
        "if(_first.change_action = 'DELETE', _first.image, NULL) AS _old",
        "if(_last.change_action = 'INSERT', _last.image, NULL) AS _new",
    )


def _join_snapshots(
    before_df: DataFrame,
    after_df: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    old_df = before_df.selectExpr(*map(quoted, key), f"{struct_of(columns)} AS _old")
    new_df = after_df.selectExpr(
        *map(quoted, [*key, *carry]), f"{struct_of(columns)} AS _new"
    )
    return old_df.join(new_df, list(key), "full")


def _to_change_rows(image_pairs_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Unpivot differing ``_old`` and ``_new`` images into change rows. A null image means the row is absent."""
    unpivoted_df = image_pairs_df.filter("NOT (_old <=> _new)").selectExpr(
        *map(quoted, key),
        "_old IS NOT NULL AND _new IS NOT NULL AS is_update",
        "stack(2, 'DELETE', _old, 'INSERT', _new) AS (change_action, image)",
    )
    return unpivoted_df.filter("image IS NOT NULL").selectExpr(
        *map(quoted, key), "change_action", "is_update", "image.*"
    )
