"""Reference merges applied one commit and one row at a time, used to verify the set-based operators."""

from collections import defaultdict
from collections.abc import Callable, Iterable

from tests.support.results import nulls_first
from tiffin.model.spec import Dimension


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    """Group rows by the given columns, with group keys in ascending order and nulls first."""
    groups = defaultdict(list)
    for row in rows:
        groups[values(row, columns)].append(row)
    return dict(sorted(groups.items(), key=lambda group: nulls_first(group[0])))


def values(row: dict, columns: Iterable[str]) -> tuple:
    return tuple(row[name] for name in columns)


def upsert(
    source: list[dict],
    key: Iterable[str],
    insert: Callable[[dict], dict],
    update: Callable[[dict, dict], dict | None],
) -> tuple[list[dict], list[dict]]:
    """Upsert the source rows and return the table and its change feed. ``update`` returns None to skip the update."""
    table, change_feed = {}, []
    for row in sorted(source, key=lambda row: row["_copy_data_ts"]):
        old = table.get(values(row, key))
        new = insert(row) if old is None else update(old, row)
        if new is not None:
            table[values(row, key)] = new
            for action, image in (("DELETE", old), ("INSERT", new)):
                if image:
                    metadata = {
                        "change_id": len(change_feed),
                        "change_action": action,
                        "is_update": old is not None,
                    }
                    change_feed.append(
                        {**image, **metadata, "commit_ts": row["_copy_data_ts"]}
                    )
    return list(table.values()), change_feed


def merge_history(
    target: list[dict],
    change_feed: list[dict],
    dimension: Dimension,
    close_on_delete: bool,
) -> list[dict]:
    histories = _group_versions_by_key(target, dimension)
    applicable_changes = [
        change
        for change in change_feed
        if change["change_action"] == "INSERT"
        or (
            close_on_delete
            and change["change_action"] == "DELETE"
            and not change["is_update"]
        )
    ]
    for (commit_ts, *key), changes in group_rows(
        applicable_changes, "commit_ts", *dimension.key
    ).items():
        change, history = (
            max(changes, key=lambda change: change["change_id"]),
            histories[tuple(key)],
        )
        current = [version for version in history if version[dimension.current]]
        is_insert = change["change_action"] == "INSERT"
        if is_insert and values(change, dimension.attributes) in [
            values(row, dimension.attributes) for row in current
        ]:
            continue
        for version in current:
            version.update({dimension.end: commit_ts, dimension.current: False})
        if is_insert:
            history.append(_open_version(change, dimension))
    return [version for history in histories.values() for version in history]


def merge_history_legacy(
    target: list[dict], change_feed: list[dict], dimension: Dimension, match_on: tuple
) -> list[dict]:
    histories = _group_versions_by_key(target, dimension)
    deduplicated_changes = {
        change["change_id"]: change for change in change_feed
    }.values()
    for (commit_ts, *key), changes in group_rows(
        deduplicated_changes, "commit_ts", *dimension.key
    ).items():
        history = histories[tuple(key)]
        snapshot = list(history)
        for change in changes:
            image = values(change, match_on)
            matches = [
                version
                for version in snapshot
                if None not in image and values(version, match_on) == image
            ]
            if change["change_action"] == "INSERT" and not matches:
                history.append(_open_version(change, dimension))
            if change["change_action"] == "DELETE" and change["is_update"]:
                for version in matches:
                    version.update({dimension.end: commit_ts, dimension.current: False})
    return [version for history in histories.values() for version in history]


def _group_versions_by_key(
    rows: list[dict], dimension: Dimension
) -> dict[tuple, list[dict]]:
    versions = [{name: row[name] for name in dimension.columns[1:]} for row in rows]
    return defaultdict(list, group_rows(versions, *dimension.key))


def _open_version(change: dict, dimension: Dimension) -> dict:
    image = {name: change[name] for name in (*dimension.key, *dimension.attributes)}
    return {
        **image,
        dimension.start: change["commit_ts"],
        dimension.end: None,
        dimension.current: True,
    }
