"""Reference model of the legacy warehouse, executed one statement and one row at a time."""

from collections import defaultdict

from tests.support import merge_model
from tests.support.merge_model import group_rows, values
from tests.support.results import Database
from tiffin.model.spec import Entity
from tiffin.queries.expected import build_standalone_sql

_NULLABLE_COLUMNS = {
    "restaurant": "restaurant_id",
    "menu": "restaurant_id_fk",
    "agent": "location_id_fk",
}
_EXTRA_COLUMNS = {
    "agent": ", @number(rating_text, 2, 0) AS whole_rating",
    "customer": ", @time(createddate, ' ', 0) AS first_created, @time(modifieddate, ' ', 0) AS first_modified",
}


def run(
    database: Database, entity: Entity
) -> tuple[list[dict], list[dict], list[tuple]]:
    """Replay the legacy loads and return the clean rows, dimension versions and failed statements."""
    nullable_col = _NULLABLE_COLUMNS.get(entity.name)
    typed_sql = build_standalone_sql(
        f"SELECT * {_EXTRA_COLUMNS.get(entity.name, '')} FROM typed_{entity.name}"
    )
    batches = group_rows(
        database.run(typed_sql.replace(f"{nullable_col} IS NOT NULL", "true")),
        "_copy_data_ts",
    )
    table, change_feed, failures = defaultdict(list), [], []
    for batch_index, ((batch_ts,), rows) in enumerate(batches.items()):
        keys = [key for row in rows if None not in (key := values(row, entity.key))]
        duplicate_keys = {key for key in keys if keys.count(key) > 1}
        if not all(row["is_valid"] for row in rows):
            failures.append(("clean", batch_ts, "FAILED_ON_INVALID_ROW"))
            continue
        if any(table[key] for key in duplicate_keys):
            failures.append(("clean", batch_ts, "FAILED_ON_REPEATED_KEY"))
            continue
        if entity.name == "customer" and batch_index == 0 and duplicate_keys:
            failures.append(("clean", batch_ts, "FAILED_ON_REPEATED_KEY"))
            rows = [
                {
                    **row,
                    "created_dt": row["first_created"],
                    "modified_dt": row["first_modified"],
                }
                for row in rows
            ]

        changes = [
            {**image, "commit_ts": batch_ts} for image in _merge(table, rows, entity)
        ]
        inserts = [change for change in changes if change["change_action"] == "INSERT"]
        if nullable_col not in (None, *entity.key) and any(
            change[nullable_col] is None for change in inserts
        ):
            failures.append(("dimension", batch_ts, "FAILED_ON_INVALID_ROW"))
        else:
            change_feed += changes

    versions = []
    if entity.dimension:
        feed_with_ids = [
            {**change, "change_id": change_id}
            for change_id, change in enumerate(change_feed)
        ]
        match_on = (
            ("active_flag",)
            if entity.name == "location"
            else entity.dimension.attributes
        )
        versions = merge_model.merge_history_legacy(
            [], feed_with_ids, entity.dimension, (*entity.key, *match_on)
        )
    return [row for rows in table.values() for row in rows], versions, failures


def _merge(table: dict, rows: list[dict], entity: Entity):
    existing_keys = {
        key for key, target_rows in table.items() if target_rows and None not in key
    }
    for row in rows:
        target_rows = table[key := values(row, entity.key)]
        if key not in existing_keys:
            target_rows.append({**row, "rating": row.get("whole_rating")})
            yield {**target_rows[-1], "change_action": "INSERT", "is_update": False}
            continue
        for i, old in enumerate(target_rows):
            pairs = [(old[name], row[name]) for name in entity.upsert.guard]
            if not pairs or any(
                before != after and None not in (before, after)
                for before, after in pairs
            ):
                target_rows[i] = {
                    **row,
                    **{
                        name: old[name]
                        for name in (*entity.upsert.insert_only, *entity.omitted)
                    },
                }
                yield {**old, "change_action": "DELETE", "is_update": True}
                yield {**target_rows[i], "change_action": "INSERT", "is_update": True}
