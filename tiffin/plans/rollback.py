"""Roll back bad files that have already been merged."""

from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import literal, quoted, struct_of
from tiffin.model.spec import FILE_MD5, FILE_NAME, LOAD_TIME
from tiffin.operators.changes import build_feed_from_snapshots
from tiffin.operators.newest import build_merge_source
from tiffin.operators.relational import join_lookup
from tiffin.operators.upsert import apply_upsert_changes, compute_upsert_changes
from tiffin.operators.validation import typed_key_exprs
from tiffin.plans.warehouse import EntityTables


def roll_back_files(tables: EntityTables, paths: DataFrame, run_time: datetime) -> None:
    """Restore the clean table as if the files in ``paths`` (``file_path``) had never been loaded.

    Only the keys in those files are rebuilt, from their remaining raw rows. Surrogate keys are preserved,
    and a key with no remaining rows is deleted. History is retained: the raw rows are kept, and the
    corrections enter the change feed and the dimension as ordinary changes at ``run_time``.
    """
    tables.catch_up()
    feed = tables.clean.feed
    rules = tables.entity.upsert
    if not feed.next_stop(run_time):
        raise ValueError(
            f"files can be withdrawn only after the last batch, which is {feed.position}"
        )
    with tables.store.commit() as commit:
        withdrawn, remaining = tables.raw.withdraw(commit, paths, run_time)
        before = commit.take(
            "clean", withdrawn.selectExpr(*typed_key_exprs(tables.entity))
        )
        if before is not None:
            released = (
                tables.clean.released()
                .select("repaired.*")
                .join(remaining, [FILE_NAME, FILE_MD5], "left_semi")
            )
            after = commit.append(
                "clean",
                _rebuild_clean_rows(tables, before, remaining.unionByName(released)),
            ).rows
            changes = build_feed_from_snapshots(
                before, after, [rules.surrogate_key], tables.entity.clean_columns
            )
            commit.append(
                "changes", changes.selectExpr("*", f"{literal(run_time)} AS batch_ts")
            )
        commit.move(feed.name, run_time)
    tables.merge_dimension()


def _rebuild_clean_rows(
    tables: EntityTables, stored: DataFrame, raw: DataFrame
) -> DataFrame:
    """Rebuild the ``stored`` clean rows by replaying the raw rows with matching keys."""
    entity = tables.entity
    rules = tables.entity.upsert
    accepted = raw.join(tables.clean.refused_batches(), LOAD_TIME, "left_anti")
    key_mapping = stored.selectExpr(*map(quoted, [rules.surrogate_key, *rules.key]))
    keyed = accepted.selectExpr(
        "*", f"struct({', '.join(typed_key_exprs(entity))}) AS _key"
    )
    matched = join_lookup(
        keyed,
        key_mapping.selectExpr(f"{struct_of(rules.key)} AS _key"),
        ["_key"],
        "left_semi",
    )
    merged = apply_upsert_changes(
        None,
        compute_upsert_changes(None, build_merge_source(matched, entity), rules),
        rules,
    )
    return merged.drop(rules.surrogate_key).join(key_mapping, list(rules.key))
