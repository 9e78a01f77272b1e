"""Repair quarantined rows and merge those that pass validation into the warehouse."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import column_list, literal, quoted, struct_of
from tiffin.model.spec import AUDIT_COLUMNS, LOAD_TIME, Entity
from tiffin.operators.newest import recency_expr
from tiffin.operators.relational import aggregate, join_lookup, union_all
from tiffin.operators.validation import is_invalid, typed_key_exprs, violations
from tiffin.plans.warehouse import EntityTables
from tiffin.scratch import materialize


def release_quarantine(
    tables: EntityTables, repair_exprs: Mapping[str, str], run_time: datetime
) -> None:
    """Apply ``repair_exprs``, an SQL expression per raw field, to the quarantined rows and revalidate them.

    A row that becomes valid is merged at ``run_time`` only if it is the latest valid row for its key,
    based on its original text and batch, so it never overwrites newer data. Either way it moves to the
    ``released`` table. Invalid rows stay quarantined with their original values and post-repair
    violations. The raw table is not modified, and rerunning the same repair is a no-op.
    """
    tables.catch_up()
    entity, clean = tables.entity, tables.clean
    if unknown_fields := repair_exprs.keys() - entity.raw_fields:
        raise ValueError(f"{entity.name} has no raw fields {sorted(unknown_fields)}")
    validated, metrics = materialize(
        _repair_and_validate(clean.quarantined(), entity, repair_exprs),
        "repairs",
        changed="count_if(violations != delivered.violations)",
        valid="count_if(size(violations) = 0)",
    )
    if not metrics["changed"]:
        return
    if not clean.feed.next_stop(run_time):
        raise ValueError(
            f"rows can be released only after the last batch, which is {clean.feed.position}"
        )

    with tables.store.commit() as commit:
        still_invalid = validated.filter("size(violations) > 0").selectExpr(
            "violations AS remaining", "delivered.*"
        )
        commit.replace(
            "quarantine",
            still_invalid.drop("violations").withColumnRenamed(
                "remaining", "violations"
            ),
        )
        if metrics["valid"]:
            valid = materialize(
                _flag_latest_rows(validated.filter("size(violations) = 0"), tables),
                "releases",
            ).rows
            changes = clean.upsert(
                commit,
                valid.filter("is_newest").select("repaired.*"),
                [run_time],
                literal(run_time),
            )
            outcomes = _classify_outcomes(valid, changes.rows, entity)
            commit.append(
                "released", outcomes.selectExpr("*", f"{literal(run_time)} AS run_ts")
            )
            commit.move(clean.feed.name, run_time)
    tables.merge_dimension()


def _key_struct_expr(entity: Entity) -> str:
    return f"struct({', '.join(typed_key_exprs(entity))}) AS key"


def _repair_and_validate(
    df: DataFrame, entity: Entity, repair_exprs: Mapping[str, str]
) -> DataFrame:
    """Return each row's original values (``delivered``) and recency, plus its ``repaired`` values, key and violations."""
    columns = [*entity.raw_fields, *AUDIT_COLUMNS]
    repaired = df.selectExpr(
        "struct(*) AS delivered",
        f"{recency_expr(entity)} AS newness",
        *(
            f"{repair_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in columns
        ),
    )
    return repaired.selectExpr(
        f"* EXCEPT ({column_list(columns)})",
        f"{struct_of(columns)} AS repaired",
        f"{violations(entity)} AS violations",
        _key_struct_expr(entity),
        "monotonically_increasing_id() AS row_id",
    )


def _flag_latest_rows(valid: DataFrame, tables: EntityTables) -> DataFrame:
    """Set ``is_newest`` on repaired rows that are the latest eligible row for their key, including earlier releases."""
    entity = tables.entity
    original_recency = f"{recency_expr(entity)} AS newness"
    valid_raw = (
        tables.raw.read()
        .filter(f"NOT {is_invalid(entity)}")
        .selectExpr("*", original_recency)
    )
    released = tables.clean.released().selectExpr("repaired.*", original_recency)
    candidates = union_all(
        [valid_raw, released, valid.select("repaired.*", "newness", "row_id")]
    )
    eligible = tables.raw.not_withdrawn(candidates).join(
        tables.clean.refused_batches(), LOAD_TIME, "left_anti"
    )
    matched = join_lookup(
        eligible.selectExpr(_key_struct_expr(entity), "newness", "row_id"),
        valid.select("key"),
        ["key"],
        "left_semi",
    )
    latest = aggregate(
        matched, ["key"], row_id="max(struct(newness, row_id)).row_id", won="true"
    ).drop("key")
    return join_lookup(valid, latest, ["row_id"]).selectExpr(
        "* EXCEPT (won)", "won IS NOT NULL AS is_newest"
    )


def _classify_outcomes(
    valid: DataFrame, changes: DataFrame, entity: Entity
) -> DataFrame:
    tracked_struct = struct_of(
        entity.dimension.attributes if entity.dimension else entity.key
    )
    change_summary = aggregate(
        changes.selectExpr("*", f"{struct_of(entity.key)} AS key"),
        ["key"],
        is_new="NOT bool_or(is_update)",
        differs=f"min({tracked_struct}) != max({tracked_struct})",
    )
    return join_lookup(valid, change_summary, ["key"], where="is_newest").selectExpr(
        "delivered.*",
        "repaired",
        "CASE WHEN is_new THEN 'INSERTED' WHEN is_newest THEN 'UPDATED' ELSE 'SUPERSEDED' END AS outcome",
        f"{bool(entity.dimension)} AND coalesce(is_new OR differs, false) AS version_opened",
    )
