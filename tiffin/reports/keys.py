"""Checks for the unique and foreign key constraints that the warehouse declares but does not enforce."""

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import literal, quoted, unpivot
from tiffin.model.spec import LOAD_TIME, Entity
from tiffin.operators.newest import get_current_rows
from tiffin.operators.relational import aggregate, join_lookup, union_all
from tiffin.operators.validation import get_valid_rows
from tiffin.reports import RawTables


def unique_violations(raw: DataFrame, entity: Entity, column: str) -> DataFrame:
    """Return the keys whose current row violates the unique constraint on ``column``.

    ``keys_sharing`` is the number of keys with the duplicated value, and ``first_key`` is the smallest of them.
    """
    (key,) = entity.key
    current_rows = get_current_rows(raw, entity, [column])
    value_counts = aggregate(
        current_rows, [column], keys_sharing="count(*)", first_key=f"min({quoted(key)})"
    )
    return join_lookup(
        current_rows, value_counts.filter("keys_sharing > 1"), [column], "inner"
    )


def orphaned_foreign_keys(tables: RawTables) -> DataFrame:
    """Return the foreign key values in clean rows that have no matching clean parent, per relation.

    Child and parent keys are unioned and aggregated once instead of joined per relation. Each table is
    therefore read once, and skewed keys are partially aggregated before the shuffle.
    """
    entity_names = {entity.name for entity, _ in tables}
    relations = [
        (child.name, field)
        for child, _ in tables
        for field in child.fields
        if field.references in entity_names
    ]
    group_keys = ["relation", "missing_id"]
    key_dfs = []
    for entity, raw in tables:
        foreign_keys = [
            field.name for child, field in relations if child == entity.name
        ]
        key_exprs = [
            (
                literal(f"{child}_{field.references}"),
                f"CAST({quoted(name)} AS STRING)",
                is_child,
            )
            for child, field in relations
            for entity_name, name, is_child in (
                (child, field.name, "true"),
                (field.references, entity.key[0], "false"),
            )
            if entity_name == entity.name
        ]
        if key_exprs:
            df = (
                get_current_rows(raw, entity, foreign_keys)
                if foreign_keys
                else get_valid_rows(raw, entity)
            )
            key_dfs.append(df.selectExpr(unpivot([*group_keys, "is_child"], key_exprs)))
    key_counts = aggregate(
        union_all(key_dfs),
        group_keys,
        child_rows="count(*)",
        is_orphan="bool_and(is_child)",
    )
    return key_counts.filter("is_orphan AND missing_id IS NOT NULL").drop("is_orphan")


def late_arriving_parents(
    raw: DataFrame, child: Entity, parents: RawTables, count_column: str
) -> DataFrame:
    """Return the parents that were first loaded after a child row that references them.

    ``early_children`` is the number of distinct ``count_column`` values among those child rows.
    """
    parent_loads = union_all(
        get_valid_rows(raw_parent, parent).selectExpr(
            f"{literal(parent.name)} AS parent",
            f"{quoted(parent.key[0])} AS parent_id",
            LOAD_TIME,
        )
        for parent, raw_parent in parents
    )
    first_loads = aggregate(
        parent_loads, ["parent", "parent_id"], parent_loaded_ts=f"min({LOAD_TIME})"
    )
    parent_names = {parent.name for parent, _ in parents}
    fk_exprs = [
        (literal(field.references), quoted(field.name))
        for field in child.fields
        if field.references in parent_names
    ]
    references = get_valid_rows(raw, child).selectExpr(
        unpivot(["parent", "parent_id"], fk_exprs), quoted(count_column), LOAD_TIME
    )
    return aggregate(
        join_lookup(
            references,
            first_loads,
            ["parent", "parent_id"],
            "inner",
            where=f"{LOAD_TIME} < parent_loaded_ts",
        ),
        ["parent", "parent_id"],
        first_needed_ts=f"min({LOAD_TIME})",
        parent_loaded_ts="min(parent_loaded_ts)",
        early_children=f"count(DISTINCT {quoted(count_column)})",
    )


def hot_foreign_keys(tables: RawTables, min_percent: int = 1) -> DataFrame:
    """Return the raw foreign key values that appear in at least ``min_percent`` percent of their table's rows."""
    group_keys, count_dfs = ["field", "key_value"], []
    for entity, raw in tables:
        foreign_keys = [field.raw for field in entity.fields if field.references]
        unpivoted = raw.selectExpr(
            unpivot(
                group_keys,
                [
                    (literal(f"{entity.name}.{name}"), quoted(name))
                    for name in foreign_keys
                ],
            )
        )
        value_counts = aggregate(unpivoted, group_keys, approx_rows="count(*)")
        count_dfs.append(
            value_counts.withColumn("table_rows", raw.selectExpr("count(*)").scalar())
        )
    return union_all(count_dfs).filter(
        f"key_value IS NOT NULL AND 100 * approx_rows >= {min_percent:d} * table_rows"
    )
