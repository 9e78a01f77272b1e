"""Parse raw rows into typed columns and validate them against their entity's spec."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import (
    all_of,
    any_of,
    case_when,
    is_in,
    column_list,
    literal,
    quoted,
    struct_of,
)
from tiffin.model.spec import AUDIT_COLUMNS, Entity, Field


def _get_violation_conditions(field: Field) -> list[tuple[str, str]]:
    """Return a field's (condition, rule) pairs in reporting order. Conditions never evaluate to null."""
    raw_col = quoted(field.raw)
    is_not_null = f"{raw_col} IS NOT NULL"
    rules = []
    if field.required:
        rules.append((f"{raw_col} IS NULL", "missing"))
    if field.reader.can_fail and not field.is_lenient:
        rules.append((f"({field.expression}) IS NULL AND {is_not_null}", "unreadable"))
    if field.max_length is not None:
        rules.append(
            (f"{is_not_null} AND length({raw_col}) > {field.max_length}", "too_long")
        )
    if field.known_values:
        rules.append(
            (
                f"{is_not_null} AND NOT {is_in(raw_col, field.known_values)}",
                f"unknown_{field.name}",
            )
        )
    return rules


def is_invalid(entity: Entity, skip_fields: Sequence[str] = ()) -> str:
    """Return a SQL predicate testing whether a raw row violates any rule, ignoring ``skip_fields``."""
    checked_fields = [field for field in entity.fields if field.name not in skip_fields]
    return any_of(
        condition
        for field in checked_fields
        for condition, _ in _get_violation_conditions(field)
    )


def violations(entity: Entity) -> str:
    """Return a SQL array expression with the first violated rule for each invalid field of a raw row."""
    violation_exprs = [
        f"named_struct('field', {literal(field.raw)}, "
        f"'rule', {case_when((condition, literal(rule)) for condition, rule in rules)})"
        for field in entity.fields
        if (rules := _get_violation_conditions(field))
    ]
    return f"filter(array({', '.join(violation_exprs)}), verdict -> verdict.rule IS NOT NULL)"


def get_invalid_rows(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the invalid raw rows with an added ``violations`` column."""
    flagged_df = raw_df.selectExpr("*", f"{is_invalid(entity)} AS is_invalid")
    return _filter_without_pushdown(flagged_df, "is_invalid").selectExpr(
        "*", f"{violations(entity)} AS violations"
    )


def typed_key_exprs(entity: Entity) -> list[str]:
    """Return select expressions for a raw row's typed key columns, whether or not the row is valid."""
    return [f"{entity.field(name).expression} AS {quoted(name)}" for name in entity.key]


def get_typed_rows(
    raw_df: DataFrame,
    entity: Entity,
    skip_fields: Sequence[str] = (),
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return every row with its clean columns, raw text tie-breakers, pass-through ``carried`` columns and ``is_valid``."""
    typed_exprs = [
        f"{column.expression} AS {quoted(column.name)}"
        for column in (*entity.columns, *entity.helpers)
    ]
    raw_text_exprs = [
        f"{quoted(field.raw)} AS {quoted(field.text_column)}"
        for field in entity.fields
        if field.text_column != field.name
    ]
    is_valid = f"NOT {is_invalid(entity, skip_fields)} AS is_valid"
    return raw_df.selectExpr(
        *typed_exprs, *AUDIT_COLUMNS, *raw_text_exprs, *map(quoted, carried), is_valid
    )


def get_valid_rows(
    raw_df: DataFrame, entity: Entity, carried: Sequence[str] = ()
) -> DataFrame:
    """Return the rows from ``get_typed_rows`` that pass validation."""
    valid_df = _filter_without_pushdown(
        get_typed_rows(raw_df, entity, carried=carried), "is_valid", entity.key
    )
    # Joins would infer this not-null filter on only some branches of a plan, preventing shuffle reuse.
    return valid_df.filter(all_of(f"{quoted(name)} IS NOT NULL" for name in entity.key))


def _filter_without_pushdown(
    df: DataFrame, flag_col: str, no_pushdown_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows where the computed ``flag_col`` is true, and drop that column.

    Catalyst would push a plain filter below the projection and so parse every field twice.
    A generator that emits zero or one row filters the same way but is not pushed down. It also outputs
    ``no_pushdown_cols``, which blocks predicate pushdown for later filters on those columns.
    """
    generator_cols = [*no_pushdown_cols, flag_col]
    generator_expr = f"inline(if({flag_col}, array({struct_of(generator_cols)}), NULL))"
    return df.selectExpr(
        generator_expr, f"* EXCEPT ({column_list(generator_cols)})"
    ).drop(flag_col)
