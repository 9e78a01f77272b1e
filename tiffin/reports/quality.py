"""Data quality reports for raw tables: constraint violations, silent cast failures and column profiles."""

from pyspark.sql import DataFrame

from tiffin.functions.hashing import distinct_sketch
from tiffin.functions.parsing import matches
from tiffin.functions.sqltext import literal, quoted, unpivot
from tiffin.model.spec import FILE_NAME, LOAD_TIME, Field
from tiffin.operators.relational import aggregate, create_literal_df, union_all
from tiffin.operators.validation import get_invalid_rows, get_typed_rows
from tiffin.reports import RawTables


def constraint_report(tables: RawTables) -> DataFrame:
    """Count constraint violations per entity, batch, field and rule."""
    violations = union_all(
        get_invalid_rows(raw, entity).selectExpr(
            f"{literal(entity.name)} AS entity",
            f"{LOAD_TIME} AS batch_ts",
            "inline_outer(violations)",
        )
        for entity, raw in tables
    )
    return aggregate(
        violations, ["entity", "batch_ts", "field", "rule"], violations="count(*)"
    )


def quarantine_backlog(tables: RawTables) -> DataFrame:
    """Return the keys that the source should resend because their latest batch contained only invalid rows.

    ``last_valid_ts`` is the batch that supplied the clean row, or null if the key never had a valid row.
    Invalid rows without a parseable key cannot be requested again and are excluded.
    """
    typed_rows = union_all(
        get_typed_rows(raw, entity).selectExpr(
            f"{literal(entity.name)} AS entity",
            f"{entity.key_text} AS business_key",
            LOAD_TIME,
            FILE_NAME,
            "is_valid",
        )
        for entity, raw in tables
    )
    key_status = aggregate(
        typed_rows,
        ["entity", "business_key"],
        rejected=f"max(if(is_valid OR business_key IS NULL, NULL, struct({LOAD_TIME}, {FILE_NAME})))",
        last_valid_ts=f"max(if(is_valid, {LOAD_TIME}, NULL))",
    )
    return key_status.filter(
        f"rejected IS NOT NULL AND (last_valid_ts < rejected.{LOAD_TIME}) IS NOT FALSE"
    ).selectExpr(
        "entity",
        "business_key",
        f"rejected.{LOAD_TIME} AS rejected_ts",
        f"rejected.{FILE_NAME} AS file_name",
        "last_valid_ts",
    )


def lenient_cast_losses(tables: RawTables) -> DataFrame:
    """Count the raw values that each lenient field casts to null, and report the most frequent one."""
    lenient_fields = {
        entity.name: [field for field in entity.fields if field.is_lenient]
        for entity, _ in tables
    }

    def build_cast_check(field: Field) -> tuple[str, str, str]:
        raw_column = quoted(field.raw)
        return (
            literal(field.raw),
            f"{raw_column} IS NOT NULL",
            f"if(({field.expression}) IS NULL, {raw_column}, NULL)",
        )

    unpivoted_dfs = [
        raw.selectExpr(
            f"{literal(entity.name)} AS entity",
            unpivot(
                ["field", "is_filled", "lost_text"],
                map(build_cast_check, lenient_fields[entity.name]),
            ),
        )
        for entity, raw in tables
        if lenient_fields[entity.name]
    ]
    entity_field_pairs = [
        (entity_name, field.raw)
        for entity_name, fields in lenient_fields.items()
        for field in fields
    ]
    all_fields = create_literal_df(
        unpivoted_dfs[0].sparkSession, ["entity", "field"], entity_field_pairs
    )
    value_counts = aggregate(
        union_all([*unpivoted_dfs, all_fields]),
        ["entity", "field", "lost_text"],
        cells="count_if(is_filled)",
    )
    return aggregate(
        value_counts,
        ["entity", "field"],
        filled="sum(cells)",
        lost="sum(if(lost_text IS NULL, 0, cells))",
        top_lost_text="min_by(lost_text, struct(lost_text IS NULL, -cells, lost_text))",
    )


def column_profile(tables: RawTables) -> DataFrame:
    """Profile every raw field: null count, empty string count, maximum length and approximate distinct count.

    Each table is scanned once and only its sketches are shuffled.
    """
    profiles = []
    for entity, raw in tables:
        profile_structs = ", ".join(
            f"""named_struct(
                'field', {literal(name)},
                'row_count', count(*),
                'null_count', count(*) - count({raw_column}),
                'empty_count', count_if({raw_column} = ''),
                'max_length', max(length({raw_column})),
                'approx_distinct', hll_sketch_estimate({distinct_sketch(raw_column)}))"""
            for name, raw_column in zip(
                entity.raw_fields, map(quoted, entity.raw_fields)
            )
        )
        profiles.append(
            raw.selectExpr(
                f"{literal(entity.name)} AS entity",
                f"array({profile_structs}) AS profiles",
            )
        )
    return union_all(profiles).selectExpr("entity", "inline_outer(profiles)")


def swapped_address_fields(raw_address: DataFrame) -> DataFrame:
    """Return address files with rows where ``state`` matches the pincode format and ``pincode`` does not."""
    state_is_pincode, pincode_is_valid = (
        matches(name, r"\d{6}") for name in ("state", "pincode")
    )
    file_counts = aggregate(
        raw_address.withColumnRenamed(FILE_NAME, "file_name"),
        ["file_name"],
        row_count="count(*)",
        swapped_rows=f"count_if({state_is_pincode} AND ({pincode_is_valid}) IS NOT TRUE)",
    )
    return file_counts.filter("swapped_rows > 0").selectExpr(
        "*", "2 * swapped_rows > row_count AS mostly_swapped"
    )
