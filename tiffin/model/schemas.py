"""Table schemas derived from entity definitions. Comments and tags are stored as field metadata."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tiffin.functions.sqltext import quoted
from tiffin.model.spec import (
    FILE_MD5,
    FILE_NAME,
    FILE_TIME,
    LOAD_TIME,
    Derived,
    Entity,
    Field,
)

TAG_KEY = "tag"


def column(
    name: str, data_type: DataType, comment: str | None = None, tag: str | None = None
) -> StructField:
    """Build a nullable field with an optional comment and sensitivity tag."""
    metadata = {
        key: value for key, value in (("comment", comment), (TAG_KEY, tag)) if value
    }
    return StructField(name, data_type, metadata=metadata)


def strip_metadata(fields: Iterable[StructField]) -> StructType:
    """Return a schema with only the field names and types."""
    return StructType([StructField(field.name, field.dataType) for field in fields])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and apply its types, comments and tags. Missing columns are null."""

    def with_metadata(field: StructField) -> Column:
        # Only metadata that is set on an alias survives optimisation and reaches the written files.
        col = expr(quoted(field.name))
        return col.alias(field.name, metadata=field.metadata) if field.metadata else col

    return df.to(strip_metadata(schema)).select(
        [with_metadata(field) for field in schema]
    )


AUDIT_FIELDS = (
    column(FILE_NAME, StringType(), "Path of the source file in the landing area"),
    column(FILE_TIME, TimestampNTZType(), "Modification time of the source file"),
    column(FILE_MD5, StringType(), "MD5 of the source file's stored bytes"),
    column(LOAD_TIME, TimestampNTZType(), "Time of the load"),
)

CHANGE_FIELDS = (
    column(
        "change_action", StringType(), "INSERT for a new image, DELETE for an old one"
    ),
    column("is_update", BooleanType(), "True on both images of an update"),
)


def _get_field_comment(entity: Entity, field: Field) -> str | None:
    if field.references:
        return f"Key of the {field.references} in the source system"
    return "Key in the source system" if field.name in entity.key else None


def _typed_field(entity: Entity, spec: Field | Derived) -> StructField:
    if isinstance(spec, Derived):
        return column(spec.name, spec.data_type, "Derived in the warehouse")
    return column(spec.name, spec.data_type, _get_field_comment(entity, spec), spec.tag)


def raw_schema(entity: Entity) -> StructType:
    """Return the raw table schema: all source fields as strings, followed by the audit columns."""
    fields = [
        column(field.raw, StringType(), _get_field_comment(entity, field), field.tag)
        for field in entity.fields
    ]
    return StructType([*fields, *AUDIT_FIELDS])


def quarantine_schema(entity: Entity) -> StructType:
    """Return the quarantine schema: the unmodified raw row and its rule violations."""
    violation_type = StructType(
        [column("field", StringType()), column("rule", StringType())]
    )
    violations_field = column(
        "violations",
        ArrayType(violation_type),
        "The rule that each failing field broke",
    )
    return StructType([*raw_schema(entity), violations_field])


def release_schema(entity: Entity) -> StructType:
    """Return the schema for repaired rows released from quarantine, including the merge outcome."""
    return StructType(
        [
            *raw_schema(entity),
            column(
                "repaired",
                strip_metadata(raw_schema(entity)),
                "The row after the repair",
            ),
            column(
                "outcome",
                StringType(),
                "INSERTED, UPDATED, or SUPERSEDED by a newer row",
            ),
            column(
                "version_opened",
                BooleanType(),
                "Whether the row starts a version in the dimension",
            ),
            column("run_ts", TimestampNTZType(), "Time of the release"),
        ]
    )


def typed_schema(entity: Entity) -> StructType:
    """Return the schema of the typed and derived columns, followed by the audit columns."""
    return StructType(
        [*(_typed_field(entity, spec) for spec in entity.columns), *AUDIT_FIELDS]
    )


def clean_schema(entity: Entity) -> StructType:
    """Return the clean table schema: the surrogate key followed by the typed schema."""
    surrogate_key = column(
        entity.upsert.surrogate_key, LongType(), "Surrogate key, kept by updates"
    )
    return StructType([surrogate_key, *typed_schema(entity)])


def change_schema(entity: Entity) -> StructType:
    """Return the change feed schema: CDC metadata followed by the clean row image."""
    batch_ts_field = column(
        "batch_ts", TimestampNTZType(), "Time of the batch that made the change"
    )
    return StructType([batch_ts_field, *CHANGE_FIELDS, *clean_schema(entity)])


def dimension_schema(entity: Entity) -> StructType:
    """Return the SCD Type 2 schema: hash key, business key, tracked attributes and validity columns."""
    dimension = entity.dimension
    source_schema = typed_schema(entity)
    timestamp_type = TimestampType() if dimension.zoned else TimestampNTZType()
    tracked_fields = [
        (
            StructField(name, StringType(), metadata=source_schema[name].metadata)
            if name in dimension.as_text
            else source_schema[name]
        )
        for name in (*dimension.key, *dimension.attributes)
    ]
    return StructType(
        [
            column(dimension.hash_key, LongType(), "Hash key of the version"),
            *tracked_fields,
            column(dimension.start, timestamp_type, "Start of validity, inclusive"),
            column(
                dimension.end,
                timestamp_type,
                "End of validity, exclusive; null while open",
            ),
            column(
                dimension.current,
                BooleanType(),
                "Whether this is the key's current version",
            ),
        ]
    )
