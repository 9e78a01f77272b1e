"""Dataclasses for defining entities.

An ``Entity`` holds all feed-specific configuration: fields, types, constraints, keys and
merge rules. Operators and jobs are generic and are driven by these definitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import DataType, TimestampType

from tiffin.functions.parsing import TEXT, FieldParser
from tiffin.functions.sqltext import quoted
from tiffin.functions.times import as_zoneless

# Audit columns of every raw and clean row: the source file's path, modification time and checksum,
# and the load timestamp. Rows in a table with the same load timestamp form a *batch*.
FILE_NAME = "_stg_file_name"
FILE_TIME = "_stg_file_load_ts"
FILE_MD5 = "_stg_file_md5"
LOAD_TIME = "_copy_data_ts"
AUDIT_COLUMNS = (FILE_NAME, FILE_TIME, FILE_MD5, LOAD_TIME)

# Supported column sensitivity tags.
ALLOWED_TAGS = ("PII", "PRICE", "SENSITIVE", "EMAIL")


@dataclass(frozen=True)
class Field:
    """A source field, stored as the ``raw`` column in the raw table and as ``name`` in the clean table.

    A ``required`` field must have a value. A ``strict`` field is nullable, but non-null input must
    parse; in any other field unparseable input silently becomes null. For a foreign key,
    ``references`` names the parent entity.
    """

    raw: str
    name: str
    reader: FieldParser = TEXT
    required: bool = False
    strict: bool = False
    max_length: int | None = None
    known_values: tuple[str, ...] = ()
    tag: str | None = None
    references: str | None = None

    def __post_init__(self) -> None:
        if self.tag is not None and self.tag not in ALLOWED_TAGS:
            raise ValueError(
                f"field {self.raw}: tag {self.tag!r} is not one of {ALLOWED_TAGS}"
            )

    @property
    def data_type(self) -> DataType:
        return self.reader.data_type

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.raw,)

    @property
    def expression(self) -> str:
        """The SQL expression that parses the raw column into its typed value."""
        return self.reader.read(quoted(self.raw))

    @property
    def text_column(self) -> str:
        """The name of the column that retains the raw string in a typed row."""
        return self.name if self.reader is TEXT else f"_text_{self.raw}"

    @property
    def is_lenient(self) -> bool:
        """Whether unparseable input becomes null without invalidating the row."""
        return self.reader.can_fail and not (self.required or self.strict)


@dataclass(frozen=True)
class Derived:
    """A derived column of the clean table, computed by ``rule`` from the raw ``inputs``."""

    name: str
    data_type: DataType
    rule: Callable[..., str]
    inputs: tuple[str, ...]

    @property
    def expression(self) -> str:
        return self.rule(*map(quoted, self.inputs))


@dataclass(frozen=True)
class UpsertRules:
    """Rules for upserting source rows into a table that keeps the latest row per ``key``.

    ``insert_only`` columns are never updated. ``defaults`` provide insert values for columns missing
    from the source, and may reference ``batch_ts``. If ``guard`` is set, a row is updated only
    when one of those columns differs; ``guard_blind_to_null`` names an additional column that is
    compared only when both values are non-null. ``on_insert`` maps a target column to the source
    column to use instead on insert.
    """

    key: tuple[str, ...]
    surrogate_key: str
    insert_only: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    guard: tuple[str, ...] = ()
    guard_blind_to_null: str | None = None
    on_insert: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class LegacyMatch:
    """The match attributes and hash input columns for the legacy SCD Type 2 merge."""

    match_on: tuple[str, ...]
    hashed: tuple[str, ...]


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 table: one row per version of a key, valid from ``start`` to ``end`` (exclusive).

    ``zoned`` makes both timestamps timezone-aware. ``as_text`` lists attributes that the dimension
    stores as strings. If ``legacy`` is set, the table is maintained by the legacy SCD Type 2 merge.
    """

    hash_key: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]
    start: str = "eff_start_date"
    end: str = "eff_end_date"
    current: str = "is_current"
    zoned: bool = False
    as_text: tuple[str, ...] = ()
    legacy: LegacyMatch | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            self.hash_key,
            *self.key,
            *self.attributes,
            self.start,
            self.end,
            self.current,
        )


@dataclass(frozen=True)
class Entity:
    """A source feed and its raw, clean and dimension tables.

    ``columns`` are in clean-table order. ``modified`` names the source's last-modified column.
    ``file_order`` lists the raw fields in CSV column order, if that differs from the table.
    ``omitted`` columns are excluded from the merge, so they take their defaults. ``helpers`` are
    computed for the merge but not stored.
    """

    name: str
    folder: str
    description: str
    columns: tuple[Field | Derived, ...]
    modified: str
    upsert: UpsertRules
    dimension: Dimension | None = None
    file_order: tuple[str, ...] = ()
    omitted: tuple[str, ...] = ()
    helpers: tuple[Derived, ...] = ()

    def __post_init__(self) -> None:
        tracked_columns = self.dimension.attributes if self.dimension else ()
        referenced_columns = {
            self.modified,
            *self.key,
            *self.upsert.insert_only,
            *self.upsert.guard,
            *tracked_columns,
        }
        if unknown_columns := referenced_columns - set(self.clean_columns):
            raise ValueError(
                f"entity {self.name} refers to unknown columns {sorted(unknown_columns)}"
            )
        if sorted(self.file_fields) != sorted(self.raw_fields):
            raise ValueError(
                f"entity {self.name}: file_order must list each raw field once"
            )
        if not all(self.field(name).required for name in self.key):
            raise ValueError(f"entity {self.name}: key fields must be required")

    @property
    def key(self) -> tuple[str, ...]:
        return self.upsert.key

    @property
    def fields(self) -> tuple[Field, ...]:
        return tuple(column for column in self.columns if isinstance(column, Field))

    @property
    def raw_fields(self) -> tuple[str, ...]:
        return tuple(source_field.raw for source_field in self.fields)

    @property
    def file_fields(self) -> tuple[str, ...]:
        return self.file_order or self.raw_fields

    @property
    def clean_columns(self) -> tuple[str, ...]:
        """The clean table's columns, excluding the surrogate key."""
        return (*(column.name for column in self.columns), *AUDIT_COLUMNS)

    @property
    def merged_columns(self) -> tuple[str, ...]:
        """The clean columns populated from the merge source."""
        return tuple(name for name in self.clean_columns if name not in self.omitted)

    @property
    def merge_inputs(self) -> tuple[str, ...]:
        return (*self.merged_columns, *(helper.name for helper in self.helpers))

    @property
    def landing_prefixes(self) -> tuple[str, ...]:
        """The path prefixes of the entity's files in the landing area."""
        return (f"initial/{self.folder}/", f"delta/{self.folder}/")

    @property
    def key_text(self) -> str:
        """SQL that concatenates a typed row's key for cross-entity reports; null if any key column is null."""
        return " || '/' || ".join(
            f"CAST({quoted(name)} AS STRING)" for name in self.key
        )

    @property
    def zoneless_modified(self) -> str:
        """SQL for a typed row's modification time as TIMESTAMP_NTZ, comparable with batch timestamps."""
        is_tz_aware = self.field(self.modified).data_type == TimestampType()
        return (
            as_zoneless(quoted(self.modified)) if is_tz_aware else quoted(self.modified)
        )

    def narrowed(self, prefixes: Sequence[str]) -> list[str]:
        """Intersect ``prefixes`` with the entity's landing prefixes, keeping the longer of each overlapping pair."""
        pairs = [
            sorted((prefix, folder), key=len)
            for prefix in prefixes
            for folder in self.landing_prefixes
        ]
        return [longer for shorter, longer in pairs if longer.startswith(shorter)]

    def field(self, name: str) -> Field:
        """Look up a source field by its clean column name."""
        return {source_field.name: source_field for source_field in self.fields}[name]
