"""Column sensitivity tags and tag-based masking."""

import copy
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tiffin.functions.sqltext import is_in, literal, quoted
from tiffin.model.schemas import TAG_KEY, conform_to_schema
from tiffin.model.spec import ALLOWED_TAGS, Entity

# Mask value for each tag. If a column has multiple tags, the first one listed here takes precedence.
MASKS = {"PII": "**PII**", "EMAIL": "**EMAIL**", "SENSITIVE": "**PHONE**"}


def get_column_tags(df: DataFrame) -> dict[str, str]:
    """Return a mapping of column name to tag for all tagged columns."""
    return {
        field.name: field.metadata[TAG_KEY]
        for field in df.schema
        if TAG_KEY in field.metadata
    }


def with_tags(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Add tags to column metadata. Parquet round trips and renames preserve them; casts and other expressions do not."""
    if unknown_tags := set(tags.values()) - set(ALLOWED_TAGS):
        raise ValueError(f"tags {sorted(unknown_tags)} are not among {ALLOWED_TAGS}")
    schema = copy.deepcopy(df.schema)
    for name, tag in tags.items():
        schema[name].metadata[TAG_KEY] = tag
    return conform_to_schema(df, schema)


def get_declared_tags(entity: Entity) -> dict[str, str]:
    """Return the tags that an entity declares for its clean columns."""
    return {field.name: field.tag for field in entity.fields if field.tag}


def resolve_requested_tags(
    tags_df: DataFrame, table_name: str, df: DataFrame
) -> dict[str, str]:
    """Return the highest-priority masking tag that ``tags_df`` assigns to each column of ``df``.

    At most one row per column and mask is collected to the driver, regardless of the tag table's size.
    """
    requests_df = tags_df.filter(
        f"table_name = {literal(table_name)} AND {is_in('column_name', df.columns)} AND {is_in('tag', MASKS)}"
    )
    tag_rows = requests_df.select("column_name", "tag").distinct().collect()
    return dict(
        sorted(tag_rows, key=lambda row: list(MASKS).index(row.tag), reverse=True)
    )


def mask_by_tag(df: DataFrame, masks: Mapping[str, str] = MASKS) -> DataFrame:
    """Replace every value in a tagged column, including nulls, with its tag's mask. Tags are preserved."""
    if masks.keys().isdisjoint(get_column_tags(df).values()):
        return df
    columns = []
    for field in df.schema:
        mask = masks.get(field.metadata.get(TAG_KEY))
        columns.append(
            quoted(field.name)
            if mask is None
            else lit(mask).alias(field.name, metadata=field.metadata)
        )
    return df.select(columns)
