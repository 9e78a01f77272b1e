"""Queries on column tags, masking and lineage.

Tags identify sensitive columns, masking hides them in published data, and lineage tracks data flow
between columns. Lineage traversals have no depth limit and stop at cycles.
"""

from pyspark.sql import DataFrame, SparkSession

from tiffin.governance import lineage
from tiffin.governance.masking import (
    get_declared_tags,
    mask_by_tag,
    resolve_requested_tags,
    with_tags,
)
from tiffin.model.entities import CUSTOMER, ENTITIES, RESTAURANT
from tiffin.operators.newest import get_current_rows
from tiffin.scratch import new_scratch_path
from tiffin.sources.dataset import Dataset
from tiffin.sources.store import save_table


def customer_masked_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current customers with every tagged column masked."""
    customers_df = get_current_rows(
        Dataset(spark, data_dir).raw(CUSTOMER), CUSTOMER, CUSTOMER.dimension.attributes
    )
    masked_df = mask_by_tag(with_tags(customers_df, get_declared_tags(CUSTOMER)))
    return save_table(
        masked_df,
        new_scratch_path(spark, "export"),
        "customers",
        "Customer accounts without personal values",
    )


def restaurant_mask_by_tag(
    spark: SparkSession, data_dir: str, table_name: str = "stage.restaurant"
) -> DataFrame:
    """Mask the raw restaurant fields according to the column tag table."""
    dataset = Dataset(spark, data_dir)
    raw_df = dataset.raw(RESTAURANT).selectExpr(*RESTAURANT.raw_fields)
    return mask_by_tag(
        with_tags(
            raw_df, resolve_requested_tags(dataset.column_tags(), table_name, raw_df)
        )
    )


def column_tag_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the requested tags against the allowed values and the known columns."""
    dataset = Dataset(spark, data_dir)
    return lineage.validate_tags(dataset.column_tags(), dataset.lineage_edges())


def table_lineage_downstream(
    spark: SparkSession, data_dir: str, table: str = "clean.restaurant_location"
) -> DataFrame:
    """Find all tables downstream of ``table``, with their distances, for impact analysis."""
    return lineage.downstream_tables(Dataset(spark, data_dir).lineage_edges(), table)


def table_lineage_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's upstream source tables, to identify which delayed feed is blocking it."""
    return lineage.find_origin_tables(Dataset(spark, data_dir).lineage_edges())


def column_lineage_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all upstream columns that each column is derived from."""
    return lineage.find_upstream_columns(Dataset(spark, data_dir).lineage_edges())


def table_column_trace(
    spark: SparkSession, data_dir: str, table: str = "clean.restaurant_location"
) -> DataFrame:
    """Trace all upstream and downstream lineage edges for each column of ``table``."""
    return lineage.column_trace(Dataset(spark, data_dir).lineage_edges(), table)


def tag_propagation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find derived columns that are missing a sensitivity tag set on their source columns."""
    dataset = Dataset(spark, data_dir)
    return lineage.find_missing_tags(dataset.lineage_edges(), dataset.column_tags())


def lineage_refresh_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all tables into refresh waves in dependency order, flagging those blocked by a cycle."""
    return lineage.compute_refresh_order(Dataset(spark, data_dir).lineage_edges())


def lineage_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differences between the lineage catalog and the actual lineage of the warehouse jobs."""
    return lineage.find_catalog_drift(
        Dataset(spark, data_dir).lineage_edges(), list(ENTITIES.values())
    )
