"""Data quality checks on values and keys.

These queries read the raw tables and write nothing, so they can detect problems before a merge runs.
"""

from pyspark.sql import DataFrame, SparkSession

from tiffin.model.entities import ADDRESS, AGENT, DELIVERY, MENU
from tiffin.reports import keys, quality
from tiffin.sources.dataset import Dataset


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the constraint violations that would fail each batch, before any write."""
    return quality.constraint_report(Dataset(spark, data_dir).raw_tables())


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are stale or missing in the clean layer because their latest rows were invalid."""
    return quality.quarantine_backlog(Dataset(spark, data_dir).raw_tables())


def lenient_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that lenient casts silently convert to null."""
    return quality.lenient_cast_losses(Dataset(spark, data_dir).raw_tables())


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, lengths and approximate distinct count of every raw field."""
    return quality.column_profile(Dataset(spark, data_dir).raw_tables())


def address_swapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address files with swapped state and pincode columns."""
    return quality.swapped_address_fields(Dataset(spark, data_dir).raw(ADDRESS))


def agent_phone_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agents that violate the unique constraint on phone number."""
    duplicates_df = keys.unique_violations(
        Dataset(spark, data_dir).raw(AGENT), AGENT, "phone"
    )
    return duplicates_df.withColumnsRenamed(
        {"keys_sharing": "agents_sharing", "first_key": "first_agent_id"}
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the clean layer that have no parent row."""
    return keys.orphaned_foreign_keys(Dataset(spark, data_dir).raw_tables())


def late_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving agents and addresses, first loaded after deliveries that reference them."""
    dataset = Dataset(spark, data_dir)
    late_parents_df = keys.late_arriving_parents(
        dataset.raw(DELIVERY),
        DELIVERY,
        dataset.raw_tables([AGENT, ADDRESS]),
        "delivery_id",
    )
    return late_parents_df.withColumnRenamed("early_children", "early_deliveries")


def hot_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed foreign key values that account for a disproportionate share of raw rows."""
    return keys.hot_foreign_keys(
        Dataset(spark, data_dir).raw_tables([DELIVERY, MENU, ADDRESS])
    )
