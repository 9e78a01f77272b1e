"""Business queries on restaurants, customers and deliveries.

These read directly from the raw tables. Results match the persisted layers because a key's current row
is its latest valid one, and each version is effective from its batch time until the next version.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.learning import categories, duration
from tiffin.model.entities import (
    ADDRESS,
    AGENT,
    CUSTOMER,
    DELIVERY,
    LOCATION,
    MENU,
    RESTAURANT,
)
from tiffin.reports import customers, deliveries, restaurants
from tiffin.scratch import new_scratch_path
from tiffin.sources.dataset import Dataset
from tiffin.sources.store import save_table


def restaurant_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's location attributes for every validity period."""
    dataset = Dataset(spark, data_dir)
    return restaurants.location_history(dataset.raw(RESTAURANT), dataset.raw(LOCATION))


def active_restaurants_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of known, active and open restaurants per location."""
    return restaurants.daily_snapshots(Dataset(spark, data_dir).raw(RESTAURANT))


def restaurant_menu_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, availability and prices of each restaurant's current menu."""
    dataset = Dataset(spark, data_dir)
    return restaurants.menu_summary(dataset.raw(RESTAURANT), dataset.raw(MENU))


def menu_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change in the menu history."""
    return restaurants.price_changes(Dataset(spark, data_dir).raw(MENU))


def menu_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for menu items that are uncategorized or arrived after the initial load."""
    return categories.fill_categories(
        Dataset(spark, data_dir).raw(MENU), new_scratch_path(spark, "model")
    )


def address_place_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all customer addresses with the derived location columns."""
    return customers.enrich_addresses(Dataset(spark, data_dir).raw(ADDRESS))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer accounts that likely belong to the same person."""
    return customers.identity_clusters(Dataset(spark, data_dir).raw(CUSTOMER))


def customer_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's addresses and the deliveries to them."""
    dataset = Dataset(spark, data_dir)
    return customers.delivery_summary(
        dataset.raw(CUSTOMER), dataset.raw(ADDRESS), dataset.raw(DELIVERY)
    )


def delivery_fact_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a delivery fact table with agent and address attributes as of each delivery's creation time."""
    dataset = Dataset(spark, data_dir)
    facts_df = deliveries.delivery_facts(
        dataset.raw(DELIVERY), dataset.raw(AGENT), dataset.raw(ADDRESS)
    )
    return save_table(
        facts_df,
        new_scratch_path(spark, "facts"),
        "delivery_fact",
        "Deliveries with point-in-time attributes",
    )


def deliveries_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up deliveries by state and city tier, with subtotals."""
    dataset = Dataset(spark, data_dir)
    return deliveries.region_rollup(
        dataset.raw(DELIVERY), dataset.raw(AGENT), dataset.raw(LOCATION)
    )


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents within their location by completed deliveries."""
    dataset = Dataset(spark, data_dir)
    return deliveries.agent_scorecard(dataset.raw(DELIVERY), dataset.raw(AGENT))


def delivery_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reassigned deliveries with their current agent."""
    return deliveries.reassignments(Dataset(spark, data_dir).raw(DELIVERY))


def delivery_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery status transitions per batch."""
    return deliveries.status_transitions(Dataset(spark, data_dir).raw(DELIVERY))


def delivery_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivery with the timestamp of each milestone it reached."""
    return deliveries.milestones(Dataset(spark, data_dir).raw(DELIVERY))


def addresses_served_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct addresses served."""
    return deliveries.addresses_served(Dataset(spark, data_dir).raw(DELIVERY))


def delivery_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 5)
) -> DataFrame:
    """Train on deliveries created before ``cutoff`` and predict durations for those created at or after it."""
    dataset = Dataset(spark, data_dir)
    return duration.backtest(
        dataset.raw(DELIVERY),
        dataset.raw(AGENT),
        cutoff,
        new_scratch_path(spark, "model"),
    )
