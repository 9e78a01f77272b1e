"""Queries that merge raw batches into persisted clean tables.

Batches are merged chronologically into an empty table, each deduplicated to the latest valid row
per key (see ``tiffin.operators.newest``). Invalid rows are quarantined with their violations.
"""

from pyspark.sql import DataFrame, SparkSession

from tiffin.model.entities import (
    ADDRESS,
    AGENT,
    CUSTOMER,
    DELIVERY,
    LOCATION,
    MENU,
    RESTAURANT,
)
from tiffin.model.legacy import CUSTOMER_BACKFILL, LEGACY_AGENT
from tiffin.model.spec import Entity
from tiffin.operators.newest import get_latest_by_source_time, get_latest_per_batch
from tiffin.operators.upsert import compute_upsert_changes
from tiffin.plans.clean import CleanLayer, OnInvalid, validate_and_quarantine
from tiffin.plans.sequence import SurrogateKeyRegistry
from tiffin.sources.dataset import Dataset
from tiffin.sources.store import new_store


def location_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest enriched row per location, skipping no-op updates."""
    return _merged(spark, data_dir, LOCATION).read()


def restaurant_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest typed row per restaurant, preserving the load time set on insert."""
    return _merged(spark, data_dir, RESTAURANT).read()


def customer_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest typed row per customer, updating matched rows unconditionally."""
    return _merged(spark, data_dir, CUSTOMER).read()


def address_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest typed row per address, preserving the customer set on insert."""
    return _merged(spark, data_dir, ADDRESS).read()


def menu_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest row per menu item, with trimmed text, a decimal price and a parsed flag."""
    return _merged(spark, data_dir, MENU).read()


def agent_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest typed row per delivery agent, preserving the name set on insert."""
    return _merged(spark, data_dir, AGENT).read()


def delivery_strict_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries, rejecting any batch that contains an invalid row."""
    return (
        _merged(spark, data_dir, DELIVERY, OnInvalid.REFUSE_BATCH)
        .read()
        .drop(DELIVERY.upsert.surrogate_key)
    )


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean customer table's change feed, with a before and an after image per update."""
    return (
        _merged(spark, data_dir, CUSTOMER).changes().drop(CUSTOMER.upsert.surrogate_key)
    )


def customer_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the clean customer table from all raw rows in one insert, without checking keys."""
    clean_layer = CleanLayer(new_store(spark, "backfill"), CUSTOMER)
    clean_layer.backfill(
        Dataset(spark, data_dir).raw(CUSTOMER), read_as=CUSTOMER_BACKFILL
    )
    return clean_layer.read()


def agent_upsert_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare agent ratings from the legacy upsert, which rounds on insert, with the intended ratings."""
    source_df = get_latest_per_batch(
        Dataset(spark, data_dir).raw(AGENT),
        LEGACY_AGENT,
        ["name", "rating", "whole_rating"],
    )
    changes_df = compute_upsert_changes(
        None,
        source_df.selectExpr("*", "rating AS intended_rating"),
        LEGACY_AGENT.upsert,
    )
    return changes_df.filter("is_final").selectExpr(
        "delivery_agent_id",
        "name",
        "rating",
        "is_update AS was_updated",
        "intended_rating",
    )


def delivery_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless surrogate keys to deliveries, persisted so a later run continues the sequence."""
    registry = SurrogateKeyRegistry(new_store(spark, "keys"), DELIVERY)
    registry.register(Dataset(spark, data_dir).raw(DELIVERY))
    return registry.read()


def delivery_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's most recently modified row, so late-arriving rows cannot overwrite newer state."""
    return get_latest_by_source_time(Dataset(spark, data_dir).raw(DELIVERY), DELIVERY)


def menu_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw menu rows and return them with the fields that failed validation."""
    quarantined_df = validate_and_quarantine(
        new_store(spark, "screening"), Dataset(spark, data_dir).raw(MENU), MENU
    )
    return quarantined_df.selectExpr(
        "* EXCEPT (violations)", "concat_ws(',', violations.field) AS failed_fields"
    )


def _merged(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    on_invalid: OnInvalid = OnInvalid.QUARANTINE,
) -> CleanLayer:
    clean_layer = CleanLayer(new_store(spark, entity.name), entity, on_invalid)
    clean_layer.merge(Dataset(spark, data_dir).raw(entity))
    return clean_layer
