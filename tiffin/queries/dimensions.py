"""Queries that merge into, read, audit and rebuild SCD Type 2 dimensions.

Most use a menu dimension inherited from another system, including its corrupt history, and its
pending change feed. Queries with the ``as_written`` suffix use the rules in ``tiffin.model.legacy``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.model.entities import AGENT, LOCATION, MENU
from tiffin.model.legacy import LEGACY_ENTITIES, LEGACY_LOCATION
from tiffin.model.spec import Entity
from tiffin.operators import history
from tiffin.operators.newest import build_merge_source
from tiffin.operators.upsert import compute_upsert_changes
from tiffin.operators.versions import merge_history_legacy
from tiffin.plans.dimension import DimensionLayer
from tiffin.scratch import new_scratch_path
from tiffin.sources.dataset import Dataset
from tiffin.sources.store import new_store, save_table

MONTH_STARTS = (datetime(2024, 1, 1), datetime(2024, 2, 1), datetime(2024, 3, 1))


def dimension_apply_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the inherited menu dimension, leaving deleted items current."""
    return _build_dimension_from_feed(spark, data_dir, MENU)


def dimension_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the inherited menu dimension, closing the current version of deleted items."""
    return _build_dimension_from_feed(spark, data_dir, MENU, close_on_delete=True)


def dimension_merge_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the inherited menu dimension with the legacy merge, which matches on every attribute."""
    return _build_dimension_from_feed(spark, data_dir, LEGACY_ENTITIES["menu"])


def location_dimension_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension with the legacy merge, which matches on the key and the active flag."""
    source_df = build_merge_source(
        Dataset(spark, data_dir).raw(LOCATION), LEGACY_LOCATION
    )
    changes_df = compute_upsert_changes(None, source_df, LEGACY_LOCATION.upsert)
    dimension = LEGACY_LOCATION.dimension
    return merge_history_legacy(None, changes_df, dimension, "batch_ts").drop(
        dimension.hash_key
    )


def dimension_hash_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag menu versions with null or colliding legacy hashes, and compute a safe hash key for every version."""
    return history.compute_hash_keys(
        Dataset(spark, data_dir).stored_menu_dim(), MENU.dimension
    )


def dimension_as_of(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Return snapshots of the inherited menu dimension as of the given timestamps."""
    return history.get_versions_as_of(
        Dataset(spark, data_dir).stored_menu_dim(), MENU.dimension, moments
    )


def dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find menu items with corrupt history in the inherited dimension."""
    return history.audit_history(
        Dataset(spark, data_dir).stored_menu_dim(), MENU.dimension
    )


def dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of the inherited menu dimension with a contiguous history per item."""
    repaired_df = history.repair_history(
        Dataset(spark, data_dir).stored_menu_dim(), MENU.dimension
    )
    return save_table(
        repaired_df,
        new_scratch_path(spark, "repair"),
        "dimension",
        "Menu items: repaired history",
    )


def agent_history_by_source_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build agent history by source event time, so late-arriving rows are ordered correctly."""
    return history.build_history_by_source_time(
        Dataset(spark, data_dir).raw(AGENT), AGENT, fallback_time="created_dt"
    )


def _build_dimension_from_feed(
    spark: SparkSession, data_dir: str, entity: Entity, close_on_delete: bool = False
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    layer = DimensionLayer(
        new_store(spark, "dimension"),
        entity,
        "commit_ts",
        ["change_id"],
        close_on_delete,
    )
    layer.merge(dataset.menu_feed(), inherited=dataset.stored_menu_dim())
    return layer.read().drop(entity.dimension.hash_key)
