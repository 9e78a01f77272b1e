"""Queries on feeds and their merge outcomes.

A raw table is an append-only feed: its consumer tracks an offset, and later batches are pending. A change
feed records before and after images of the rows in a keyed table (see ``tiffin.operators.changes``).
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.model.entities import ADDRESS, AGENT, DELIVERY, MENU, RESTAURANT
from tiffin.model.spec import LOAD_TIME
from tiffin.operators.changes import find_feed_gaps, compute_net_changes, select_changes
from tiffin.plans.feeds import Feed
from tiffin.queries import CONSUMED_THROUGH
from tiffin.reports import loads, merges
from tiffin.sources.dataset import Dataset
from tiffin.sources.store import new_store


def raw_feed_peek(
    spark: SparkSession, data_dir: str, consumed_through: datetime = CONSUMED_THROUGH
) -> DataFrame:
    """Return the raw agent rows pending for the next merge, without consuming them."""
    feed = Feed(new_store(spark, "consumer"), "raw", LOAD_TIME)
    feed.skip(consumed_through)
    return feed.pending(Dataset(spark, data_dir).raw(AGENT))


def feed_pending_counts(
    spark: SparkSession, data_dir: str, consumed_through: datetime = CONSUMED_THROUGH
) -> DataFrame:
    """Report each raw table's size and unmerged backlog."""
    return loads.pending_counts(Dataset(spark, data_dir).raw_tables(), consumed_through)


def feed_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the pending menu changes to the net change per item."""
    feed_df = Dataset(spark, data_dir).menu_feed()
    return compute_net_changes(
        feed_df, MENU.key, ["commit_ts", "change_id"], MENU.dimension.attributes
    )


def feed_update_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before and after images of the updates in the menu feed."""
    return select_changes(Dataset(spark, data_dir).menu_feed(), is_update=True)


def menu_feed_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the menu feed, where a commit is inconsistent with the dimension or the previous commit."""
    dataset = Dataset(spark, data_dir)
    current_df = dataset.stored_menu_dim().filter(MENU.dimension.current)
    return find_feed_gaps(
        dataset.menu_feed(), current_df, MENU.key, MENU.dimension.attributes
    )


def restaurant_catch_up_feed(
    spark: SparkSession, data_dir: str, since: datetime = CONSUMED_THROUGH
) -> DataFrame:
    """Return the net changes that bring a restaurant snapshot taken at ``since`` up to date."""
    return merges.net_feed_since(
        Dataset(spark, data_dir).raw(RESTAURANT), RESTAURANT, since
    )


def address_snapshot_diff(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 3, 2, 12)
) -> DataFrame:
    """Return the addresses added or changed after ``since``, with the columns that changed."""
    return merges.changes_since(Dataset(spark, data_dir).raw(ADDRESS), ADDRESS, since)


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated and unchanged rows per batch, accounting for every raw row."""
    return merges.merge_counts(Dataset(spark, data_dir).raw_tables())


def restaurant_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tracked restaurant columns trigger new versions in each batch."""
    return merges.attribute_changes(
        Dataset(spark, data_dir).raw(RESTAURANT), RESTAURANT
    )


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report menu merges where a late-arriving row overwrote newer data, and whether that was corrected."""
    return merges.stale_overwrites(Dataset(spark, data_dir).raw(MENU), MENU)


def batch_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate delivery keys within each batch."""
    return merges.duplicate_keys(Dataset(spark, data_dir).raw(DELIVERY), DELIVERY)


def file_row_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the merge outcomes of the rows in each delivery file."""
    return merges.file_row_outcomes(Dataset(spark, data_dir).raw(DELIVERY), DELIVERY)
