"""Test upserts and history merges on small scenarios, under both standard and legacy rules."""

from decimal import Decimal

import pytest

from tests.support.builders import daily_load_time, create_df, make_raw_table
from tests.support.results import collect_sorted_tuples
from tiffin.model.entities import AGENT, CUSTOMER, DELIVERY, LOCATION, MENU
from tiffin.operators.changes import build_feed_from_snapshots
from tiffin.operators.newest import build_merge_source
from tiffin.operators.upsert import (
    apply_upsert_changes,
    compute_upsert_changes,
    with_defaults,
)
from tiffin.operators.versions import merge_history, merge_history_legacy


def run_merges(spark, entity, *batches):
    """Merge the batches and return the clean table, change feed and dimension."""
    changes_df = compute_upsert_changes(
        None,
        build_merge_source(make_raw_table(spark, entity, *batches), entity),
        entity.upsert,
    )
    dimension = entity.dimension
    merge = merge_history_legacy if dimension and dimension.legacy else merge_history
    return (
        apply_upsert_changes(None, changes_df, entity.upsert),
        changes_df,
        dimension and merge(None, changes_df, dimension, "batch_ts"),
    )


@pytest.mark.parametrize(("entity", "distinct_keys"), [(LOCATION, 2)])
def test_legacy_location_hash_ignores_active_flag(spark, entity, distinct_keys):
    _, _, history_df = run_merges(spark, entity, [{}], [{"activeflag": "No"}])
    keys = collect_sorted_tuples(history_df, "restaurant_location_hk")
    assert (len(keys), len(set(keys))) == (2, distinct_keys)


@pytest.mark.parametrize(("entity", "applied_on"), [(LOCATION, 1)])
def test_legacy_change_detection_with_previously_null_timestamp(
    spark, entity, applied_on
):
    timestamped_batch = [{"modifieddate": "2024-01-02 09:00:00"}]
    clean_df, _, _ = run_merges(
        spark, entity, [{}], timestamped_batch, timestamped_batch
    )
    assert collect_sorted_tuples(clean_df, "_copy_data_ts") == [
        (daily_load_time(applied_on),)
    ]


@pytest.mark.parametrize(("entity", "first_rating"), [(AGENT, "4.60")])
def test_agent_upsert_preserves_name_and_initial_rating(spark, entity, first_rating):
    clean_df, _, _ = run_merges(
        spark,
        entity,
        [{}, {"deliveryagentid": "2"}],
        [{"deliveryagentid": "2.0", "name": "Renamed"}],
    )
    assert collect_sorted_tuples(clean_df, "delivery_agent_id", "name", "rating") == [
        (1, "Test Agent", Decimal(first_rating)),
        (2, "Test Agent", Decimal("4.60")),
    ]


def test_null_overwrites_existing_value(spark):
    _, changes_df, _ = run_merges(spark, CUSTOMER, [{}], [{"email": None}])
    assert collect_sorted_tuples(
        changes_df, "batch_ts", "change_action", "is_update", "is_final", "email"
    ) == [
        (daily_load_time(0), "INSERT", False, False, "one@example.invalid"),
        (daily_load_time(1), "DELETE", True, False, "one@example.invalid"),
        (daily_load_time(1), "INSERT", True, True, None),
    ]


def test_reassigned_delivery_has_one_row_per_agent(spark):
    clean_df, _, _ = run_merges(spark, DELIVERY, [{}], [{"deliveryagentid": "2"}])
    assert collect_sorted_tuples(clean_df, *DELIVERY.key) == [(1, 1, 1), (1, 1, 2)]


def test_batch_deduplication_breaks_ties_on_raw_text(spark):
    batch = [
        {"menuid": "1", "price": "10"},
        {"menuid": "1", "price": "9"},
        {"menuid": "01", "price": "99"},
    ]
    clean_df, _, _ = run_merges(spark, MENU, batch)
    assert collect_sorted_tuples(clean_df, "price") == [(Decimal(9),)]


def test_defaults_fill_omitted_columns_but_not_nulls(spark):
    result_df = with_defaults(
        create_df(spark, "is_union_territory BOOLEAN", [(None,)]),
        LOCATION.upsert.defaults,
    )
    assert collect_sorted_tuples(
        result_df, "is_union_territory", "capital_city_flag"
    ) == [(None, False)]


def test_builds_change_feed_from_two_snapshots(spark):
    before_df = create_df(
        spark, "id INT, value STRING", [(1, "gone"), (2, None), (3, None)]
    )
    after_df = create_df(
        spark, "id INT, value STRING", [(2, None), (3, "set"), (4, None)]
    )
    assert collect_sorted_tuples(
        build_feed_from_snapshots(before_df, after_df, ["id"], ["value"]), "*"
    ) == [
        (1, "DELETE", False, "gone"),
        (3, "DELETE", True, None),
        (3, "INSERT", True, "set"),
        (4, "INSERT", False, None),
    ]
