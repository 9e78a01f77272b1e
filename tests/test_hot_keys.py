"""Test that operators that split skewed groups match a plain window over the whole group."""

import pytest

from tests.support.builders import settings
from tests.support.results import assert_same_rows, collect_dicts
from tiffin.operators.ordering import exact_median, add_row_numbers, rank_by_count
from tiffin.operators.relational import aggregate, join_lookup, with_group_aggregates
from tiffin.operators.timeline import build_periods, build_sliced_periods

# Thresholds that make Spark treat a small table like a large one.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def rows(spark):
    """Yield a skewed DataFrame with unique timestamps, where key 0 has about half the rows."""
    with settings(spark, LARGE_TABLE_CONF):
        yield spark.range(0, 6000, 1, 6).selectExpr(
            "id",
            "if(hash(id) < 0, 0, pmod(hash(id, 1), 400)) AS key",
            "TIMESTAMP_NTZ '1969-12-31 23:00:00' + make_dt_interval(0, 0, 0, id * 2) AS at",
            "nullif(pmod(hash(id, 2), 3), 0) AS state",
            "CAST(hash(id, 3) % 500 / 100 AS DECIMAL(10, 2)) AS price",
        )


def test_group_aggregates_use_skew_join_for_hot_key(rows):
    joined_df = with_group_aggregates(rows, ["key"], size="count(*)")
    assert_same_rows(
        collect_dicts(joined_df),
        collect_dicts(rows.selectExpr("*", "count(*) OVER (PARTITION BY key) AS size")),
    )
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_null_keys_are_spread_across_partitions_without_aqe(spark, rows):
    null_skewed_df = rows.selectExpr("id", "nullif(key, 0) AS key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(
            null_skewed_df,
            aggregate(null_skewed_df, ["key"], size="count(*)"),
            ["key"],
            spread_nulls_by=["id"],
        )
        actual = collect_dicts(
            joined_df.selectExpr("*", "spark_partition_id() AS task")
        )
    assert len(actual) == 6000 and all(
        (row["key"] is None) == (row["size"] is None) for row in actual
    )
    assert len({row["task"] for row in actual if row["key"] is None}) == 8


@pytest.mark.parametrize(
    "slice_seconds", [(1, 3600), (4, 12, 60), (25, 100), (10,)], ids=str
)
def test_sliced_periods_match_unsliced_periods(rows, slice_seconds):
    for attributes, distinct_by in ((["state"], ["state"]), (None, ["id"])):
        expected = collect_dicts(build_periods(rows, ["key"], "at", distinct_by))
        assert_same_rows(
            collect_dicts(
                build_sliced_periods(rows, ["key"], "at", attributes, slice_seconds)
            ),
            expected,
        )


def test_row_numbers_match_global_window(rows):
    expected = collect_dicts(
        rows.selectExpr(
            "*", "100 + row_number() OVER (ORDER BY key, price, id) AS number"
        )
    )
    assert_same_rows(
        collect_dicts(
            add_row_numbers(rows, ["key", "price", "id"], "number", after=100)
        ),
        expected,
    )


def test_rank_by_count(rows):
    counts_df = rows.fillna(0)
    expected = collect_dicts(
        counts_df.selectExpr(
            "*", "rank() OVER (PARTITION BY key ORDER BY state DESC) AS place"
        )
    )
    assert_same_rows(
        collect_dicts(rank_by_count(counts_df, ["key"], "state", "place")), expected
    )


@pytest.mark.parametrize("band_width", [1, 1000])
def test_exact_median_matches_builtin_median(rows, band_width):
    expected = collect_dicts(
        aggregate(rows, ["key"], middle="median(price * 100) / 100")
    )
    assert_same_rows(
        collect_dicts(exact_median(rows, ["key"], "price", "middle", band_width)),
        expected,
    )
