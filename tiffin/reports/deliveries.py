"""Delivery fact table and summary reports by agent, region and day.

A pooled fleet can record a large share of all deliveries under one agent id. To avoid skewed joins,
the summaries aggregate deliveries before joining.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiffin.functions.hashing import distinct_sketch
from tiffin.functions.times import seconds_between
from tiffin.model.entities import ADDRESS, AGENT, DELIVERY, LOCATION
from tiffin.model.spec import LOAD_TIME, Entity
from tiffin.operators.newest import get_current_rows, get_latest_per_batch
from tiffin.operators.ordering import rank_by_count
from tiffin.operators.relational import aggregate, join_lookup
from tiffin.operators.timeline import period_contains, build_periods
from tiffin.operators.validation import get_valid_rows

IS_DELIVERED = "delivery_status = 'Delivered'"
DELIVERY_DURATION_SECONDS = seconds_between("created_date", "delivery_date")


def with_values_at_creation(
    deliveries: DataFrame,
    foreign_key: str,
    raw_parent: DataFrame,
    parent: Entity,
    column_map: Mapping[str, str],
) -> DataFrame:
    """Join the parent's attributes as of ``created_date``, selected and renamed by ``column_map``."""
    versions = build_periods(
        get_latest_per_batch(raw_parent, parent, list(column_map)),
        parent.key,
        "batch_ts",
        list(column_map),
    )
    renamed = versions.withColumnsRenamed({parent.key[0]: foreign_key, **column_map})
    return join_lookup(
        deliveries, renamed, [foreign_key], where=period_contains("created_date")
    ).drop("valid_from", "valid_to")


def delivery_facts(
    raw_delivery: DataFrame, raw_agent: DataFrame, raw_address: DataFrame
) -> DataFrame:
    """Join each clean delivery to the agent and address versions in effect when it was created."""
    facts = get_current_rows(
        raw_delivery,
        DELIVERY,
        ["customer_address_id_fk", "delivery_status", "created_date"],
    )
    agent_columns = {
        "vehicle_type": "vehicle_type",
        "status": "agent_status",
        "rating": "agent_rating",
    }
    address_columns = {
        "city": "city",
        "pincode": "pincode",
        "address_type": "address_type",
    }
    facts = with_values_at_creation(
        facts, "delivery_agent_id_fk", raw_agent, AGENT, agent_columns
    )
    return with_values_at_creation(
        facts, "customer_address_id_fk", raw_address, ADDRESS, address_columns
    )


def region_rollup(
    raw_delivery: DataFrame, raw_agent: DataFrame, raw_location: DataFrame
) -> DataFrame:
    """Roll up deliveries by the agent's state and city tier (level 0), by state (1) and in total (2)."""
    agent_counts = aggregate(
        _get_deliveries_with_agent_id(raw_delivery, ["delivery_status"]),
        ["delivery_agent_id"],
        deliveries="count(*)",
        delivered=f"count_if({IS_DELIVERED})",
    )
    agents = get_current_rows(raw_agent, AGENT, ["location_id_fk"]).withColumnRenamed(
        "location_id_fk", "location_id"
    )
    locations = get_current_rows(raw_location, LOCATION, ["state_code", "city_tier"])
    counts_with_location = join_lookup(
        agent_counts.join(agents, "delivery_agent_id", "left"),
        locations,
        ["location_id"],
    )
    totals = (
        counts_with_location.fillna("unknown", ["state_code", "city_tier"])
        .rollup("state_code", "city_tier")
        .agg(
            expr("CAST(grouping(state_code) + grouping(city_tier) AS INT) AS level"),
            expr("sum(deliveries) AS deliveries"),
            expr("sum(delivered) AS delivered"),
            expr("count(*) AS agents"),
        )
    )
    return totals.filter("agents > 0").selectExpr("level", "* EXCEPT (level)")


def agent_scorecard(raw_delivery: DataFrame, raw_agent: DataFrame) -> DataFrame:
    """Return each agent's delivery counts, mean duration and rating, ranked by completed deliveries per location."""
    delivery_stats = aggregate(
        _get_deliveries_with_agent_id(
            raw_delivery, ["delivery_status", "delivery_date", "created_date"]
        ),
        ["delivery_agent_id"],
        deliveries="count(*)",
        delivered=f"count_if({IS_DELIVERED})",
        mean_seconds=f"avg(if({IS_DELIVERED} AND created_date <= delivery_date, {DELIVERY_DURATION_SECONDS}, NULL))",
    )
    agents = get_current_rows(raw_agent, AGENT, ["location_id_fk", "rating"]).join(
        delivery_stats, "delivery_agent_id", "left"
    )
    scorecards = agents.selectExpr(
        "delivery_agent_id",
        "location_id_fk",
        "rating",
        "coalesce(deliveries, 0) AS deliveries",
        "coalesce(delivered, 0) AS delivered",
        "CAST(mean_seconds AS DOUBLE) / 60 AS mean_minutes",
    )
    return rank_by_count(scorecards, ["location_id_fk"], "delivered", "location_rank")


def reassignments(raw_delivery: DataFrame) -> DataFrame:
    """Return deliveries that have had multiple agents, with the final and previous agent."""
    delivery_key = ["delivery_id", "order_id_fk"]
    assignment_expr = f"struct(modified_date, {LOAD_TIME}, delivery_agent_id_fk AS agent, delivery_status AS status)"
    deliveries = get_current_rows(
        raw_delivery, DELIVERY, ["delivery_status", "modified_date", LOAD_TIME]
    )
    assignments = deliveries.selectExpr(*delivery_key, f"{assignment_expr} AS turn")
    reassigned = aggregate(
        assignments, delivery_key, agents="count(*)", last_turn="max(turn)"
    ).filter("agents > 1")
    return aggregate(
        join_lookup(
            assignments, reassigned, delivery_key, "inner", where="turn != last_turn"
        ),
        delivery_key,
        agents="max(agents)",
        previous_agent_id="max(turn).agent",
        final_agent_id="max(last_turn.agent)",
        final_status="max(last_turn.status)",
    )


def status_transitions(raw_delivery: DataFrame) -> DataFrame:
    """Count total and backdated updates per batch and status transition."""
    window = "(PARTITION BY delivery_id, order_id_fk, delivery_agent_id_fk ORDER BY batch_ts)"
    transitions = get_latest_per_batch(
        raw_delivery, DELIVERY, ["delivery_status", "modified_date"]
    ).selectExpr(
        "batch_ts",
        f"lag(coalesce(delivery_status, '(none)')) OVER {window} AS old_status",
        "coalesce(delivery_status, '(none)') AS new_status",
        f"modified_date < lag(modified_date) OVER {window} AS is_backdated",
    )
    return aggregate(
        transitions.filter("old_status IS NOT NULL"),
        ["batch_ts", "old_status", "new_status"],
        updates="count(*)",
        backdated="count_if(is_backdated)",
    )


def milestones(raw_delivery: DataFrame) -> DataFrame:
    """Return when each delivery first reached each stage, in source time, and the minutes between stages.

    The clean table keeps only the latest status, so the stages are read from all valid raw rows.
    """
    stages = {
        "assigned_at": "Assigned",
        "picked_up_at": "Picked Up",
        "delivered_at": "Delivered",
    }
    stage_times = aggregate(
        get_valid_rows(raw_delivery, DELIVERY),
        ["delivery_id", "order_id_fk"],
        created_at="min(created_date)",
        **{
            name: f"min(if(delivery_status = '{status}', modified_date, NULL))"
            for name, status in stages.items()
        },
    )

    def minutes_between(start: str, end: str) -> str:
        return f"if({start} <= {end}, CAST({seconds_between(start, end)} AS DOUBLE) / 60, NULL)"

    return stage_times.selectExpr(
        "*",
        f"{minutes_between('created_at', 'picked_up_at')} AS minutes_to_pick_up",
        f"{minutes_between('picked_up_at', 'delivered_at')} AS minutes_on_the_road",
    )


def addresses_served(raw_delivery: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct addresses served.

    The cumulative count merges small daily HLL sketches, so its unpartitioned window holds only one row per day.
    """
    deliveries = get_current_rows(
        raw_delivery,
        DELIVERY,
        ["delivery_status", "customer_address_id_fk", "delivery_date"],
    )
    delivered = deliveries.filter(f"{IS_DELIVERED} AND delivery_date IS NOT NULL")
    daily_sketches = aggregate(
        delivered.selectExpr(
            "CAST(delivery_date AS DATE) AS served_on", "customer_address_id_fk"
        ),
        ["served_on"],
        deliveries="count(*)",
        sketch=distinct_sketch("customer_address_id_fk"),
    )
    return daily_sketches.selectExpr(
        "served_on",
        "deliveries",
        "hll_sketch_estimate(sketch) AS approx_addresses",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY served_on)) AS approx_addresses_to_date",
    )


def _get_deliveries_with_agent_id(
    raw_delivery: DataFrame, columns: list[str]
) -> DataFrame:
    return get_current_rows(raw_delivery, DELIVERY, columns).withColumnRenamed(
        "delivery_agent_id_fk", "delivery_agent_id"
    )
