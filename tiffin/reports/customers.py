"""Customer reports: address enrichment, delivery summaries and identity resolution."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from tiffin.functions.sqltext import unpivot
from tiffin.model.entities import ADDRESS, CUSTOMER, DELIVERY, LOCATION_DERIVED_COLUMNS
from tiffin.operators.graph import connected_components
from tiffin.operators.newest import get_current_rows
from tiffin.operators.relational import (
    aggregate,
    join_lookup,
    union_all,
    with_group_aggregates,
)
from tiffin.operators.validation import get_valid_rows
from tiffin.reports.deliveries import IS_DELIVERED
from tiffin.scratch import materialize


def enrich_addresses(raw_address_df: DataFrame) -> DataFrame:
    """Enrich each current address with location columns derived from its state and city."""
    addresses_df = get_current_rows(raw_address_df, ADDRESS, ["city", "state"])
    return addresses_df.selectExpr(
        "*",
        *(
            f"{column.expression} AS {column.name}"
            for column in LOCATION_DERIVED_COLUMNS
        ),
    )


def delivery_summary(
    raw_customer_df: DataFrame, raw_address_df: DataFrame, raw_delivery_df: DataFrame
) -> DataFrame:
    """Return each customer's address count, order counts across those addresses and last delivery time."""
    address_owners_df = get_current_rows(
        raw_address_df, ADDRESS, ["customer_id_fk"]
    ).selectExpr(
        "address_id AS customer_address_id_fk",
        "CAST(customer_id_fk AS STRING) AS customer_id",
    )
    deliveries_df = get_current_rows(
        raw_delivery_df,
        DELIVERY,
        ["delivery_status", "customer_address_id_fk", "delivery_date"],
    )
    orders_df = aggregate(
        join_lookup(
            deliveries_df, address_owners_df, ["customer_address_id_fk"], "inner"
        ),
        ["customer_id", "order_id_fk"],
        is_delivered=f"bool_or({IS_DELIVERED})",
        delivered_at=f"max(if({IS_DELIVERED}, delivery_date, NULL))",
    )
    accounts_df = get_valid_rows(raw_customer_df, CUSTOMER).selectExpr(
        "customer_id", "true AS is_account"
    )
    profiles_df = aggregate(
        union_all([accounts_df, address_owners_df, orders_df]),
        ["customer_id"],
        is_account="bool_or(is_account)",
        addresses="count(customer_address_id_fk)",
        order_count="count(order_id_fk)",
        delivered_orders="count_if(is_delivered)",
        last_delivered_at="max(delivered_at)",
    )
    return profiles_df.filter("is_account").drop("is_account")


def identity_clusters(raw_customer_df: DataFrame) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared mobile number or email.

    To avoid pairwise matching, each mobile number or email is represented by its lowest customer ID,
    and each account adds just one edge between its mobile and email representatives. A placeholder
    value shared by millions of accounts therefore adds one node to the graph rather than a clique.
    """
    normalized_email = (
        f"translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    contacts_df = get_current_rows(
        raw_customer_df, CUSTOMER, ["mobile", "email"]
    ).selectExpr(
        "customer_id",
        unpivot(
            ["kind", "contact"],
            [("'mobile'", "trim(mobile)"), ("'email'", normalized_email)],
        ),
    )
    contact_stats_df = aggregate(
        contacts_df,
        ["kind", "contact"],
        accounts="count(*)",
        representative="min(customer_id)",
    )
    linked_df = join_lookup(
        contacts_df,
        contact_stats_df.filter("accounts > 1 AND contact != ''"),
        ["kind", "contact"],
    )
    edges_df = aggregate(
        linked_df,
        ["customer_id"],
        source="min(representative)",
        target="max(representative)",
    )
    edges_df = materialize(edges_df, "accounts").rows

    members_df = join_lookup(
        edges_df.selectExpr("customer_id", "coalesce(source, customer_id) AS node"),
        connected_components(edges_df),
        ["node"],
    ).selectExpr("customer_id", "coalesce(component, node) AS component")
    clusters_df = with_group_aggregates(
        members_df,
        ["component"],
        cluster_id="min(customer_id)",
        cluster_size="count(*)",
    )
    return clusters_df.drop("component")
