"""Queries over declared table-level and column-level lineage.

``edges`` has ``source_table``, ``source_column``, ``target_table`` and ``target_column``; the column
names are null for table-level edges. Cycles and duplicate edges are allowed.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.sqltext import is_in, literal, unpivot
from tiffin.model.spec import ALLOWED_TAGS, AUDIT_COLUMNS, Entity
from tiffin.operators.graph import longest_distances, shortest_distances
from tiffin.operators.relational import aggregate, create_literal_df, join_lookup

# The names of each entity's raw, clean and dimension table in the lineage catalog.
CATALOG_NAMES = {
    "location": (
        "stage.location",
        "clean.restaurant_location",
        "consumption.restaurant_location_dim",
    ),
    "restaurant": (
        "stage.restaurant",
        "clean.restaurant",
        "consumption.restaurant_dim",
    ),
    "customer": ("stage.customer", "clean.customer", "consumption.customer_dim"),
    "address": (
        "stage.customeraddress",
        "clean.customer_address",
        "consumption.customer_address_dim",
    ),
    "menu": ("stage.menu", "clean.menu", "consumption.menu_dim"),
    "agent": (
        "stage.deliveryagent",
        "clean.delivery_agent",
        "consumption.delivery_agent_dim",
    ),
    "delivery": ("stage.delivery", "clean.delivery", None),
}


def build_warehouse_edges(spark: SparkSession, entities: Iterable[Entity]) -> DataFrame:
    """Derive the lineage edges between warehouse layers from the entity definitions.

    Edges represent value flow. A version's effective dates come from the merge time, not a source column.
    """
    edges = []
    for entity in entities:
        raw_table, clean_table, dim_table = CATALOG_NAMES[entity.name]
        edges += [
            (raw_table, source, clean_table, column.name)
            for column in entity.columns
            for source in column.inputs
        ]
        edges += [(raw_table, name, clean_table, name) for name in AUDIT_COLUMNS]
        if dimension := entity.dimension:
            tracked_columns = (*dimension.key, *dimension.attributes)
            edges += [
                (clean_table, name, dim_table, target)
                for name in tracked_columns
                for target in (name, dimension.hash_key)
            ]
    return create_literal_df(
        spark, ["source_table", "source_column", "target_table", "target_column"], edges
    )


def find_catalog_drift(edges: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Find column edges into warehouse tables that are MISSING from the catalog or OBSOLETE in it."""
    warehouse_tables = [
        name for entity in entities for name in CATALOG_NAMES[entity.name][1:] if name
    ]
    catalog_df = (
        edges.filter(is_in("target_table", warehouse_tables))
        .dropna()
        .selectExpr("*", "'OBSOLETE' AS status")
    )
    actual_df = build_warehouse_edges(edges.sparkSession, entities).selectExpr(
        "*", "'MISSING' AS status"
    )
    comparison_df = aggregate(
        catalog_df.unionByName(actual_df),
        edges.columns,
        status="min(status)",
        other="max(status)",
    )
    return comparison_df.filter("status = other").drop("other")


def downstream_tables(edges: DataFrame, table: str) -> DataFrame:
    """Return the table edges downstream of ``table``. Direct edges have distance 1."""
    graph_df = _table_edges(edges)
    start_df = create_literal_df(edges.sparkSession, ["node"], [(table,)])
    reachable_df = shortest_distances(graph_df, start_df).withColumnRenamed(
        "node", "source"
    )
    return join_lookup(
        graph_df.distinct(), reachable_df.hint("merge"), ["source"], "inner"
    ).selectExpr(
        "source AS source_table", "target AS target_table", "distance + 1 AS distance"
    )


def find_origin_tables(edges: DataFrame) -> DataFrame:
    """Find each table's upstream root tables (those without parents) and the distance to each."""
    graph_df = _table_edges(edges)
    start_df = (
        _source_nodes(graph_df)
        .filter("is_origin")
        .selectExpr("node", "node AS origin_table")
    )
    reachable_df = shortest_distances(graph_df, start_df).filter("distance > 0")
    return reachable_df.selectExpr("node AS table_name", "origin_table", "distance")


def find_upstream_columns(edges: DataFrame) -> DataFrame:
    """Find each column's upstream columns, with their distance and whether they are root nodes."""
    graph_df = _column_edges(edges)
    start_df = _source_nodes(graph_df).selectExpr(
        "node", "node AS upstream", "is_origin"
    )
    return (
        shortest_distances(graph_df, start_df)
        .filter("distance > 0")
        .selectExpr(
            "node.*",
            "upstream.table_name AS upstream_table",
            "upstream.column_name AS upstream_column",
            "distance",
            "is_origin",
        )
    )


def column_trace(edges: DataFrame, table: str) -> DataFrame:
    """Return the UPSTREAM and DOWNSTREAM edges for each column of ``table``. Direct edges have distance 1.

    A single traversal of the forward and reversed edges covers both directions and skips unrelated nodes.
    """
    directions = [
        ("'DOWNSTREAM'", "source", "target"),
        ("'UPSTREAM'", "target", "source"),
    ]
    graph_df = (
        _column_edges(edges)
        .distinct()
        .selectExpr(
            "struct(*) AS edge", unpivot(["direction", "near", "far"], directions)
        )
    )
    graph_df = graph_df.selectExpr(
        "edge",
        "struct(direction, near.*) AS source",
        "struct(direction, far.*) AS target",
    )
    start_df = graph_df.filter(f"source.table_name = {literal(table)}").selectExpr(
        "source AS node", "source.column_name AS start_column"
    )
    reachable_df = shortest_distances(graph_df, start_df).withColumnRenamed(
        "node", "source"
    )
    return join_lookup(
        graph_df, reachable_df.hint("merge"), ["source"], "inner"
    ).selectExpr(
        "start_column",
        "source.direction",
        *(
            f"edge.{side}.{part}_name AS {side}_{part}"
            for side in ("source", "target")
            for part in ("table", "column")
        ),
        "distance + 1 AS distance",
    )


def compute_refresh_order(edges: DataFrame) -> DataFrame:
    """Compute each table's topological level (``wave``), flagging tables that are ``blocked`` by a cycle."""
    levels_df = longest_distances(
        edges.selectExpr("source_table AS source", "target_table AS target")
    )
    parents_df = _table_edges(edges).withColumnRenamed("target", "node")
    return levels_df.join(
        aggregate(parents_df, ["node"], parents="count(DISTINCT source)"),
        "node",
        "left",
    ).selectExpr(
        "node AS table_name",
        "coalesce(parents, 0) AS parents",
        "distance AS wave",
        "distance IS NULL AS blocked",
    )


def find_missing_tags(edges: DataFrame, tags_df: DataFrame) -> DataFrame:
    """Find columns that lack an upstream column's tag, with the distance to the nearest such column."""
    tagged_df = tags_df.filter(is_in("tag", ALLOWED_TAGS)).selectExpr(
        "struct(table_name, column_name) AS node", "tag"
    )
    return (
        shortest_distances(_column_edges(edges), tagged_df)
        .filter("distance > 0")
        .select("node.*", "tag", "distance")
    )


def validate_tags(tags_df: DataFrame, edges: DataFrame) -> DataFrame:
    """Validate each column's tag requests, returning a ``status`` and, if it is OK, the resolved ``tag``."""
    key_columns = ["table_name", "column_name"]
    is_allowed = is_in("tag", ALLOWED_TAGS)
    requests_df = aggregate(
        tags_df,
        key_columns,
        all_allowed=f"bool_and({is_allowed})",
        first_tag="min(tag)",
        last_tag="max(tag)",
    )
    known_columns_df = edges.selectExpr(
        unpivot(
            key_columns,
            [("source_table", "source_column"), ("target_table", "target_column")],
        )
    )
    validated_df = requests_df.join(
        known_columns_df.distinct().selectExpr("*", "true AS is_known"),
        key_columns,
        "left",
    ).selectExpr(
        "*",
        """CASE WHEN is_known IS NULL THEN 'UNKNOWN_COLUMN' WHEN NOT all_allowed THEN 'BAD_TAG'
                WHEN first_tag != last_tag THEN 'CONFLICT' ELSE 'OK' END AS status""",
    )
    return validated_df.selectExpr(
        *key_columns, "status", "if(status = 'OK', first_tag, NULL) AS tag"
    )


def _source_nodes(graph_df: DataFrame) -> DataFrame:
    """Return each ``node`` with outgoing edges, setting ``is_origin`` if it has no incoming edges."""
    endpoints_df = graph_df.selectExpr(
        unpivot(["node", "is_source"], [("source", "true"), ("target", "false")])
    )
    nodes_df = aggregate(
        endpoints_df,
        ["node"],
        feeds_others="bool_or(is_source)",
        is_origin="bool_and(is_source)",
    )
    return nodes_df.filter("feeds_others").drop("feeds_others")


def _table_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("source_table != target_table").selectExpr(
        "source_table AS source", "target_table AS target"
    )


def _column_edges(edges: DataFrame) -> DataFrame:
    graph_df = edges.filter(
        "source_column IS NOT NULL AND target_column IS NOT NULL"
    ).selectExpr(
        "struct(source_table AS table_name, source_column AS column_name) AS source",
        "struct(target_table AS table_name, target_column AS column_name) AS target",
    )
    return graph_df.filter("source != target")
