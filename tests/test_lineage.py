"""Test lineage queries on hand-written edge lists."""

import pytest

from tests.support.builders import create_df
from tests.support.results import collect_sorted_tuples
from tiffin.governance.lineage import (
    find_catalog_drift,
    column_trace,
    downstream_tables,
)
from tiffin.model.entities import MENU
from tiffin.scratch import materialize

EDGES_SCHEMA = "source_table STRING, source_column STRING, target_table STRING, target_column STRING"

TRACKED_COLUMNS = {
    "menuid": "menu_id",
    "restaurantid": "restaurant_id_fk",
    "itemname": "item_name",
    "description": "description",
    "price": "price",
    "category": "category",
    "availability": "availability",
    "itemtype": "item_type",
}
UNTRACKED_COLUMNS = {"createddate": "created_dt", "modifieddate": "modified_dt"} | {
    name: name
    for name in (
        "_stg_file_name",
        "_stg_file_load_ts",
        "_stg_file_md5",
        "_copy_data_ts",
    )
}
MENU_EDGES = [
    *(
        ("stage.menu", raw, "clean.menu", clean)
        for raw, clean in (TRACKED_COLUMNS | UNTRACKED_COLUMNS).items()
    ),
    *(
        ("clean.menu", name, "consumption.menu_dim", name)
        for name in TRACKED_COLUMNS.values()
    ),
    *(
        ("clean.menu", name, "consumption.menu_dim", "menu_dim_hk")
        for name in TRACKED_COLUMNS.values()
    ),
]


def test_catalog_drift_reports_missing_and_obsolete_edges(spark):
    missing_edges = [
        ("clean.menu", "price", "consumption.menu_dim", "menu_dim_hk"),
        ("stage.menu", "_stg_file_name", "clean.menu", "_stg_file_name"),
    ]
    obsolete_edge = ("stage.menu", "spice", "clean.menu", "category")
    external_edge = ("clean.menu", "price", "team.prices", "price")
    catalog_df = create_df(
        spark,
        EDGES_SCHEMA,
        [
            *(edge for edge in MENU_EDGES if edge not in missing_edges),
            obsolete_edge,
            external_edge,
        ],
    )
    expected = [
        *((*edge, "MISSING") for edge in missing_edges),
        (*obsolete_edge, "OBSOLETE"),
    ]
    assert (
        collect_sorted_tuples(find_catalog_drift(catalog_df, [MENU]), "*") == expected
    )


def test_column_trace_traverses_cycles_once_and_skips_non_column_edges(spark):
    edges = [
        *map(tuple, ["axtx", "axtx", "txbx", "bxtx", "txtx", "tyby", "azbz"]),
        ("t", None, "c", "x"),
    ]
    edge_expr = "concat(source_table, source_column, '>', target_table, target_column)"
    assert collect_sorted_tuples(
        column_trace(create_df(spark, EDGES_SCHEMA, edges), "t"),
        "start_column",
        "direction",
        "distance",
        edge_expr,
    ) == [
        ("x", "DOWNSTREAM", 1, "tx>bx"),
        ("x", "DOWNSTREAM", 2, "bx>tx"),
        ("x", "UPSTREAM", 1, "ax>tx"),
        ("x", "UPSTREAM", 1, "bx>tx"),
        ("x", "UPSTREAM", 2, "tx>bx"),
        ("y", "DOWNSTREAM", 1, "ty>by"),
    ]


@pytest.mark.parametrize("walk", [column_trace, downstream_tables])
def test_traversal_does_not_broadcast_graph(spark, monkeypatch, capsys, walk):
    def explain_and_materialize(df, label, **metrics):
        df.explain()
        return materialize(df, label, **metrics)

    monkeypatch.setattr("tiffin.operators.graph.materialize", explain_and_materialize)
    result_df = walk(
        create_df(spark, EDGES_SCHEMA, [*map(tuple, ["txax", "axbx"])]), "t"
    )
    assert sorted(row.distance for row in result_df.collect()) == [1, 2]
    result_df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans
