"""Test that the built-in queries handle empty tables."""

import pytest

from tests.support import odd_dataset
from tests.support.runs import QueryRuns
from tiffin.governance.lineage import build_warehouse_edges
from tiffin.model.entities import ENTITIES

LABEL_COLUMNS = ("entity", "field", "batch_ts")


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    odd_dataset.write(data_dir, seed=0, rows_per_batch=0)
    with QueryRuns(spark, str(data_dir)) as results:
        yield results


def test_empty_catalog_reports_all_warehouse_edges_as_missing(runs):
    edge_count = build_warehouse_edges(runs.spark, ENTITIES.values()).count()
    assert [row["status"] for row in runs["lineage_catalog_drift"]] == [
        "MISSING"
    ] * edge_count
