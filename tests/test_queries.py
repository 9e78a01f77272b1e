"""Every ready-made query against its SQL statement or a brute-force model, on two datasets."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import graph_model, landing_model, merge_model
from tests.support.merge_model import group_rows, values
from tests.support.results import assert_same_rows, collect_sorted_tuples
from tests.support.runs import QueryRuns
from tiffin.governance.lineage import build_warehouse_edges
from tiffin.model.entities import ADDRESS, ENTITIES, LOCATION, MENU, RESTAURANT
from tiffin.queries.expected import expected_sql, list_queries_with_sql

VERSIONED_ENTITIES = [name for name, entity in ENTITIES.items() if entity.dimension]


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def runs(request, spark):
    """The results of all queries on one dataset."""
    with QueryRuns(spark, request.getfixturevalue(request.param)) as results:
        yield results


@pytest.fixture(scope="module")
def loaded(runs):
    """The dataset as it is once the landed files are in the raw tables."""
    return landing_model.simulate_next_load(runs.folder)


@pytest.fixture(scope="module")
def files(runs):
    return [
        file
        for entity in ENTITIES.values()
        for file in landing_model.read_landed_files(runs.database, entity)
    ]


def assert_estimate_close(estimate: int, truth: int) -> None:
    assert abs(estimate - truth) <= max(2, 0.05 * truth)


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_result_equals_its_sql(runs, name):
    assert_same_rows(runs[name], runs.database.run(expected_sql(name)))


class TestGeneratedKeys:

    def test_version_keys_are_shared_by_equal_versions_only(self, runs):
        versions = "SELECT DISTINCT * EXCLUDE (menu_dim_hk, eff_end_date, is_current) FROM stored_menu_dim"
        assert len({row["version_hk"] for row in runs["dimension_hash_keys"]}) == len(
            runs.database.run(versions)
        )


class TestLanding:
    def test_query_in_place(self, runs, files):
        expected = [row for file in files if file.entity is MENU for row in file.rows()]
        assert_same_rows(runs["landing_query_in_place"], expected)

    def test_bad_records(self, runs, files):
        expected = [
            dict(
                file_path=file.path,
                record_no=number,
                expected_fields=len(file.entity.fields),
                found_fields=found,
            )
            for file in files
            for number, found in (
                [(0, None)]
                if file.records is None
                else enumerate(map(len, file.records), 1)
            )
            if found != len(file.entity.fields)
        ]
        assert_same_rows(runs["landing_bad_records"], expected)

    def test_copy_of_new_files(self, runs):
        assert_same_rows(
            runs["raw_copy_new_files"],
            landing_model.expected_appended_rows(runs.database, ADDRESS),
        )

    def test_copy_or_abort(self, runs, files):
        new = [
            {"folder": "/".join(file.path.split("/")[:2]), "file": file}
            for file in files
            if file.is_new
        ]
        expected = []
        for (folder,), members in group_rows(new, "folder").items():
            bad = [
                member["file"].path
                for member in members
                if not member["file"].is_well_formed
            ]
            expected.append(
                {
                    "folder": folder,
                    "status": "ABORTED" if bad else "LOADED",
                    "new_files": len(members),
                    "bad_files": len(bad),
                    "first_bad_file": min(bad, default=None),
                    "rows_loaded": (
                        0
                        if bad
                        else sum(len(member["file"].records) for member in members)
                    ),
                }
            )
        assert_same_rows(runs["raw_copy_or_abort"], expected)

    def test_streamed_files(self, runs, files):
        rows = runs["stream_landing_ingest"]
        expected = [
            row
            for file in files
            if file.entity is RESTAURANT and file.is_well_formed
            for row in file.rows()
        ]
        assert_same_rows(rows, expected)
        assert len(group_rows(rows, "_stg_file_name")) == len(
            group_rows(rows, "_stg_file_name", "_copy_data_ts")
        )

    def test_preview(self, runs):
        table = runs.database.run(
            "SELECT *, count(*) OVER () AS table_rows FROM raw_customer"
        )
        shown, held = (
            Counter(tuple(row.items()) for row in rows)
            for rows in (runs["raw_preview"], table)
        )
        assert shown.total() == 10 and shown <= held


class TestWarehouse:
    @pytest.mark.parametrize("name", VERSIONED_ENTITIES)
    def test_dimension_after_a_load(self, runs, loaded, name):
        columns = ENTITIES[name].dimension.columns[1:]
        expected = [
            dict(zip(columns, row.values()))
            for row in loaded.query(f"SELECT * FROM {name}_versions")
        ]
        assert_same_rows(runs[f"{name}_warehouse_load"], expected)


def build_expected_tables(
    database, entity, is_legacy: bool
) -> tuple[list[dict], list[dict]]:
    """An entity's clean rows and versions, merged one row at a time."""
    rounds_rating = is_legacy and entity.name == "agent"
    whole_rating = (
        ", @number(rating_text, 2, 0) AS whole_rating" if rounds_rating else ""
    )
    source = database.query(f"SELECT * {whole_rating} FROM merged_{entity.name}")

    def insert(row):
        return {**row, "rating": row["whole_rating"]} if rounds_rating else row

    def update(old, row):
        pairs = [(old[name], row[name]) for name in entity.upsert.guard]
        if pairs and all(
            was == now or (is_legacy and None in (was, now)) for was, now in pairs
        ):
            return None
        return {
            **row,
            **{
                name: old[name]
                for name in (*entity.upsert.insert_only, *entity.omitted)
            },
        }

    rows, feed = merge_model.upsert(source, entity.key, insert, update)
    if entity.dimension is None:
        return rows, []
    if not is_legacy:
        return rows, merge_model.merge_history(
            [], feed, entity.dimension, close_on_delete=False
        )
    match_on = ("active_flag",) if entity is LOCATION else entity.dimension.attributes
    return rows, merge_model.merge_history_legacy([], feed, entity.dimension, match_on)


def expected_reconciliation(
    entity, layer, old_rows, new_rows, start, columns
) -> list[dict]:
    sides = [
        {**row, "start": row.get(start), "is_old": rows is old_rows}
        for rows in (old_rows, new_rows)
        for row in rows
    ]
    report = []
    for (*key, version_start), rows in group_rows(sides, *entity.key, "start").items():
        old = sum(row["is_old"] for row in rows)
        differing = [name for name in columns if len({row[name] for row in rows}) > 1]
        if old in (0, len(rows)):
            verdict = "ONLY_LEGACY" if old else "ONLY_MIGRATED"
        else:
            verdict = (
                "REPEATED_IN_LEGACY"
                if old > 1
                else "DIFFERENT" if differing else "SAME"
            )
        report.append(
            {
                "entity": entity.name,
                "layer": layer,
                "business_key": None if None in key else "/".join(map(str, key)),
                "version_start": version_start,
                "legacy_rows": old,
                "migrated_rows": len(rows) - old,
                "verdict": verdict,
                "differing_columns": ",".join(differing) or None,
            }
        )
    return report


class TestHistoryMerges:
    @pytest.fixture
    def inputs(self, runs):
        return (
            runs.database.run("FROM stored_menu_dim"),
            runs.database.run("FROM menu_feed"),
            MENU.dimension,
        )

    def test_feed(self, runs, inputs):
        assert_same_rows(
            runs["dimension_apply_feed"],
            merge_model.merge_history(*inputs, close_on_delete=False),
        )

    def test_feed_with_deletes(self, runs, inputs):
        assert_same_rows(
            runs["dimension_apply_deletes"],
            merge_model.merge_history(*inputs, close_on_delete=True),
        )

    def test_legacy_merge(self, runs, inputs):
        expected = merge_model.merge_history_legacy(*inputs, MENU.dimension.attributes)
        assert_same_rows(runs["dimension_merge_as_written"], expected)

    def test_feed_breaks(self, runs, inputs):
        stored, feed, dimension = inputs
        current = group_rows(
            (version for version in stored if version["is_current"]), "menu_id"
        )
        changes = [
            change for change in feed if change["change_action"] in ("INSERT", "DELETE")
        ]
        expected = []
        for (item, time), commit in group_rows(changes, "menu_id", "commit_ts").items():
            first, last = (
                pick(commit, key=lambda change: change["change_id"])
                for pick in (min, max)
            )
            held = [
                values(row, dimension.attributes) for row in current.get((item,), [])
            ]
            if first["change_action"] == "INSERT":
                problem = "MISSING_OLD_IMAGE" if held else None
            elif values(first, dimension.attributes) in held:
                problem = None
            else:
                problem = "WRONG_OLD_IMAGE" if held else "UNKNOWN_ROW"
            if problem:
                expected.append(
                    {"menu_id": item, "commit_ts": time, "problem": problem}
                )
            current[item,] = [last] if last["change_action"] == "INSERT" else []
        assert_same_rows(runs["menu_feed_breaks"], expected)

    def test_legacy_location_merge(self, runs):
        _, versions = build_expected_tables(runs.database, LOCATION, is_legacy=True)
        assert_same_rows(runs["location_dimension_as_written"], versions)


class TestGovernance:
    @pytest.fixture
    def table_edges(self, runs):
        return [
            (row["source_table"], row["target_table"])
            for row in runs.database.run("FROM lineage_edges")
        ]

    @pytest.fixture
    def column_flow(self, runs):
        edges = [tuple(row.values()) for row in runs.database.run("FROM lineage_edges")]
        return graph_model.build_adjacency_list(
            (edge[:2], edge[2:]) for edge in edges if None not in edge
        )

    def test_downstream_tables(self, runs, table_edges):
        following = graph_model.build_adjacency_list(table_edges)
        expected = [
            {"source_table": source, "target_table": target, "distance": distance + 1}
            for source, distance in graph_model.shortest_distances(
                following, ["clean.restaurant_location"]
            ).items()
            for target in following.get(source, ())
        ]
        assert_same_rows(runs["table_lineage_downstream"], expected)

    def test_origin_tables(self, runs, table_edges):
        following = graph_model.build_adjacency_list(table_edges)
        expected = [
            {"table_name": table, "origin_table": origin, "distance": distance}
            for origin in following.keys() - set().union(*following.values())
            for table, distance in graph_model.shortest_distances(
                following, [origin]
            ).items()
            if distance
        ]
        assert_same_rows(runs["table_lineage_origins"], expected)

    def test_refresh_order(self, runs, table_edges):
        parents = graph_model.build_adjacency_list(
            (target, source) for source, target in table_edges
        )
        expected = [
            {
                "table_name": table,
                "parents": len(parents.get(table, ())),
                "wave": wave,
                "blocked": wave is None,
            }
            for table, wave in graph_model.topological_levels(table_edges).items()
        ]
        assert_same_rows(runs["lineage_refresh_order"], expected)

    def test_upstream_columns(self, runs, column_flow):
        derived = set().union(*column_flow.values())
        names = [
            "table_name",
            "column_name",
            "upstream_table",
            "upstream_column",
            "distance",
            "is_origin",
        ]
        expected = [
            dict(zip(names, (*node, *upstream, distance, upstream not in derived)))
            for upstream in column_flow
            for node, distance in graph_model.shortest_distances(
                column_flow, [upstream]
            ).items()
            if distance
        ]
        assert_same_rows(runs["column_lineage_upstream"], expected)

    def test_column_trace(self, runs, column_flow):
        backwards = graph_model.build_adjacency_list(
            (far, near) for near, targets in column_flow.items() for far in targets
        )
        expected = [
            (
                start[1],
                direction,
                *(near + far if flow is column_flow else far + near),
                distance + 1,
            )
            for direction, flow in (
                ("DOWNSTREAM", column_flow),
                ("UPSTREAM", backwards),
            )
            for start in flow
            if start[0] == "clean.restaurant_location"
            for near, distance in graph_model.shortest_distances(flow, [start]).items()
            for far in flow.get(near, ())
        ]
        assert sorted(
            tuple(row.values()) for row in runs["table_column_trace"]
        ) == sorted(expected)

    def test_tag_gaps(self, runs, column_flow):
        tags = runs.database.run(
            "FROM column_tags WHERE tag IN ('PII', 'PRICE', 'SENSITIVE', 'EMAIL')"
        )
        expected = []
        for (tag,), requests in group_rows(tags, "tag").items():
            reached = graph_model.shortest_distances(
                column_flow, group_rows(requests, "table_name", "column_name")
            )
            expected += [
                {
                    "table_name": table,
                    "column_name": column,
                    "tag": tag,
                    "distance": distance,
                }
                for (table, column), distance in reached.items()
                if distance
            ]
        assert_same_rows(runs["tag_propagation_gaps"], expected)

    def test_catalog_drift(self, runs):
        into_warehouse = "FROM lineage_edges WHERE regexp_matches(target_table, '^(clean|consumption)[.]')"
        recorded = {
            tuple(row.values())
            for row in runs.database.run(into_warehouse)
            if None not in row.values()
        }
        actual = set(
            collect_sorted_tuples(
                build_warehouse_edges(runs.spark, ENTITIES.values()), "*"
            )
        )
        assert (
            "stage.location",
            "city",
            "clean.restaurant_location",
            "capital_city_flag",
        ) in actual
        expected = [
            (*edge, "MISSING" if edge in actual else "OBSOLETE")
            for edge in recorded ^ actual
        ]
        assert sorted(
            tuple(row.values()) for row in runs["lineage_catalog_drift"]
        ) == sorted(expected)

    def test_masks_follow_the_tag_table(self, runs):
        masks = {}
        for tag, mask in (
            ("SENSITIVE", "**PHONE**"),
            ("EMAIL", "**EMAIL**"),
            ("PII", "**PII**"),
        ):
            for row in runs.database.run(
                f"FROM column_tags WHERE table_name = 'stage.restaurant' AND tag = '{tag}'"
            ):
                masks[row["column_name"]] = mask
        raw = runs.database.run("FROM raw_restaurant")
        expected = [
            {name: masks.get(name, row[name]) for name in RESTAURANT.raw_fields}
            for row in raw
        ]
        assert_same_rows(runs["restaurant_mask_by_tag"], expected)

    def test_identity_clusters(self, runs):
        edges = []
        for row in runs.database.query(
            "SELECT customer_id, mobile, email FROM current_customer"
        ):
            account = ("account", row["customer_id"])
            mobile, email = (row["mobile"] or "").strip(" "), (
                row["email"] or ""
            ).strip(" ").encode().lower()
            edges += [
                (account, contact)
                for contact in (("mobile", mobile), ("email", email))
                if contact[1]
            ]
            edges.append((account, account))
        expected = []
        for component in graph_model.find_components(edges):
            accounts = sorted(name for kind, name in component if kind == "account")
            cluster = {"cluster_id": accounts[0], "cluster_size": len(accounts)}
            expected += [{"customer_id": name, **cluster} for name in accounts]
        assert_same_rows(runs["customer_identity_clusters"], expected)


class TestEstimates:
    def test_distinct_values_per_field(self, runs):
        truth = runs.database.query(
            "SELECT entity, field, count(DISTINCT text) AS exact FROM all_cells GROUP BY ALL"
        )
        exact = {values(row, ["entity", "field"]): row["exact"] for row in truth}
        assert len(runs["raw_column_profile"]) == 78
        for row in runs["raw_column_profile"]:
            assert_estimate_close(
                row["approx_distinct"], exact[row["entity"], row["field"]]
            )

    def test_addresses_served(self, runs):
        served = [
            tuple(row.values())
            for row in runs.database.query("SELECT DISTINCT * FROM served_deliveries")
        ]
        for row in runs["addresses_served_estimate"]:
            assert_estimate_close(
                row["approx_addresses"],
                sum(day == row["served_on"] for day, _ in served),
            )
            to_date = {address for day, address in served if day <= row["served_on"]}
            assert_estimate_close(row["approx_addresses_to_date"], len(to_date))

    def test_lag_quantiles(self, runs):
        batches = group_rows(
            runs.database.query("SELECT * FROM delivery_lags"), "batch_ts"
        )
        for row in runs["load_lag_quantiles"]:
            lags = sorted(lag["seconds"] for lag in batches[row["batch_ts"],])
            for percent in (50, 90, 99):
                below, through = (
                    search(lags, row[f"p{percent}_seconds"])
                    for search in (bisect_left, bisect_right)
                )
                assert below < through
                assert (
                    below / len(lags) - 0.005
                    <= percent / 100
                    <= through / len(lags) + 0.005
                )


class TestPredictions:
    def test_durations_are_finite(self, runs):
        assert all(
            math.isfinite(row["predicted_minutes"])
            for row in runs["delivery_duration_model"]
        )

    def test_suggested_categories_are_training_labels(self, runs):
        labels = {
            row["category"]
            for row in runs.database.query(
                "SELECT * FROM labelled_items WHERE is_training"
            )
        }
        assert {
            row["predicted_category"] for row in runs["menu_category_fill"]
        } <= labels
