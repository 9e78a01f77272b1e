"""Multi-run tests for persisted warehouses: incremental loads, reruns, recovery, resets and error policies."""

from collections import Counter
from functools import partial

import pytest

from tests.support.builders import (
    make_csv,
    daily_load_time,
    create_df,
    write_landing_file,
    make_raw_table,
    settings,
)
from tests.support.results import assert_same_rows, collect_dicts, collect_sorted_tuples
from tiffin import cli
from tiffin.governance.masking import get_column_tags
from tiffin.model.entities import AGENT, CUSTOMER, DELIVERY, ENTITIES, MENU, RESTAURANT
from tiffin.operators import history
from tiffin.plans.clean import (
    CleanLayer,
    ConstraintError,
    MergeCounts,
    OnInvalid,
    get_batch_times,
    validate_and_quarantine,
)
from tiffin.plans.dimension import DimensionLayer, HistoryCounts
from tiffin.plans.release import release_quarantine
from tiffin.plans.rollback import roll_back_files
from tiffin.plans.sequence import SurrogateKeyRegistry
from tiffin.plans.warehouse import EntityTables, ErrorPolicy, Warehouse, run_warehouse
from tiffin.session import run_concurrently
from tiffin.sources.dataset import Dataset
from tiffin.sources.folders import Folder
from tiffin.sources.landing import Landing
from tiffin.sources.store import LateRowsError, Store

INITIAL_LOCATIONS_CSV = """locationid,city,state,zipcode,activeflag,createddate,modifieddate
1,Mumbai,Maharashtra,400001,Yes,2024-01-01 09:00:00,2024-01-01 09:00:00
2,New Delhi,Delhi,110001,Yes,2024-01-01 09:00:00,2024-01-01 09:00:00
3,Bengaluru,Karnataka,560001,Yes,2024-01-01 09:00:00,2024-01-01 09:00:00
4,Jaipur,Rajasthan,302001,Yes,2024-01-01 09:00:00,2024-01-01 09:00:00
5,Leh,Ladakh,194101,Yes,2024-01-01 09:00:00,\\N
"""

# One flag changes, three zip codes change and three locations are new.
INCREMENTAL_LOCATIONS_CSV = """locationid,city,state,zipcode,activeflag,createddate,modifieddate
1,Mumbai,Maharashtra,400001,No,2024-01-01 09:00:00,2024-01-02 09:00:00
2,New Delhi,Delhi,110002,Yes,2024-01-01 09:00:00,2024-01-02 09:00:00
3,Bengaluru,Karnataka,560002,Yes,2024-01-01 09:00:00,2024-01-02 09:00:00
4,Jaipur,Rajasthan,302002,Yes,2024-01-01 09:00:00,2024-01-02 09:00:00
6,Pune,Maharashtra,411001,Yes,2024-01-02 09:00:00,\\N
7,Jammu,Jammu and Kashmir,180001,Yes,2024-01-02 09:00:00,\\N
8,Agra,Uttar Pradesh,282001,Yes,2024-01-02 09:00:00,\\N
"""


def assert_same_tables(actual: EntityTables, expected: EntityTables) -> None:
    """Assert that the tables match on every column, including generated keys."""
    for table in (
        "raw",
        "quarantine",
        "clean",
        "changes",
        "dimension",
        "dimension_closed",
    ):
        left, right = (
            sorted(map(repr, collect_dicts(tables.store.read(table))))
            for tables in (actual, expected)
        )
        assert left == right, table


def test_resuming_after_any_batch_matches_uninterrupted_run(
    spark, sample_dir, tmp_path
):
    raw_df = Dataset(spark, sample_dir).raw(MENU)

    def stop_and_resume(batch_index: int, batch_ts) -> EntityTables:
        interrupted = EntityTables(spark, str(tmp_path / str(batch_index)), MENU)
        interrupted.raw.adopt(raw_df)
        interrupted.merge_clean(through=batch_ts)
        resumed = EntityTables(spark, str(tmp_path / str(batch_index)), MENU)
        resumed.catch_up()
        return resumed

    *resumed_runs, baseline = run_concurrently(
        spark,
        *(
            partial(stop_and_resume, *batch)
            for batch in enumerate(get_batch_times(raw_df))
        ),
    )
    for tables in resumed_runs:
        assert_same_tables(tables, baseline)


def test_quarantine_release_is_idempotent_and_never_overwrites_newer_rows(
    spark, tmp_path
):
    tables = EntityTables(spark, str(tmp_path), MENU)
    first_batch = [
        {},
        {"menuid": "2", "price": "₹2"},
        {"menuid": "3", "price": "$3"},
        {"price": "₹9", "itemname": None},
    ]
    second_batch = [
        {"price": "₹7"},
        {"price": "₹7"},
        {"menuid": "2"},
        {"menuid": "3", "price": "₹4"},
    ]
    tables.raw.adopt(make_raw_table(spark, MENU, first_batch, second_batch))
    tables.catch_up()
    surrogate_keys = set(
        collect_sorted_tuples(tables.clean.read(), "menu_id", "menu_sk")
    )
    raw_rows = collect_dicts(tables.raw.read())

    release_quarantine(tables, {"price": "replace(price, '₹')"}, daily_load_time(2))
    version = tables.store.version
    release_quarantine(tables, {"price": "replace(price, '₹')"}, daily_load_time(2))
    assert tables.store.version == version
    release_quarantine(
        tables, {"price": "translate(price, '₹$', '')"}, daily_load_time(3)
    )
    assert collect_sorted_tuples(
        tables.clean.released(), "price", "outcome", "version_opened"
    ) == [
        ("$3", "SUPERSEDED", False),
        ("₹2", "SUPERSEDED", False),
        ("₹4", "INSERTED", True),
        ("₹7", "SUPERSEDED", False),
        ("₹7", "UPDATED", True),
    ]
    assert collect_sorted_tuples(
        tables.clean.quarantined(), "price", "inline(violations)"
    ) == [("₹9", "itemname", "missing")]
    assert collect_sorted_tuples(
        tables.dimension.current(), "menu_id", "int(price)"
    ) == [(1, 7), (2, 100), (3, 4)]
    assert surrogate_keys < set(
        collect_sorted_tuples(tables.clean.read(), "menu_id", "menu_sk")
    )
    assert_same_rows(collect_dicts(tables.raw.read()), raw_rows)

    roll_back_files(
        tables,
        create_df(spark, "file_path STRING", [("delta/menu/0.csv",)]),
        daily_load_time(4),
    )
    assert collect_sorted_tuples(tables.clean.read(), "menu_id", "int(price)") == [
        (1, 7),
        (2, 100),
        (3, 4),
    ]


def test_repeatedly_interrupted_run_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    write_landing_file(
        tmp_path,
        "delta/menu/a.csv",
        make_csv(MENU, {"price": "120"}, {"menuid": "3"}, {"price": "ask"}),
    )
    landing = Landing(spark, str(tmp_path))
    initial_df = make_raw_table(spark, MENU, [{}, {"menuid": "2"}])
    baseline, interrupted = (
        EntityTables(spark, str(tmp_path / name), MENU) for name in ("smooth", "bumpy")
    )
    for tables in (baseline, interrupted):
        tables.create_missing()
        tables.raw.adopt(initial_df)
    baseline.run(landing, daily_load_time(1))

    original_publish = Folder.publish_text
    attempted_commits = set()

    def fail_each_commit_once(folder, name, text):
        if name not in attempted_commits:
            attempted_commits.add(name)
            raise InterruptedError
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", fail_each_commit_once)
    for _ in ("raw", "clean", "dimension"):
        with pytest.raises(InterruptedError):
            EntityTables(spark, str(tmp_path / "bumpy"), MENU).run(
                landing, daily_load_time(1)
            )
    interrupted = EntityTables(spark, str(tmp_path / "bumpy"), MENU)
    interrupted.run(landing, daily_load_time(2))
    assert_same_tables(interrupted, baseline)
    assert history.audit_history(interrupted.dimension.read(), MENU.dimension).isEmpty()

    version = interrupted.store.version
    interrupted.run(landing, daily_load_time(3))
    assert interrupted.store.version == version

    write_landing_file(tmp_path, "delta/menu/b.csv", make_csv(MENU, {}))
    with pytest.raises(LateRowsError):
        interrupted.run(landing, daily_load_time(1))


def test_failing_entity_does_not_block_other_entities(spark, tmp_path):
    write_landing_file(
        tmp_path, "initial/delivery/a.csv", make_csv(DELIVERY, {}, {"orderid": "n/a"})
    )
    write_landing_file(tmp_path, "initial/delivery-agent/a.csv", make_csv(AGENT, {}))
    run_args = (spark, str(tmp_path), str(tmp_path / "warehouse"), [DELIVERY, AGENT])
    with pytest.raises(ConstraintError, match="orderid is unreadable"):
        run_warehouse(
            *run_args, daily_load_time(0), ErrorPolicy(on_invalid=OnInvalid.FAIL)
        )
    assert collect_sorted_tuples(
        run_warehouse(*run_args, daily_load_time(1)), "* EXCEPT (run_ts, seconds)"
    ) == [
        ("agent", 1, 0, 1, 0, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("delivery", 1, 0, 2, 1, 1, None, None, 0, 0, 0, 1, 1, 0, 1, None, None),
    ]
    log_df = Warehouse(spark, str(tmp_path / "warehouse")).run_log()
    assert collect_sorted_tuples(log_df, "run_ts", "entity") == [
        (daily_load_time(0), "agent"),
        (daily_load_time(1), "agent"),
        (daily_load_time(1), "delivery"),
    ]


def test_rollback_reverts_files_and_allows_corrected_reload(spark, tmp_path):
    tables = EntityTables(spark, str(tmp_path / "warehouse"), MENU)
    bad_batch = [
        {"price": "1"},
        {"menuid": "2", "price": "2"},
        {"menuid": "3", "price": "3"},
    ]
    tables.raw.adopt(
        make_raw_table(
            spark,
            MENU,
            [{}],
            bad_batch,
            [{"menuid": "3", "price": "300"}],
            [{"price": "4"}],
        )
    )
    tables.catch_up()
    surrogate_keys = dict(
        collect_sorted_tuples(tables.clean.read(), "menu_id", "menu_sk")
    )

    with pytest.raises(ValueError, match="after the last batch"):
        roll_back_files(
            tables, create_df(spark, "file_path STRING", []), daily_load_time(3)
        )
    for path, rollback_ts in (
        ("delta/menu/1.csv", daily_load_time(4)),
        ("delta/menu/3.csv", daily_load_time(5)),
    ):
        roll_back_files(
            tables, create_df(spark, "file_path STRING", [(path,)]), rollback_ts
        )
    rows = collect_sorted_tuples(
        tables.clean.read(), "menu_id", "menu_sk", "int(price)"
    )
    assert rows == [(1, surrogate_keys[1], 100), (3, surrogate_keys[3], 300)]

    write_landing_file(
        tmp_path, "delta/menu/1.csv", make_csv(MENU, {"menuid": "2", "price": "200"})
    )
    tables.run(Landing(spark, str(tmp_path)), daily_load_time(6))
    assert collect_sorted_tuples(
        tables.dimension.read(),
        "menu_id",
        "eff_start_date",
        "eff_end_date",
        "int(price)",
    ) == [
        (1, daily_load_time(0), daily_load_time(1), 100),
        (1, daily_load_time(1), daily_load_time(3), 1),
        (1, daily_load_time(3), daily_load_time(5), 4),
        (1, daily_load_time(5), None, 100),
        (2, daily_load_time(1), daily_load_time(4), 2),
        (2, daily_load_time(6), None, 200),
        (3, daily_load_time(1), daily_load_time(2), 3),
        (3, daily_load_time(2), None, 300),
    ]


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_warehouse(spark, str(tmp_path / "mistyped"), str(tmp_path))


def test_cli_run_reset_and_status(spark, tmp_path, capsys):
    write_landing_file(tmp_path, "initial/customer/a.csv", make_csv(CUSTOMER, {}))
    write_landing_file(tmp_path, "initial/restaurant/a.csv", make_csv(RESTAURANT, {}))
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    run_args = [
        "run",
        *warehouse_args,
        "--landing",
        str(tmp_path),
        "--entities",
        "customer",
        "restaurant",
        "--run-time",
    ]
    cli.main([*run_args, "2024-03-02T07:30+05:30"])
    cli.main(["reset", *warehouse_args, "--entities", "restaurant"])
    capsys.readouterr()

    cli.main(["status", *warehouse_args, "--entities", "customer", "restaurant"])
    assert capsys.readouterr().out.splitlines() == [
        f"customer: loaded through {daily_load_time(1)}, clean through {daily_load_time(1)}, dimension through {daily_load_time(1)}",
        "restaurant: loaded through nothing, clean through nothing, dimension through nothing",
    ]
    cli.main(["unused", *warehouse_args])
    assert (
        "/restaurant/raw/" in (unused_output := capsys.readouterr().out)
        and "/customer/raw/" not in unused_output
    )

    cli.main([*run_args, "2024-03-01T02:00"])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert collect_sorted_tuples(
        warehouse["restaurant"].dimension.read(), "eff_start_date"
    ) == [(daily_load_time(0),)]
    for table in ("raw", "clean", "changes", "dimension"):
        parquet_df = spark.read.parquet(
            *warehouse["customer"].store.read(table).inputFiles()
        )
        assert get_column_tags(parquet_df) == {
            "mobile": "PII",
            "email": "EMAIL",
            "gender": "PII",
            "dob": "PII",
        }


def test_cli_run_loads_only_the_specified_file(spark, tmp_path):
    for path in ("delta/menu/a.csv", "delta/menu/b.csv", "delta/customer/a.csv"):
        write_landing_file(tmp_path, path, make_csv(ENTITIES[path.split("/")[1]], {}))
    run_args = [
        "run",
        "--warehouse",
        str(tmp_path),
        "--landing",
        str(tmp_path),
        "--entities",
        "menu",
        "customer",
    ]
    cli.main([*run_args, "--prefixes", "delta/menu/b.csv", "initial/"])
    log_df = Warehouse(spark, str(tmp_path)).run_log()
    assert collect_sorted_tuples(log_df, "entity", "rows_loaded") == [
        ("customer", 0),
        ("menu", 1),
    ]
    with pytest.raises(ValueError, match="outside"):
        cli.main([*run_args, "--prefixes", "delta/menus/"])


def test_cli_sql_masks_pending_rows(spark, tmp_path):
    tables = EntityTables(spark, str(tmp_path), CUSTOMER)
    tables.raw.adopt(make_raw_table(spark, CUSTOMER, [{}], [{"customerid": "2"}]))
    tables.merge_clean(through=daily_load_time(0))
    statement = """SELECT 'raw' AS feed, customerid, email FROM customer_raw_pending
                   UNION ALL SELECT 'changes', customer_id, email FROM customer_changes_pending"""
    cli.main(
        [
            "sql",
            statement,
            "--warehouse",
            str(tmp_path),
            "--masked",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    result = collect_sorted_tuples(spark.read.parquet(str(tmp_path / "result")), "*")
    assert result == [("changes", "1", "**EMAIL**"), ("raw", "2", "**EMAIL**")]


def test_cli_query(spark, odd_dir, tmp_path):
    cli.main(
        [
            "query",
            "feed_pending_counts",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(ENTITIES)


class TestCleanLayer:
    @pytest.fixture
    def store(self, spark, tmp_path):
        return Store(spark, str(tmp_path))

    def test_rejected_batch_is_reported_and_later_batches_are_merged(
        self, spark, store
    ):
        raw_df = make_raw_table(
            spark,
            DELIVERY,
            [{}],
            [{"deliveryid": "2"}, {"createddate": ""}],
            [{"deliveryid": "3"}],
        )
        clean = CleanLayer(store, DELIVERY, OnInvalid.REFUSE_BATCH)
        assert clean.merge(raw_df) == MergeCounts(inserted=2, quarantined=1)
        assert clean.merge(raw_df) == MergeCounts()
        assert collect_sorted_tuples(clean.read(), "delivery_id") == [(1,), (3,)]
        assert collect_sorted_tuples(clean.refused_batches(), "*") == [
            (daily_load_time(1), 1)
        ]
        assert collect_sorted_tuples(clean.quarantined(), "inline(violations)") == [
            ("createddate", "unreadable")
        ]

    def test_daily_merges_do_not_rewrite_older_unchanged_rows(self, spark, store):
        clean = CleanLayer(store, DELIVERY)
        files_by_day = []
        for day in range(5):
            inserts = [
                {"deliveryid": str(day), "orderid": order_id} for order_id in "12"
            ]
            updates = (
                [{"deliveryid": str(day - 1), "deliverystatus": "Delivered"}]
                if day
                else []
            )
            clean.merge(
                make_raw_table(spark, DELIVERY, inserts + updates, first_day=day)
            )
            files_by_day.append(
                collect_sorted_tuples(
                    clean.read().filter("delivery_id = 0"), "input_file_name()"
                )
            )
        assert files_by_day[2] == files_by_day[3] == files_by_day[4]
        assert collect_sorted_tuples(
            clean.read(), "delivery_id", "order_id_fk", "delivery_status"
        ) == [
            (
                delivery_id,
                order_id,
                "Delivered" if order_id == 1 and delivery_id < 4 else "Assigned",
            )
            for delivery_id in range(5)
            for order_id in (1, 2)
        ]

    def test_duplicate_keys_raise_when_uniqueness_is_enforced(self, spark, store):
        with pytest.raises(ConstraintError, match="repeats the key"):
            CleanLayer(store, MENU, unique_keys=True).merge(
                make_raw_table(spark, MENU, [{}, {"menuid": "1.0"}])
            )
        assert store.version == 0

    def test_merge_updates_all_backfilled_duplicates_of_a_key(self, spark, store):
        raw_df = make_raw_table(spark, CUSTOMER, [{}, {}], [{"name": "Renamed"}])
        clean = CleanLayer(store, CUSTOMER)
        clean.backfill(raw_df)
        surrogate_keys = collect_sorted_tuples(clean.read(), "customer_sk")
        assert len(set(surrogate_keys)) == 3 and clean.feed.position is None

        clean.merge(raw_df)
        assert collect_sorted_tuples(clean.read(), "customer_sk", "name") == [
            (*key, "Renamed") for key in surrogate_keys
        ]
        dimension = DimensionLayer(store, CUSTOMER)
        dimension.follow(clean)
        assert collect_sorted_tuples(dimension.read(), "is_current", "name") == [
            (True, "Renamed")
        ]
        assert Counter(
            collect_sorted_tuples(clean.changes(), "change_action", "is_update")
        ) == {
            ("INSERT", False): 3,
            ("DELETE", True): 2,
            ("INSERT", True): 2,
        }

    def test_backfill_propagates_to_dimension_and_quarantines_once(self, spark, store):
        raw_df = make_raw_table(
            spark,
            CUSTOMER,
            [{}, {}, {"name": None}],
            [{"name": "Renamed"}],
            [{"name": "Third"}],
        )
        clean = CleanLayer(store, CUSTOMER)
        dimension = DimensionLayer(store, CUSTOMER)
        clean.backfill(raw_df.filter("name IS DISTINCT FROM 'Third'"))
        assert dimension.follow(clean) == HistoryCounts(opened=1)
        assert clean.merge(raw_df) == MergeCounts(updated=3)
        assert dimension.follow(clean) == HistoryCounts(opened=1, closed=1)
        assert collect_sorted_tuples(dimension.read(), "is_current", "name") == [
            (False, "Renamed"),
            (True, "Third"),
        ]
        assert clean.quarantined().count() == 1
        with pytest.raises(ValueError, match="never filled"):
            clean.backfill(raw_df)

    def test_merge_rewrites_only_files_with_changed_keys(self, spark, store):
        clean = CleanLayer(store, MENU)
        dimension = DimensionLayer(store, MENU)

        def merge_and_list_files(day: int, records: list[dict]) -> list[set[str]]:
            clean.merge(make_raw_table(spark, MENU, records, first_day=day))
            dimension.follow(clean)
            return [set(df.inputFiles()) for df in (clean.read(), dimension.current())]

        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            initial_files = merge_and_list_files(
                0, [{"menuid": str(key)} for key in range(400)]
            )
        files_after_update = merge_and_list_files(
            1, [{"menuid": str(key), "price": "1"} for key in range(10)]
        )
        files_after_insert = merge_and_list_files(
            2, [{"menuid": "-5"}, {"menuid": "900"}]
        )
        for initial, after_update, after_insert in zip(
            initial_files, files_after_update, files_after_insert
        ):
            assert (
                len(initial) == 8
                and len(initial - after_update) == 1
                and after_update < after_insert
            )
        assert clean.read().count() == dimension.current().count() == 402

    def test_validation_accepts_or_quarantines_every_row(self, spark, store, odd_dir):
        raw_df = Dataset(spark, odd_dir).raw(MENU)
        quarantined = collect_dicts(validate_and_quarantine(store, raw_df, MENU))
        assert quarantined
        assert_same_rows(
            quarantined + collect_dicts(store.read("accepted")), collect_dicts(raw_df)
        )


def test_surrogate_key_sequence_continues_across_runs(spark, tmp_path):
    first_batch = [{"deliveryid": "10"}, {"deliveryid": "9"}]
    second_batch = [{"deliveryid": "9"}, {"deliveryid": "1"}]
    for raw_df in (
        make_raw_table(spark, DELIVERY, first_batch),
        make_raw_table(spark, DELIVERY, second_batch, first_day=1),
    ):
        registry = SurrogateKeyRegistry(Store(spark, str(tmp_path)), DELIVERY)
        registry.register(raw_df)
    surrogate_keys = collect_sorted_tuples(
        registry.read(), "delivery_sk", "delivery_id", "first_batch_ts"
    )
    assert surrogate_keys == [
        (1, 9, daily_load_time(0)),
        (2, 10, daily_load_time(0)),
        (3, 1, daily_load_time(1)),
    ]
