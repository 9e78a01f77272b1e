"""Test listing landing files and loading them into a raw table. The malformed files are synthetic."""

import bz2
import gzip
import os
import random

import pytest
from pyspark.sql import DataFrameReader

from tests.support.builders import (
    make_csv,
    daily_load_time,
    create_df,
    write_landing_file,
    make_raw_table,
    settings,
)
from tests.support.landing_model import parse_file
from tests.support.odd_dataset import csv_text
from tests.support.results import assert_same_rows, collect_dicts, collect_sorted_tuples
from tiffin.model.entities import ADDRESS, DELIVERY, MENU
from tiffin.plans.raw import (
    LoadResult,
    LoadError,
    OnMalformed,
    RawLayer,
    query_landing_files,
)
from tiffin.session import run_concurrently
from tiffin.sources.landing import Landing, write_csv
from tiffin.sources.store import Store


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing + more"


@pytest.fixture
def landing(spark, folder):
    return Landing(spark, str(folder))


@pytest.fixture
def raw(spark, tmp_path):
    return RawLayer(Store(spark, str(tmp_path / "store")), MENU)


def make_menu_csv(*ids: int) -> str:
    return make_csv(MENU, *({"menuid": str(menu_id)} for menu_id in ids))


def loaded_ids(result) -> list[int]:
    return [
        menu_id
        for (menu_id,) in collect_sorted_tuples(
            result.rows if isinstance(result, LoadResult) else result, "int(menuid)"
        )
    ]


def test_lists_files_by_path_folder_and_name_prefix(folder, landing):
    paths = [
        "delta/menu/a.csv",
        "delta/menu/ab/c/d/e.csv",
        "delta/menu/b.csv",
        "delta/menus.txt",
    ]
    for path in paths:
        write_landing_file(folder, path, "")

    def list_paths(*prefixes):
        return [
            path
            for (path,) in collect_sorted_tuples(landing.files(*prefixes), "file_path")
        ]

    assert list_paths("delta/menu/b.csv", "initial/") == paths[2:3]
    assert list_paths("delta/menu/", "delta/menu/a") == paths[:3]
    assert list_paths("delta/menu/a") == paths[:2]
    assert list_paths("") == paths


def test_unpack_rejects_path_traversal(spark, landing, tmp_path):
    archive_df = create_df(
        spark,
        "file_path STRING, modified_at TIMESTAMP_NTZ, content BINARY",
        [("../out", daily_load_time(0), b"")],
    )
    with pytest.raises(Exception, match="not a plain relative path"):
        landing.unpack(archive_df)
    assert not (tmp_path / "out").exists()


def test_each_file_is_loaded_once_unless_content_changes(folder, landing, raw):
    write_landing_file(folder, "initial/menu/a.csv", make_menu_csv(1))
    write_landing_file(
        folder, "delta/menu/b.csv.gz", gzip.compress(make_menu_csv(2).encode())
    )
    write_landing_file(
        folder, "delta/menu/c.csv.bz2", bz2.compress(make_menu_csv(3).encode())
    )
    assert loaded_ids(raw.load(landing, daily_load_time(0))) == [1, 2, 3]

    version = raw.store.version
    assert loaded_ids(raw.load(landing, daily_load_time(1))) == []
    assert raw.store.version == version

    write_landing_file(folder, "initial/menu/a.csv", make_menu_csv(4))
    os.utime(folder / "delta/menu/b.csv.gz")
    assert loaded_ids(raw.load(landing, daily_load_time(2))) == [4]
    assert loaded_ids(raw.read()) == [1, 2, 3, 4]


def test_load_filters_files_by_prefix(folder, landing, raw):
    write_landing_file(folder, "delta/menu/day-01.csv", make_menu_csv(1))
    write_landing_file(folder, "delta/menu/day-02.csv", make_menu_csv(2))
    assert loaded_ids(
        raw.load(landing, daily_load_time(0), prefixes=["delta/menu/day-02"])
    ) == [2]
    with pytest.raises(ValueError, match="outside"):
        raw.load(landing, daily_load_time(1), prefixes=["delta/"])


def test_aborted_folder_stays_pending_until_malformed_file_is_fixed(
    folder, landing, raw
):
    write_landing_file(folder, "initial/menu/a.csv", make_menu_csv(1))
    write_landing_file(folder, "delta/menu/b.csv", make_menu_csv(2))
    write_landing_file(folder, "delta/menu/c.csv", make_menu_csv(3) + "too,short\n")
    with pytest.raises(LoadError, match="c.csv is malformed"):
        raw.load(landing, daily_load_time(0), OnMalformed.FAIL)
    assert raw.store.version == 0

    assert loaded_ids(
        raw.load(landing, daily_load_time(0), OnMalformed.ABORT_FOLDER)
    ) == [1]
    assert collect_sorted_tuples(
        raw.file_log(), "file_path", "status", "bad_records"
    ) == [
        ("delta/menu/b.csv", "ABORTED", 0),
        ("delta/menu/c.csv", "REJECTED", 1),
        ("initial/menu/a.csv", "LOADED", 0),
    ]
    assert (
        loaded_ids(raw.load(landing, daily_load_time(1), OnMalformed.ABORT_FOLDER))
        == []
    )
    assert raw.file_log().filter("status = 'REJECTED'").count() == 1
    write_landing_file(folder, "delta/menu/c.csv", make_menu_csv(3))
    assert loaded_ids(
        raw.load(landing, daily_load_time(1), OnMalformed.ABORT_FOLDER)
    ) == [2, 3]


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (make_menu_csv(22), "changed while it was read"),
        (None, "PATH_NOT_FOUND"),
        ("", "checked 1 records but read 0"),
    ],
    ids=["rewritten", "gone", "emptied"],
)
def test_load_fails_if_file_changes_during_load(
    folder, landing, raw, monkeypatch, content, error
):
    write_landing_file(folder, "delta/menu/a.csv", make_menu_csv(1))
    read_records = landing.records

    def modify_then_read(*args):
        (
            (folder / "delta/menu/a.csv").unlink()
            if content is None
            else write_landing_file(folder, "delta/menu/a.csv", content)
        )
        return read_records(*args)

    monkeypatch.setattr(landing, "records", modify_then_read)
    with pytest.raises(Exception, match=error):
        raw.load(landing, daily_load_time(0))
    assert raw.store.is_empty("raw") and raw.store.is_empty("files")


def test_reads_very_wide_records_alongside_corrupt_file(folder, landing):
    write_landing_file(
        folder,
        "delta/menu/wide.csv",
        make_menu_csv(1, 2, 3) + "4" + ",x" * 21_009 + "\n",
    )
    write_landing_file(
        folder, "delta/menu/wide and tall.csv", "header\n5" + ',"\n"' * 30_000 + "\n"
    )
    write_landing_file(
        folder, "delta/menu/cut.csv.gz", gzip.compress(make_menu_csv(6).encode())[:-9]
    )
    assert loaded_ids(query_landing_files(landing, MENU)) == [1, 2, 3, 4, 5]
    assert collect_sorted_tuples(
        landing.bad_records([MENU]), "record_no", "found_fields"
    ) == [(0, None), (1, 30_001), (4, 21_010)]


def test_read_error_fails_job_despite_ignore_corrupt_files(spark, folder, landing):
    compressed = gzip.compress(make_menu_csv(1).encode())
    write_landing_file(folder, "delta/menu/a.csv.gz", compressed)
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        records_df = query_landing_files(landing, MENU)
        write_landing_file(folder, "delta/menu/a.csv.gz", bytes(len(compressed)))
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            records_df.collect()


def test_small_files_are_combined_into_fewer_tasks(spark, folder, landing, raw):
    file_count = 40 * spark.sparkContext.defaultParallelism
    for i in range(file_count):
        write_landing_file(folder, f"delta/menu/{i}.csv", make_menu_csv(i))

    def load():
        spark.sparkContext.setJobGroup(str(folder), "a load of many files")
        return raw.load(landing, daily_load_time(0))

    (load_result,), tracker = (
        run_concurrently(spark, load),
        spark.sparkContext.statusTracker(),
    )
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(str(folder))
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert loaded_ids(load_result) == list(range(file_count))
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        <= file_count // 4
    )
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_opens_only_selected_file_regardless_of_modification_time(
    folder, landing, raw, monkeypatch
):
    for i in range(5):
        write_landing_file(folder, f"delta/menu/{i}.csv", make_menu_csv(i))
    os.utime(folder / "delta/menu/3.csv", (0, 0))
    read_csv = DataFrameReader.csv
    opened_files = set()

    def read_and_track_files(*args):
        df = read_csv(*args)
        opened_files.update(file.rpartition("/")[2] for file in df.inputFiles())
        return df

    monkeypatch.setattr(DataFrameReader, "csv", read_and_track_files)
    assert loaded_ids(
        raw.load(landing, daily_load_time(0), prefixes=["delta/menu/3.csv"])
    ) == [3]
    assert opened_files == {"3.csv"} and raw.file_log().count() == 1


def test_parsing_random_files_matches_reference_model(folder, landing):
    rng, records_by_path = random.Random(7), {}

    def make_random_record():
        field_count = rng.choice([10] * 12 + [1, 2, 9, 11])
        return [
            rng.choice([None, "".join(rng.choices(alphabet, k=rng.randrange(4)))])
            for _ in range(field_count)
        ]

    for i in range(150):
        alphabet = rng.choice([' ,"\\N\né', ' ,"\\Né', "a#"])
        lines = [
            rng.choice([csv_text([make_random_record()])] * 9 + ["\n", "\n\n", " \n"])
            for _ in range(rng.randrange(6))
        ]
        ending = rng.choice(
            [""] * 6
            + ["," * 9 + '"left open\n' + "," * 9, "," * 9 + '12" wide', "," * 9]
        )
        csv_bytes = (
            rng.choice(["header\n"] * 4 + ["\n", '"a,b\n', "\ufeffa\n"])
            + "".join(lines)
            + ending
        ).encode()
        path = f"delta/menu/{rng.choice(['', '', '_', '{a,b}*'])}{i}.csv{rng.choice(['', '.gz'])}"
        write_landing_file(
            folder,
            path,
            content := gzip.compress(csv_bytes) if path.endswith(".gz") else csv_bytes,
        )
        records_by_path[path] = parse_file(path, content)

    assert collect_sorted_tuples(
        landing.bad_records([MENU]), "file_path", "record_no", "found_fields"
    ) == [
        (path, record_no, field_count)
        for path, records in sorted(records_by_path.items())
        for record_no, field_count in (
            [(0, None)] if records is None else enumerate(map(len, records), 1)
        )
        if field_count != 10
    ]
    expected = [
        {"_stg_file_name": path, **dict(zip(MENU.raw_fields, [*values, *[None] * 10]))}
        for path, records in records_by_path.items()
        for values in records or []
    ]
    assert_same_rows(collect_dicts(query_landing_files(landing, MENU)), expected)


@pytest.mark.parametrize(
    ("broadcast_files", "join"), [(3, "BroadcastHashJoin"), (2, "ShuffledHashJoin")]
)
def test_file_metadata_is_joined_without_sorting(
    spark, folder, landing, monkeypatch, capsys, broadcast_files, join
):
    monkeypatch.setattr(
        "tiffin.sources.landing._BROADCAST_FILES", broadcast_files, raising=False
    )
    ids_by_path = {
        f"delta/delivery/{file_no}.csv": [
            str(file_no * 10 + offset) for offset in range(4)
        ]
        for file_no in (1, 2, 3)
    }
    for path, ids in ids_by_path.items():
        write_landing_file(
            folder,
            path,
            make_csv(DELIVERY, *({"deliveryid": delivery_id} for delivery_id in ids)),
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        records_df = query_landing_files(landing, DELIVERY)
        records_df.explain()
        actual = collect_sorted_tuples(records_df, "_stg_file_name", "deliveryid")
    plan = capsys.readouterr().out
    assert actual == [
        (path, delivery_id) for path, ids in ids_by_path.items() for delivery_id in ids
    ]
    assert "Sort" not in plan and join in plan


def test_address_files_have_pincode_before_state(spark, tmp_path, folder, landing):
    write_landing_file(
        folder,
        "initial/customer-address/a.csv",
        "header\n" + ",".join(map(str, range(1, 17))),
    )
    loaded_df = (
        RawLayer(Store(spark, str(tmp_path / "store")), ADDRESS)
        .load(landing, daily_load_time(0))
        .rows
    )
    assert collect_sorted_tuples(
        loaded_df, "city", "pincode", "state", "coordinates"
    ) == [("9", "10", "11", "12")]


@pytest.mark.parametrize("line_feeds", ["\n", ""])
def test_arbitrary_text_round_trips_through_csv(
    spark, folder, landing, raw, line_feeds
):
    rng = random.Random(5)
    alphabet = ' ,""\\\r\t#aN\0é😀\uffff' + line_feeds

    def make_random_text():
        return rng.choice([None, "".join(rng.choices(alphabet, k=rng.randrange(5)))])

    records = [
        {name: make_random_text() for name in MENU.raw_fields} for _ in range(2000)
    ]
    write_csv(
        make_raw_table(spark, MENU, records).coalesce(2),
        MENU,
        str(folder / "initial/menu"),
    )
    expected = [
        {name: None if value == "\\N" else value for name, value in row.items()}
        for row in records
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        loaded_df = raw.load(landing, daily_load_time(0)).rows
    assert_same_rows(collect_dicts(loaded_df), expected)
    was_split = len(loaded_df.inputFiles()) > 2
    assert was_split == (not line_feeds)
