"""Test that large merges scale the task count rather than the task size and produce the same tables."""

from collections import Counter

import pytest

from tests.support.builders import make_raw_table
from tests.support.results import assert_same_rows, collect_dicts, collect_sorted_tuples
from tiffin.model.entities import ADDRESS, ENTITIES, MENU
from tiffin.operators import sizing
from tiffin.operators.newest import build_merge_source, compute_source_stats
from tiffin.operators.upsert import compute_upsert_changes
from tiffin.plans.warehouse import EntityTables

ROWS_PER_TASK = 50


def load_and_merge(spark, folder, entity, *batches) -> EntityTables:
    tables = EntityTables(spark, str(folder), entity)
    tables.clean.merge(make_raw_table(spark, entity, *batches))
    tables.merge_dimension()
    return tables


def max_rows_per_file(df) -> int:
    return max(
        count for _, count in df.groupBy("_metadata.file_path").count().collect()
    )


@pytest.mark.parametrize("name", ["menu", "address", "delivery"])
def test_merge_partition_count_scales_with_row_count(
    spark, tmp_path, monkeypatch, name
):
    entity = ENTITIES[name]
    records = [
        {entity.raw_fields[0]: key}
        for key in [*map(str, range(600)), "7.0", "n/a", None]
    ]
    baseline = load_and_merge(spark, tmp_path / "whole", entity, records, records[:9])
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    partitioned = load_and_merge(spark, tmp_path / "cut", entity, records, records[:9])
    assert partitioned.clean.read().count() == 600
    for table in ("changes", "clean", *(["dimension"] if entity.dimension else [])):
        assert max_rows_per_file(partitioned.store.read(table)) <= 2 * ROWS_PER_TASK
        assert_same_rows(
            collect_dicts(partitioned.store.read(table)),
            collect_dicts(baseline.store.read(table)),
        )


def test_initial_upsert_shuffles_once(spark, capsys):
    raw_df = make_raw_table(spark, MENU, [{}, {"menuid": "2"}], [{}])
    compute_upsert_changes(
        None,
        build_merge_source(raw_df, MENU, size=compute_source_stats(raw_df, MENU)),
        MENU.upsert,
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_hot_key_is_deduplicated_before_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    raw_df = make_raw_table(
        spark,
        MENU,
        [{"menuid": "2"}, *({"price": str(price)} for price in range(100, 300))],
    )
    stats = compute_source_stats(raw_df, MENU)
    source_df = build_merge_source(raw_df, MENU, size=stats)
    assert stats == (201, True) and "_lane" not in source_df.columns
    assert collect_sorted_tuples(
        compute_upsert_changes(None, source_df, MENU.upsert), "menu_id", "int(price)"
    ) == [(1, 299), (2, 100)]


def test_partition_size_is_bounded_when_source_has_hot_key(spark, monkeypatch, capsys):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    hot_key_records = [{"flatno": str(i % 100)} for i in range(300)]
    raw_df = make_raw_table(
        spark,
        ADDRESS,
        [*hot_key_records, *({"addressid": str(key)} for key in range(2, 600))],
        hot_key_records[:50],
    )
    stats = compute_source_stats(raw_df, ADDRESS)
    source_df = build_merge_source(raw_df, ADDRESS, size=stats)
    actual = collect_dicts(source_df.selectExpr("*", "spark_partition_id() AS task"))
    assert (
        stats.has_hot_key
        and max(Counter(row.pop("task") for row in actual).values())
        <= 2 * ROWS_PER_TASK
    )
    assert_same_rows(actual, collect_dicts(build_merge_source(raw_df, ADDRESS)))
    source_df.explain()
    assert "RoundRobinPartitioning" not in capsys.readouterr().out


def test_salted_max_keeps_null_keys_and_removes_duplicates(spark, monkeypatch, capsys):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    df = spark.range(0, 900, 1, 3).selectExpr(
        "nullif(id % 3, 0) AS key", "if(id % 3 = 2, NULL, id % 7) AS rank"
    )
    max_per_key_df = sizing.get_max_row_per_key_salted(
        df, ["key"], ["rank"], ["key", "rank"], 900
    )
    assert Counter(map(tuple, max_per_key_df.collect())) == {
        (None, 6): 1,
        (1, 6): 1,
        (2, None): 1,
    }
    max_per_key_df.explain()
    assert "partial_count" in capsys.readouterr().out
