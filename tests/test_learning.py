"""Test model holdout accuracy against simple baselines, and behaviour with little or no training data."""

import math
from collections import Counter
from pathlib import Path
from statistics import fmean, linear_regression

import pytest

from tests.support.builders import daily_load_time, create_df
from tests.support.results import Database, collect_dicts, collect_sorted_tuples
from tiffin.learning import categories, duration
from tiffin.queries.marts import delivery_duration_model, menu_category_fill

EXAMPLES_SCHEMA = "created_date TIMESTAMP_NTZ, vehicle STRING, estimated_minutes INT, seconds DECIMAL(18, 6)"
ITEMS_SCHEMA = "menu_id INT, item_name STRING, description STRING, category STRING"


@pytest.fixture(scope="module")
def data_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.01"))


def test_duration_model_beats_linear_regression_baseline(spark, data_dir):
    training_rows = Database(data_dir).query(
        "SELECT * FROM timed_deliveries WHERE is_training"
    )
    estimates, actuals = (
        [row[name] for row in training_rows]
        for name in ("estimated_minutes", "actual_minutes")
    )
    slope, intercept = linear_regression(estimates, actuals)
    holdout_rows = collect_dicts(delivery_duration_model(spark, data_dir))

    def compute_rmse(predict) -> float:
        return math.sqrt(
            fmean((predict(row) - row["actual_minutes"]) ** 2 for row in holdout_rows)
        )

    assert len(holdout_rows) >= 100
    assert compute_rmse(lambda row: row["predicted_minutes"]) < compute_rmse(
        lambda row: intercept + slope * row["estimated_minutes"]
    )


def test_duration_model_does_not_depend_on_partitioning(spark):
    training_df = create_df(
        spark,
        EXAMPLES_SCHEMA,
        [
            (daily_load_time(0), f"kind {n % 3}", 20 + n % 7, 900 + 200 * (n % 3) + n)
            for n in range(300)
        ],
    )
    assert collect_sorted_tuples(
        duration.fit(training_df.repartition(1)), "*"
    ) == collect_sorted_tuples(duration.fit(training_df.repartition(7)), "*")


@pytest.mark.parametrize(
    ("seconds", "minutes"), [([], None), ([600], 10.0), ([600, 1200], 15.0)]
)
def test_duration_model_with_few_or_no_training_rows(spark, seconds, minutes):
    model = duration.fit(
        create_df(
            spark,
            EXAMPLES_SCHEMA,
            [
                (daily_load_time(0), "Bike", 20, elapsed_seconds)
                for elapsed_seconds in seconds
            ],
        )
    )
    unseen_df = create_df(spark, EXAMPLES_SCHEMA, [(daily_load_time(5), None, 45, 1)])
    assert collect_sorted_tuples(
        duration.predict(unseen_df, model), "predicted_minutes"
    ) == [(minutes,)]


def test_category_model_matches_or_beats_last_word_baseline(spark, data_dir):
    items = Database(data_dir).query(
        "SELECT *, split_part(item_name, ' ', -1) AS last_word FROM labelled_items"
    )
    training_items = [item for item in items if item["is_training"]]
    holdout_items = [
        item for item in items if item["category"] and not item["is_training"]
    ]

    def predict_baseline(item) -> str:
        candidates = [
            example
            for example in training_items
            if example["last_word"] == item["last_word"]
        ] or training_items
        category_counts = Counter(example["category"] for example in candidates)
        return min(
            category_counts, key=lambda category: (-category_counts[category], category)
        )

    predictions = dict(
        collect_sorted_tuples(
            menu_category_fill(spark, data_dir), "menu_id", "predicted_category"
        )
    )
    assert len(holdout_items) >= 300
    accuracy = fmean(
        predictions[item["menu_id"]] == item["category"] for item in holdout_items
    )
    assert accuracy >= fmean(
        predict_baseline(item) == item["category"] for item in holdout_items
    )


def test_unseen_item_is_classified_by_its_other_tokens(spark):
    labelled_rows = [
        (1, "Dal", "lentils", "Curries"),
        (2, "Hot Dal", "lentils", "Curries"),
        (3, "Korma", "", "Curries"),
    ]
    labelled_rows += [
        (4, "Lassi", "a chilled glass", "Drinks"),
        (5, "Soda", "Chilled!", "Drinks"),
    ]
    unlabelled_df = create_df(
        spark, ITEMS_SCHEMA, [(6, "Sherbet", "served chilled", None), (7, "", "", None)]
    )
    rules_df = categories.fit(create_df(spark, ITEMS_SCHEMA, labelled_rows))
    predictions = collect_sorted_tuples(
        categories.predict(unlabelled_df, rules_df), "menu_id", "predicted_category"
    )
    assert predictions == [(6, "Drinks"), (7, "Curries")]
    assert collect_sorted_tuples(
        categories.predict(unlabelled_df, rules_df.limit(0)), "predicted_category"
    ) == [(None,), (None,)]
