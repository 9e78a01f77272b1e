"""Test column tags and the files written by a masked export."""

import pytest

from tests.support.builders import create_df
from tests.support.results import collect_sorted_tuples
from tiffin.governance.masking import mask_by_tag, get_column_tags, with_tags
from tiffin.queries.governance import customer_masked_export


@pytest.fixture
def rows(spark):
    return create_df(
        spark, "`phone.home` STRING, born DATE, cost INT", [(None, None, 3)]
    )


def test_nulls_are_masked_and_prices_are_not(rows):
    tags = {"phone.home": "SENSITIVE", "born": "PII", "cost": "PRICE"}
    masked_df = mask_by_tag(with_tags(rows, tags))
    assert collect_sorted_tuples(masked_df, "*") == [("**PHONE**", "**PII**", 3)]
    assert get_column_tags(masked_df) == tags


def test_only_allowed_tags_can_be_set(rows):
    with pytest.raises(ValueError, match="SECRET"):
        with_tags(rows, {"cost": "SECRET"})


def test_exported_files_keep_tags_and_mask_pii(spark, sample_dir):
    exported_df = spark.read.parquet(
        *customer_masked_export(spark, sample_dir).inputFiles()
    )
    assert get_column_tags(exported_df) == {
        "mobile": "PII",
        "email": "EMAIL",
        "gender": "PII",
        "dob": "PII",
    }
    assert set(collect_sorted_tuples(exported_df, *get_column_tags(exported_df))) == {
        ("**PII**", "**EMAIL**", "**PII**", "**PII**")
    }
