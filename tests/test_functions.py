"""Test scalar expressions on hand-picked values."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tests.support.builders import create_df, settings
from tests.support.results import collect_dicts, collect_sorted_tuples
from tiffin.functions import parsing, places, times
from tiffin.functions.hashing import content_digest, row_hash
from tiffin.functions.sqltext import literal, quoted

SAMPLE_TIMESTAMP = datetime(2024, 1, 2, 3, 4, 5)

PARSER_CASES = {
    "integer": (
        parsing.INTEGER,
        {
            "7": 7,
            " +007 ": 7,
            "4.5": 5,
            "-4.5": -5,
            ".5": 1,
            "5.": 5,
            "1e2": 100,
            "0e99": 0,
            "1e-99999999999": 0,
            "0.4" + "9" * 60: 0,
            "9223372036854775807.4": 2**63 - 1,
            "-9223372036854775808": -(2**63),
        },
        [
            "",
            " ",
            "x",
            "7\n",
            "\t7",
            "1,000",
            "٣",
            "7d",
            "NaN",
            "1e",
            "9223372036854775807.5",
            "1e99999999999",
        ],
    ),
    "decimal": (
        parsing.decimal_parser(4, 2),
        {
            "4.555": Decimal("4.56"),
            "-0.005": Decimal("-0.01"),
            "99.994": Decimal("99.99"),
        },
        ["100", "99.995", "4,5", "₹4"],
    ),
    "flag": (
        parsing.FLAG,
        {"TRUE": True, "False": False},
        ["yes", "1", " true", "true\n", "", "falſe"],
    ),
    "date": (
        parsing.DATE,
        {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
        [
            "2023-02-29",
            "2024-2-9",
            "2024-02",
            " 2024-02-09",
            "0000-01-01",
            "2024-02-09 00:00:00",
        ],
    ),
    "time in seconds": (
        parsing.utc_timestamp_parser(" "),
        {
            "2024-01-02 03:04:05": SAMPLE_TIMESTAMP,
            "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        },
        [
            "2024-01-02T03:04:05",
            "2024-01-02 03:04:05.1",
            "2024-01-02 24:00:00",
            "2024-01-02 23:59:60",
            "2024-01-02",
        ],
    ),
    "time with a fraction": (
        parsing.utc_timestamp_parser("T", fraction_digits=6),
        {
            "2024-01-02T03:04:05": SAMPLE_TIMESTAMP,
            "2024-01-02T03:04:05.25": SAMPLE_TIMESTAMP.replace(microsecond=250000),
        },
        ["2024-01-02T03:04:05.", "2024-01-02T03:04:05.1234567", "2024-01-02T03:04:05Z"],
    ),
    "ISO time": (
        parsing.ISO_TIME,
        {
            "2024-01-02": datetime(2024, 1, 2),
            "2024-01-02T03:04:05Z": SAMPLE_TIMESTAMP,
            "2024-01-02 03:04:05-23:59": SAMPLE_TIMESTAMP,
            "2024-01-02 03:04:05.999999999+05:30": SAMPLE_TIMESTAMP.replace(
                microsecond=999999
            ),
        },
        [
            "2024-01-02Z",
            "2024-01-02 03:04",
            "2024-01-02 03:04:05+0530",
            "03/02/2024 18:40",
            "now",
        ],
    ),
    "trimmed text": (
        parsing.TRIMMED,
        {" a b ": "a b", "\ta\xa0": "\ta\xa0", "  ": ""},
        [],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("case", PARSER_CASES)
def test_parsers_convert_valid_input_and_return_null_otherwise(spark, case, ansi):
    parser, valid_cases, invalid_inputs = PARSER_CASES[case]
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, None])}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = create_df(
            spark, "text STRING", [(text,) for text in expected]
        ).repartition(1)
        parsed_df = input_df.selectExpr("text", f"{parser.read('text')} AS value")
        assert parsed_df.schema["value"].dataType == parser.data_type
        assert {
            row["text"]: row["value"] for row in collect_dicts(parsed_df)
        } == expected


def test_location_rules_preserve_inconsistent_spellings(spark):
    expected = [
        (None, None, None, False, False, "Tier-3"),
        ("Andaman & Nicobar Islands", "Sri Vijaya Puram", None, False, True, "Tier-3"),
        ("Jammu and Kashmir", "Jammu", "JK", True, True, "Tier-3"),
        ("Karnataka", "Bangalore", "KA", False, True, "Tier-3"),
        ("Karnataka", "Bengaluru", "KA", False, False, "TIER-1"),
        ("New Delhi", "New Delhi", None, True, False, "Tier-3"),
        ("rajasthan", "Jaipur", None, False, False, "Tier-2"),
    ]
    rules = [
        places.state_code("state"),
        places.is_union_territory("state"),
        places.is_capital("state", "city"),
        places.city_tier("city"),
    ]
    assert (
        collect_sorted_tuples(
            create_df(spark, "state STRING, city STRING", expected), "*", *rules
        )
        == expected
    )


def test_timestamp_arithmetic_ignores_session_timezone(spark):
    epoch = datetime(1970, 1, 1)
    microsecond = datetime.resolution
    timestamps = [
        datetime.min,
        epoch - microsecond,
        datetime(2024, 3, 10, 2, 30),
        datetime.max,
    ]
    actual = collect_sorted_tuples(
        create_df(spark, "t TIMESTAMP_NTZ", [(ts,) for ts in timestamps]),
        times.as_zoneless(times.ntz_to_utc("t")),
        f"unix_micros({times.ntz_to_utc('t')})",
        times.start_of_hour("t"),
    )
    assert actual == [
        (ts, (ts - epoch) // microsecond, ts.replace(minute=0, second=0, microsecond=0))
        for ts in timestamps
    ]


def test_row_hash_distinguishes_rows_that_collide_in_legacy_digest(spark):
    pairs = [("ab", "c"), ("a", "bc"), ("abc", ""), ("abc", None), (None, "abc")]
    hashed_rows = collect_sorted_tuples(
        create_df(spark, "a STRING, b STRING", pairs),
        row_hash(["a", "b"]),
        content_digest(["a", "b"]),
    )
    hash_keys, digests = map(set, zip(*hashed_rows))
    assert len(hash_keys - {None}) == len(pairs)
    assert digests == {"a9993e364706816aba3e25717850c26c9cd0d89d", None}


def test_identifiers_and_literals_are_escaped(spark):
    injection_payload = "a`b' \\' OR 1=1 --\n${spark.app.name}"
    assert collect_dicts(
        spark.sql(f"SELECT {literal(injection_payload)} AS {quoted('x`.y')}")
    ) == [{"x`.y": injection_payload}]


def test_literal_rejects_timezone_aware_datetimes():
    with pytest.raises(ValueError, match="zoneless"):
        literal(datetime(2024, 1, 1, tzinfo=timezone.utc))
