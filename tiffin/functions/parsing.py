"""Parsers that convert raw strings to typed values.

Spark's casts accept values outside the source formats (``yes`` as a boolean, ``2024-3`` as a date)
and reject some values the sources do send (``7.0`` as an ID), so each parser validates the format
before casting. Unparseable input yields null; validation decides whether that is an error.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tiffin.functions.sqltext import case_when
from tiffin.functions.times import ntz_to_utc

_NUMBER_PATTERN = r" *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *"
_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


@dataclass(frozen=True)
class FieldParser:
    """Parser for a declared data type. ``read`` maps a string expression to an expression of that type."""

    data_type: DataType
    read: Callable[[str], str]
    can_fail: bool = True


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    return rf"{text} RLIKE r'\A{pattern}\z'"


def parse_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a decimal, rounding half away from zero. Malformed or out-of-range input yields null."""
    # Normalize near-zero values: the cast treats 0e99 as an overflow and would expand 1e-999999999 digit by digit.
    normalized = f"if(abs(try_cast({text} AS DOUBLE)) < 1e-39, '0', {text})"
    return case_when(
        [
            (
                matches(text, _NUMBER_PATTERN),
                f"try_cast({normalized} AS DECIMAL({precision}, {scale}))",
            )
        ]
    )


def read_integer(text: str) -> str:
    """Parse a 64-bit integer in any numeric format. Plain digits, the common case, skip the decimal cast."""
    return case_when(
        [(matches(text, r"\d{1,18}"), f"try_cast({text} AS BIGINT)")],
        f"try_cast({parse_decimal(text, 19, 0)} AS BIGINT)",
    )


def read_flag(text: str) -> str:
    """Parse ``true`` or ``false``, ignoring ASCII case. Surrounding whitespace is not allowed."""
    return case_when(
        (matches(text, f"(?i){value}"), value) for value in ("true", "false")
    )


def read_date(text: str) -> str:
    """Parse a date in ``YYYY-MM-DD`` format."""
    return case_when([(matches(text, _DATE_PATTERN), f"try_cast({text} AS DATE)")])


def _timestamp_pattern(separator: str, fraction_digits: int) -> str:
    fraction = rf"(?:\.\d{{1,{fraction_digits}}})?" if fraction_digits else ""
    return _DATE_PATTERN + separator + _TIME_PATTERN + fraction


def parse_timestamp(text: str, separator: str, fraction_digits: int = 0) -> str:
    """Parse a TIMESTAMP_NTZ, truncating optional fractional seconds to microseconds."""
    pattern = _timestamp_pattern(separator, fraction_digits)
    return case_when([(matches(text, pattern), f"try_cast({text} AS TIMESTAMP_NTZ)")])


def read_iso_time(text: str) -> str:
    """Parse an ISO date or timestamp as TIMESTAMP_NTZ. Any UTC offset is dropped, not applied."""
    pattern = _timestamp_pattern("[ T]", 9)
    without_offset = case_when(
        [
            (matches(text, f"(?:{pattern}|{_DATE_PATTERN})"), text),
            (
                matches(text, pattern + _UTC_OFFSET_PATTERN),
                f"left({text}, length({text}) - if(endswith({text}, 'Z'), 1, 6))",
            ),
        ]
    )
    return f"try_cast({without_offset} AS TIMESTAMP_NTZ)"


def decimal_parser(precision: int, scale: int) -> FieldParser:
    """Create a parser for decimals with the given precision and scale."""
    return FieldParser(
        DecimalType(precision, scale),
        lambda text: parse_decimal(text, precision, scale),
    )


def utc_timestamp_parser(separator: str, fraction_digits: int = 0) -> FieldParser:
    """Create a parser for timestamps that the source writes in UTC without an offset."""
    return FieldParser(
        TimestampType(),
        lambda text: ntz_to_utc(parse_timestamp(text, separator, fraction_digits)),
    )


TEXT = FieldParser(StringType(), lambda text: text, can_fail=False)
TRIMMED = FieldParser(StringType(), lambda text: f"trim({text})", can_fail=False)
INTEGER = FieldParser(LongType(), read_integer)
FLAG = FieldParser(BooleanType(), read_flag)
DATE = FieldParser(DateType(), read_date)
ISO_TIME = FieldParser(TimestampNTZType(), read_iso_time)
