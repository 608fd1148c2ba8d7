"""Strict parsers for raw text records. Malformed values become null instead of failing the job."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    try_to_timestamp,
    when,
)

# Timestamp format of the source feed, always in UTC.
TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"

# A plain cast would also accept `1d`, `0x1p3` and `inf`.
_DECIMAL_PATTERN = r"\A *([+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?|NaN) *\z"

_CSV_FIELD_PATTERN = r'\G(?:"([^"]*+(?:""[^"]*+)*+)"|([^,]*+)),'


def parse_time(text: Column, time_format: str = TIME_FORMAT) -> Column:
    """Parse a UTC timestamp that exactly matches `time_format`, where each format letter represents one digit."""
    pattern = re.sub("[a-zA-Z]", "[0-9]", re.escape(time_format))
    utc_timestamp = try_to_timestamp(concat(text, lit("|Z")), lit(f"{time_format}|X"))
    return when(text.rlike(rf"\A{pattern}\z"), utc_timestamp)


def parse_decimal(text: Column) -> Column:
    """Parse a string as a double, allowing a sign, an exponent, surrounding spaces and NaN."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def split_csv(line: Column) -> Column:
    """Split a CSV line into any number of untrimmed fields, removing enclosing quotes.

    The field regex only runs on lines with quotes. It uses newline as a delimiter, since a line cannot contain one.
    """
    newline_delimited = regexp_replace(
        concat(line, lit(",")), _CSV_FIELD_PATTERN, "$1$2\n"
    )
    unquoted_fields = split(replace(newline_delimited, lit('""'), lit('"')), "\n")
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))
