"""Parsing of raw records and validation of pings. None of these operators triggers a shuffle."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_seconds, when

from wakeline.config import DEFAULT_RULES, UNKNOWN_COG, UNKNOWN_SOG, KeepRules
from wakeline.functions.evaluation import with_computed_once
from wakeline.functions.geo import in_circle, is_valid_position, position
from wakeline.functions.parsing import parse_decimal, parse_time

# The columns after `mmsi` also define the sort order of a vessel's pings, so ties are broken deterministically.
PING_COLUMNS = (
    "mmsi",
    "unix_ts",
    "lat",
    "lon",
    "sog",
    "ship_name",
    "ship_type",
    "mobile_type",
    "nav_status",
)


def with_typed_fields(records: DataFrame) -> DataFrame:
    """Add `unix_ts`, `lat`, `lon` and `sog` to raw text records. Unparseable values become null."""
    numeric_cols = {
        name: parse_decimal(col(f"{name}_text")) for name in ("lat", "lon", "sog")
    }
    return with_computed_once(
        records, {"unix_ts": unix_seconds(parse_time(col("ts_text"))), **numeric_cols}
    )


def validation_conditions(rules: KeepRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the validation conditions by rule name.

    Their order determines which rule is reported as the rejection reason. A null result counts as a failure.
    """
    return {
        "time": col("unix_ts").isNotNull(),
        "position": is_valid_position(position()),
        "radius": in_circle(position(), rules.circle) if rules.circle else lit(True),
        "mmsi": col("mmsi").isNotNull() & ~col("mmsi").isin(*rules.invalid_ids),
        "nav_status": col("nav_status").isin(*rules.nav_statuses),
        "mobile_type": col("mobile_type").isin(*rules.mobile_types),
        "ship_type": col("ship_type").isNotNull()
        & ~col("ship_type").isin(*rules.excluded_types),
        "speed": col("sog") > 0,
    }


def is_valid(rules: KeepRules = DEFAULT_RULES) -> Column:
    """Return whether a ping passes all validation rules."""
    return reduce(and_, validation_conditions(rules).values())


def first_failed_rule(rules: KeepRules = DEFAULT_RULES) -> Column:
    """Return the name of the first validation rule that a ping fails, or null for a valid ping."""
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), name)
            for name, condition in validation_conditions(rules).items()
        )
    )


def valid_pings(pings: DataFrame, rules: KeepRules = DEFAULT_RULES) -> DataFrame:
    """Filter to valid pings: by default, those of non-service vessels moving under engine inside the study circle."""
    return pings.filter(is_valid(rules))


def ingest_records(
    records: DataFrame, rules: KeepRules = DEFAULT_RULES, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Parse raw text records into valid, typed pings, keeping duplicates and passing through the `carry` columns."""
    return valid_pings(with_typed_fields(records), rules).select(*carry, *PING_COLUMNS)


def is_located() -> Column:
    """Return whether a ping has an id, a timestamp and a valid position.

    These are the only requirements for analyses of the unfiltered feed.
    """
    return (
        col("mmsi").isNotNull()
        & col("unix_ts").isNotNull()
        & is_valid_position(position())
    )


def located_pings(pings: DataFrame) -> DataFrame:
    return pings.filter(is_located())


def has_speed() -> Column:
    """Return whether the reported speed is known, including zero."""
    return (col("sog") >= 0) & (col("sog") < UNKNOWN_SOG)


def is_making_way() -> Column:
    """Return whether the reported speed is known and above zero."""
    return (col("sog") > 0) & (col("sog") < UNKNOWN_SOG)


def has_course() -> Column:
    """Return whether the reported course is known."""
    return (col("cog") >= 0) & (col("cog") < UNKNOWN_COG)
