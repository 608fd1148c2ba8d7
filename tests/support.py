"""Test data builders and assertion helpers."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, timestamp_seconds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.sources.tables import FEED_SCHEMA

# 2023-03-01 00:00:00 UTC
MARCH_START_TS = 1677628800
METRES_PER_DEGREE = 6371000 * math.pi / 180

PING_SCHEMA = (
    "mmsi string, unix_ts bigint, lat double, lon double, sog double, cog double, ship_name string, "
    "ship_type string, mobile_type string, nav_status string"
)
CSV_HEADER = "# Timestamp,MMSI,Latitude,Longitude,SOG,Name,Ship type,Type of mobile,Navigational status"


def make_ping(
    mmsi: str | None,
    offset_s: int | None,
    lat: float | None = 55.2,
    lon: float | None = 14.2,
    **other,
) -> dict:
    """Build a ping `offset_s` seconds after `MARCH_START_TS`, with valid defaults that `other` can override."""
    defaults = {
        "sog": 10.0,
        "cog": 0.0,
        "ship_name": f"SHIP {mmsi}",
        "ship_type": "Cargo",
        "mobile_type": "Class A",
        "nav_status": "Under way using engine",
    }
    return (
        {
            "mmsi": mmsi,
            "unix_ts": None if offset_s is None else MARCH_START_TS + offset_s,
            "lat": lat,
            "lon": lon,
        }
        | defaults
        | other
    )


def make_csv_line(
    mmsi: str,
    time: str = "01/03/2023 00:00:00",
    lat: float = 55.2,
    lon: float = 14.2,
    name: str = "",
) -> str:
    """Build a valid CSV record matching `CSV_HEADER`."""
    return f"{time},{mmsi},{lat},{lon},6.0,{name},Cargo,Class A,Under way using engine"


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str = PING_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_feed_df(spark: SparkSession, pings: Iterable[dict]) -> DataFrame:
    """Build a `FEED_SCHEMA` DataFrame where `received_at` is `unix_ts` (`MARCH_START_TS` if null) plus `delay_s`."""
    arrival_ts = coalesce("unix_ts", lit(MARCH_START_TS)) + coalesce("delay_s", lit(0))
    timestamp_columns = {
        "ts": timestamp_seconds("unix_ts"),
        "received_at": timestamp_seconds(arrival_ts),
    }
    return (
        make_df(spark, pings, f"{PING_SCHEMA}, delay_s bigint")
        .withColumns(timestamp_columns)
        .to(StructType.fromDDL(FEED_SCHEMA))
    )


def zip_bytes(members: dict[str, str], method: int = zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def metres_between(one: dict, other: dict) -> float:
    """Compute the great-circle distance from the chord length, independently of the library's formula."""

    def to_unit_vector(point: dict) -> tuple[float, float, float]:
        lat = math.radians(point["lat"])
        lon = math.radians(point["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371000
        * math.asin(min(1, math.dist(to_unit_vector(one), to_unit_vector(other)) / 2))
    )


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def as_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
) -> None:
    """Assert that rows match in any order, including duplicate counts, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if len(left) != len(right) or not all(map(_values_equal, left, right))
    ]
    assert (len(actual_rows), mismatches[:3]) == (
        len(expected_rows),
        [],
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; {mismatches[:3]}"


def assert_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    actual_schema, expected_schema = (
        list(zip(table.column_names, table.schema.types))
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} for {expected_schema}"
    assert_rows(actual, expected)
