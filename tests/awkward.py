"""Synthetic edge cases that are rare in the sample tables: ties, duplicates, dense traffic and coordinate limits."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import CSV_HEADER, MARCH_START_TS, make_csv_line, make_ping
from wakeline.sources.tables import SCHEMAS

# Midnight at the end of the 15th (near the load and delivery cutoffs), and the DST gap in the test time zone.
_MIDNIGHT_OFFSET_S = 15 * 86400
_DST_CHANGE_OFFSET_S = 11 * 86400 + 2 * 3600 + 1800
_EDGE_CASE_IDS = (
    "012",
    "12",
    "12 ",
    "",
    "Å1",
    "\N{FULLWIDTH DIGIT ONE}",
    "\N{SHIP}",
    "a:1",
)
_SCENARIOS = (
    (55.25, 14.25, _MIDNIGHT_OFFSET_S),
    (55.0, 14.0, _DST_CHANGE_OFFSET_S),
    (-31.4, 180.0, _MIDNIGHT_OFFSET_S + 86400),
    (89.9995, 0.0, 3600),
)


def to_datetime(unix_ts: int | None) -> datetime | None:
    return (
        None if unix_ts is None else datetime(1970, 1, 1) + timedelta(seconds=unix_ts)
    )


def _passage(
    rng: random.Random, mmsi: str, lat: float, lon: float, arrival_s: int
) -> Iterator[dict]:
    """Yield pings for a ship that reaches a point and then continues, stops or stops transmitting."""
    course = rng.uniform(0, 2 * math.pi)
    sog = rng.choice([0.1, 4.0, 9.5, 14.0])
    behavior = rng.choice(["sails", "sails", "stops", "vanishes"])
    lat = lat + rng.uniform(-4e-4, 4e-4)
    offset_s = -rng.randrange(700, 1000)
    while offset_s < (10 if behavior == "vanishes" else 1300):
        stopped = behavior == "stops" and offset_s > 0
        distance_deg = 0 if stopped else offset_s * sog / 3600 / 60
        delta_lon = (
            distance_deg * math.sin(course) / max(math.cos(math.radians(lat)), 1e-3)
        )
        position = round(
            90 - abs(90 - lat - distance_deg * math.cos(course)), 6
        ), round((lon + delta_lon + 180) % 360 - 180, 6)
        row = make_ping(
            mmsi,
            arrival_s + offset_s,
            *position,
            sog=0.0 if stopped else sog,
            cog=round(math.degrees(course), 1) % 360,
        )
        if stopped:
            row["nav_status"] = rng.choice(
                ["Moored", "At anchor", "Under way using engine", None]
            )
        yield row
        if rng.random() < 0.3:
            yield from [row | rng.choice(_edge_case_overrides(row))] * rng.choice(
                [1, 2, 5]
            )
        offset_s += rng.choice([1, 7, 30, 30, 59, 60, 61, 180])


def _edge_case_overrides(row: dict) -> list[dict]:
    return [
        {},
        {"ship_name": None},
        {"ship_name": ""},
        {"ship_name": ' "Ø" \\ '},
        {"ship_type": "Tug"},
        {"sog": math.nan},
        {"sog": 102.3, "cog": 360.0},
        {"lat": math.nan},
        {"lat": round(row["lat"] - 1e-5, 6)},
        {"lat": round(row["lat"] - 0.2, 6), "unix_ts": row["unix_ts"] + 2},
        {"unix_ts": None},
    ]


def _pings() -> Iterator[dict]:
    rng = random.Random(7)
    for scenario_idx, (lat, lon, arrival_s) in enumerate(_SCENARIOS):
        for mmsi in (
            *_EDGE_CASE_IDS[scenario_idx::2],
            *(f"5{scenario_idx}00000{ship_idx:02d}" for ship_idx in range(8)),
        ):
            for row in _passage(
                rng, mmsi, lat, lon, arrival_s + rng.randrange(-90, 90)
            ):
                delay_s = rng.choice([0, 2, 2, 2, 2, 300, 600, 601, -5, 90000])
                yield row | {
                    "ts": to_datetime(row["unix_ts"]),
                    "received_at": to_datetime(
                        (row["unix_ts"] or MARCH_START_TS) + delay_s
                    ),
                }


def _generate_requests() -> Iterator[dict]:
    requests = [
        (mmsi, arrival_s + shift_s)
        for _, _, arrival_s in _SCENARIOS
        for mmsi in ("", "Å1", "520000001", None)
        for shift_s in (-3, 40, 5000)
    ]
    for i, (mmsi, offset_s) in enumerate(requests):
        window_s = (None, 0, -1, 45, 40 * 86400)[i % 5]
        yield {
            "request_id": -1 - i,
            "mmsi": mmsi,
            "center_ts": to_datetime(MARCH_START_TS + offset_s),
            "window_s": window_s,
        }


def _generate_reports() -> Iterator[dict]:
    valid_report = make_ping("500000001", 0) | {
        "ts_text": "12/03/2023 02:30:00",
        "lat_text": "55.2",
        "lon_text": "14.2",
        "sog_text": "5",
    }
    timestamps = (
        "1/3/2023 00:00:00",
        "29/02/2023 00:00:00",
        "29/02/2024 00:00:00",
        " 01/03/2023 00:00:00",
        "01/03/1969 00:00:01",
    )
    yield from (valid_report | {"ts_text": text} for text in timestamps)
    yield from (
        valid_report | {"sog_text": text}
        for text in ("5", "NaN", "5d", "inf", ".5", "5.", "0x1p2", " +5e-1 ", "1_0", "")
    )


def _generate_day_files() -> Iterator[dict]:
    first_line = make_csv_line("500000001", name='"A, B"')
    second_line = make_csv_line("500000001", "01/03/2023 00:00:09")
    csv_texts = (
        f"{CSV_HEADER}\n{first_line}\n{first_line}\n{second_line}",
        f"{CSV_HEADER}\r\n{make_csv_line('500000001')}\r\n",
        "",
        CSV_HEADER,
    )
    for i, text in enumerate([*csv_texts, *csv_texts[:3]]):
        file_name = "emptied.csv" if i < len(csv_texts) else "odd name=%/.csv"
        yield {
            "file_id": -100 + i,
            "file_name": file_name,
            "delivered_at": to_datetime(MARCH_START_TS + i % 4 * 9 * 86400),
            "csv_text": text,
        }


def write_edge_case_copy(source_dir: Path, target_dir: Path) -> None:
    """Copy a directory of sample tables, appending the synthetic edge-case rows."""
    edge_case_rows = {
        "ais_pings": _pings(),
        "track_requests": _generate_requests(),
        "ais_reports": _generate_reports(),
        "ais_day_files": _generate_day_files(),
    }
    for name in SCHEMAS:
        sample_table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            list(edge_case_rows.get(name, ())), sample_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            target_dir / f"{name}.parquet",
        )
