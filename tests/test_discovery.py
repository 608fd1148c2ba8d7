"""Test heuristic analyses against scenarios with known ground truth."""

import math

import numpy as np
import pytest

from tests.support import METRES_PER_DEGREE, assert_rows, make_df, make_ping, run_sql
from wakeline.analytics.identity import split_shared_tracks
from wakeline.plans import inputs_sql, tracks, tracks_sql


def make_track_through(
    mmsi: str,
    second: int,
    lat: float,
    lon: float,
    cog: float,
    reach_s: int = 900,
    **overrides,
) -> list[dict]:
    """Build pings for a vessel sailing at 10 knots that passes (lat, lon) at the given second."""
    north = math.cos(math.radians(cog))
    east = math.sin(math.radians(cog)) / math.cos(math.radians(lat))
    distances_deg = {
        offset: offset * 10 * 1852 / 3600 / METRES_PER_DEGREE
        for offset in range(-reach_s, reach_s, 30)
    }
    return [
        make_ping(
            mmsi,
            second + offset,
            lat + distance * north,
            math.remainder(lon + distance * east, 360),
            cog=cog,
            **overrides,
        )
        for offset, distance in distances_deg.items()
    ]


def test_splits_vessels_sharing_an_mmsi_even_when_tracks_cross(spark):
    patchy_track = make_track_through("9", 0, 54.0, 14.0, 45.0, ship_name="PATCHY")
    pings = [
        *make_track_through("9", 0, 55.2, 14.2, 0.0, ship_name="NORTHBOUND"),
        *make_track_through("9", 1, 55.2, 14.2, 90.0, ship_name="EASTBOUND") * 2,
        *make_track_through("9", 2, -31.0, 180.0, 270.0, ship_name="DATE LINE"),
        *patchy_track[:20],
        *(
            row | {"cog": None} if i % 3 == 0 else row
            for i, row in enumerate(patchy_track[30:])
        ),
        make_ping("9", 5, 0.0, 0.0, ship_name="SPIKE"),
        *make_track_through("1", 0, 55.2, 14.2, 0.0),
    ]
    feed_df = make_df(spark, pings)
    split_df = split_shared_tracks(feed_df, make_df(spark, [("9",)], "mmsi string"))
    vessels_df = (
        split_df.join(feed_df, ["mmsi", "unix_ts", "lat", "lon"])
        .select("boat_no", "ship_name", "boat_pings")
        .distinct()
    )
    assert_rows(
        vessels_df,
        [
            (1, "PATCHY", 50),
            (2, "NORTHBOUND", 60),
            (3, "EASTBOUND", 120),
            (4, "DATE LINE", 60),
            (5, "SPIKE", 1),
        ],
    )


def test_split_sample_tracks_match_held_out_ship_names(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    ship_names_sql = f"""
        SELECT mmsi, unix_ts, lat, lon, count(*) AS ping_count, max(nullif(trim(ship_name), '')) AS name
        FROM ({inputs_sql.LOCATED}) SEMI JOIN ({tracks_sql.SHARED_MMSI_SUSPECTS}) USING (mmsi) GROUP BY ALL"""
    split_tracks = tracks.shared_mmsi_track_split(spark, data_dir).toPandas()
    pings = split_tracks.merge(
        run_sql(ship_names_sql, data_dir).to_pandas(), how="outer", validate="1:1"
    )
    assert len(pings) == len(split_tracks) and pings.boat_no.notna().all()
    name_counts = pings.groupby(["mmsi", "boat_no", "name"]).size()
    purity = name_counts.groupby(["mmsi", "boat_no"]).max().sum() / name_counts.sum()
    long_track_fraction = (pings.boat_pings >= 10).mean()
    print(
        f"{purity:.3f} of pings bear their boat's name, {long_track_fraction:.3f} lie in tracks of ten or more"
    )
    assert purity >= 0.97 and long_track_fraction >= 0.95


def make_fleet(mmsi_prefix: str, cog: float, lon: float = 14.225) -> list[dict]:
    """Three boats that sail 30 nm along one route, one after the other and a little apart."""
    return [
        row
        for i in range(3)
        for row in make_track_through(
            f"{mmsi_prefix}{i}", i * 18000, 55.225, lon + i / 500, cog, reach_s=5400
        )
    ]
