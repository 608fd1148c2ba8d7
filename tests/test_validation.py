import math

from tests.support import as_tuples, make_df, make_ping
from wakeline.config import KeepRules
from wakeline.operators.validation import first_failed_rule, valid_pings

CHANGES_AND_REASONS = [
    ({}, None),
    ({"unix_ts": None, "lat": None}, "time"),
    *(({"lat": lat}, "position") for lat in (None, math.nan, 91.0)),
    ({"lon": 181.0}, "position"),
    ({"lat": -90.0, "lon": 180.0}, "radius"),
    ({"lat": 56.05, "lon": 14.245}, None),
    ({"lat": 56.06, "lon": 14.245, "mmsi": None}, "radius"),
    *(
        ({"mmsi": mmsi}, "mmsi")
        for mmsi in (None, "000000000", "111111111", "123456789")
    ),
    *(({"mmsi": mmsi}, None) for mmsi in ("12", "", "123456789 ")),
    *(
        ({"nav_status": status}, "nav_status")
        for status in (None, "Moored", "under way using engine")
    ),
    *(
        ({"mobile_type": mobile_type}, "mobile_type")
        for mobile_type in (None, "Base Station", "class a")
    ),
    ({"mobile_type": "Class B", "ship_name": None}, None),
    *(
        ({"ship_type": ship_type}, "ship_type")
        for ship_type in (None, "Tug", "Dredging", "Law enforcement", "SAR", "Pilot")
    ),
    ({"ship_type": "tug"}, None),
    *(({"sog": sog}, "speed") for sog in (None, -1.0, 0.0)),
    *(({"sog": sog}, None) for sog in (0.1, math.nan, 102.3)),
]
PINGS = [make_ping("1", 0) | overrides for overrides, _ in CHANGES_AND_REASONS]


def test_reports_first_failed_rule_for_each_ping(spark):
    reasons = as_tuples(make_df(spark, PINGS).select(first_failed_rule()))
    assert reasons == [(reason,) for _, reason in CHANGES_AND_REASONS]


def test_keeps_exactly_the_pings_that_pass_all_rules(spark):
    reasons = as_tuples(valid_pings(make_df(spark, PINGS)).select(first_failed_rule()))
    assert reasons == [(reason,) for _, reason in CHANGES_AND_REASONS if reason is None]


def test_empty_deny_lists_still_reject_nulls(spark):
    pings = [
        make_ping("000000000", 0, 0.0, 0.0, ship_type="Tug"),
        make_ping(None, 0),
        make_ping("1", 0, ship_type=None),
    ]
    valid_df = valid_pings(
        make_df(spark, pings), KeepRules(circle=None, invalid_ids=(), excluded_types=())
    )
    assert as_tuples(valid_df.select("mmsi")) == [("000000000",)]
