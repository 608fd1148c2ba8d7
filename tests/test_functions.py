import math
import random

import pytest
from pyspark.sql.functions import col, lit, unix_seconds

from tests.support import MARCH_START_TS, as_tuples, make_df, metres_between
from wakeline.config import Circle, Thresholds
from wakeline.functions import geo, labels, parsing, times
from wakeline.functions.geo import position
from wakeline.functions.grid import map_cell


def evaluate(spark, schema, rows, column):
    return [
        value for (value,) in as_tuples(make_df(spark, rows, schema).select(column))
    ]


def test_distance_edge_cases(spark):
    cases = {
        (55.2, 14.2, 55.2, 14.2): 0,
        (55.2, 14.2, 55.2008, 14.2): 88.956,
        (0, 179.9997, 0, -179.9997): 66.717,
        (89.9, 0, 89.9, 0.3): 58.221,
        (0, 0, 0, 180): 20015086.796,
        (None, 0, 1, 1): None,
        (math.nan, 0, 1, 1): None,
    }
    distance = geo.distance_m(position("{}_a"), position("{}_b"))
    actual = evaluate(
        spark, "lat_a double, lon_a double, lat_b double, lon_b double", cases, distance
    )
    assert actual == pytest.approx(list(cases.values()), abs=1e-3)


def test_central_angle_between_antipodes_is_pi(spark):
    points = [(tenths / 10, 17.3) for tenths in range(-900, 901)]
    antipode = geo.Position(-col("lat"), col("lon") - 180)
    actual = evaluate(
        spark, "lat double, lon double", points, geo.central_angle(position(), antipode)
    )
    assert actual == pytest.approx([math.pi] * len(points))


@pytest.mark.parametrize(
    "circle",
    [
        Circle(),
        Circle(-31.4, -180, 30),
        Circle(89.9, 40, 30),
        Circle(80, 0, 590),
        Circle(0, 0, 9000),
    ],
)
def test_bounding_box_keeps_all_points_inside_circle(spark, circle):
    rng = random.Random(1)
    spread_deg = circle.radius_nm / 50
    points = [
        {
            "lat": max(-90, min(90, circle.lat + rng.uniform(-spread_deg, spread_deg))),
            "lon": (
                circle.lon
                + rng.uniform(-1, 1) * rng.choice([2 * spread_deg, 180])
                + 180
            )
            % 360
            - 180,
        }
        for _ in range(3000)
    ]
    expected = [
        metres_between(point, vars(circle)) / 6371000 * 3440.065 <= circle.radius_nm
        for point in points
    ]
    assert any(expected) and not all(expected)
    assert (
        evaluate(
            spark, "lat double, lon double", points, geo.in_circle(position(), circle)
        )
        == expected
    )


def test_interpolation_takes_shortest_path_across_antimeridian(spark):
    lon = geo.interpolate(
        position(), geo.Position(lit(0.0), lit(-179.0)), col("share")
    ).lon
    rows = [(0.0, 179.0, fraction) for fraction in (0.25, 0.5, 0.75)]
    assert evaluate(spark, "lat double, lon double, share double", rows, lon) == [
        179.5,
        -180.0,
        -179.5,
    ]


def test_map_cell_floors_floating_point_quotient(spark):
    cells_df = make_df(
        spark, [(14.2, -0.01), (0.0, 0.05)], "lat double, lon double"
    ).withColumns(map_cell(position()))
    assert as_tuples(cells_df.drop("lat", "lon")) == [(283, -1), (0, 1)]


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    valid = {
        "01/03/2023 00:00:00": MARCH_START_TS,
        "12/03/2023 02:30:00": MARCH_START_TS + 11 * 86400 + 9000,
        "31/12/1969 23:59:59": -1,
    }
    # Deliberately malformed test inputs.
    invalid = [
        *(
            "junk",
            "",
            None,
            "31/02/2023 00:00:00",
            "01/03/2023 24:00:00",
            "01/03/2023 23:59:60",
            "1/3/2023 00:00:00",
        ),
        *(
            "01/03/2023 00:00:00 ",
            "01/03/2023 00:00:00\n",
            "01/03/-2023 00:00:00",
            "2023-03-01T00:00:00",
            "01/03/2023 11:",
        ),
    ]
    parsed = unix_seconds(parsing.parse_time(col("text")))
    assert evaluate(spark, "text string", zip([*valid, *invalid]), parsed) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_parse_decimal_accepts_only_decimal_numbers(spark):
    valid = {
        "1.5": 1.5,
        " -1.5 ": -1.5,
        "+2": 2.0,
        "5.5e1": 55.0,
        ".5": 0.5,
        "5.": 5.0,
        "NaN": math.nan,
    }
    invalid = [
        "1,5",
        "1.5.1",
        "n/a",
        "",
        " ",
        None,
        "1d",
        "1f",
        "0x1p3",
        "Infinity",
        "1e",
        "- 1",
    ]
    actual = evaluate(
        spark,
        "text string",
        zip([*valid, *invalid]),
        parsing.parse_decimal(col("text")),
    )
    assert actual == pytest.approx(
        [*valid.values()] + [None] * len(invalid), nan_ok=True
    )


def test_timestamps_with_and_without_time_zone_are_utc(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2023-03-12 02:30:00' AS plain, TIMESTAMP '2023-03-12 02:30:00Z' AS zoned"
    )
    seconds = [times.epoch_seconds(df, name) for name in df.columns]
    actual = df.select(
        *seconds,
        times.utc_date(seconds[0]).cast("string"),
        labels.format_second(seconds[0])
    ).first()
    assert actual == (1678588200, 1678588200, "2023-03-12", "2023-03-12 02:30:00 UTC")


def test_display_name_falls_back_to_id_for_null_or_empty_but_not_whitespace(spark):
    display_name = labels.display_name(col("name"), lit("7"))
    assert evaluate(
        spark, "name string", zip([None, "", " ", "ALMA"]), display_name
    ) == ["7", "7", " ", "ALMA"]


def test_southern_and_western_positions_are_negative(spark):
    formatted = evaluate(
        spark,
        "lat double, lon double",
        [(-1.5, -0.25)],
        labels.format_position(position()),
    )
    assert formatted == ["-1.500000°N  -0.250000°E"]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Circle(lat=91),
        lambda: Circle(radius_nm=-1),
        lambda: Thresholds(bucket_s=0),
        lambda: Thresholds(max_dist_m=-1),
    ],
)
def test_rejects_invalid_parameters(build):
    with pytest.raises(ValueError):
        build()
