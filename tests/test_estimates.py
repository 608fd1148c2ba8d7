"""Check sketch-based estimates against exact results."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.support import as_tuples, assert_rows, make_df, make_ping, run_sql
from wakeline.analytics import estimates
from wakeline.plans import models, models_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


def index_by_key(rows, num_key_columns: int) -> dict:
    return {row[:num_key_columns]: row[num_key_columns:] for row in as_tuples(rows)}


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_vessels_per_cell(spark, data_dir):
    exact = index_by_key(run_sql(models_sql.EXACT_VESSELS_PER_CELL, data_dir), 2)
    expected = {
        cell: (ping_count, approx_count(vessel_count))
        for cell, (ping_count, vessel_count) in exact.items()
    }
    assert index_by_key(models.approx_vessels_per_cell(spark, data_dir), 2) == expected


def test_rolling_area_vessels(spark, data_dir):
    exact = index_by_key(run_sql(models_sql.EXACT_ROLLING_AREA_VESSELS, data_dir), 2)
    assert index_by_key(models.approx_rolling_area_vessels(spark, data_dir), 2) == {
        area_day: approx_count(counts) for area_day, counts in exact.items()
    }


def test_rolling_counts_tolerate_overlapping_loads_and_span_seven_calendar_days(
    spark, tmp_path
):
    areas_df = make_df(
        spark,
        [(1, 55.2, 14.2, 1.0)],
        "area_id bigint, center_lat double, center_lon double, radius_nm double",
    )
    pings = [
        make_ping(mmsi, day * 86400)
        for mmsi, day in (("", 0), ("a", 0), ("a", 6), ("b", 6), ("c", 7))
    ]
    for batch in (pings[:3], pings[1:]):
        estimates.store_daily_sketches(make_df(spark, batch), areas_df, str(tmp_path))
    rolling_df = estimates.estimate_rolling_area_vessels(spark, str(tmp_path))
    assert_rows(
        rolling_df.select(F.day("ping_date"), "day_vessels", "week_vessels"),
        [(1, 2, 2), (7, 2, 3), (8, 1, 3)],
    )


def test_speed_quantiles(spark, data_dir):
    exact = dict(as_tuples(run_sql(models_sql.SORTED_SPEEDS_PER_TYPE, data_dir)))
    actual = models.approx_speed_quantiles(spark, data_dir).collect()
    assert sorted(row.ship_type for row in actual) == sorted(exact)
    for ship_type, step_count, jump_count, *quantiles in actual:
        speeds = exact[ship_type]
        assert (step_count, jump_count) == (
            len(speeds),
            sum(speed > 60 for speed in speeds),
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            allowed_speeds = speeds[
                max(math.floor((probability - 0.005) * step_count) - 1, 0) : math.ceil(
                    (probability + 0.005) * step_count
                )
                + 1
            ]
            assert allowed_speeds[0] - 1e-6 <= estimate <= allowed_speeds[-1] + 1e-6


def assert_heavy_senders(actual, exact_counts: dict, total: int):
    estimated_counts = {row.mmsi: row.ping_estimate for row in actual}
    assert {
        mmsi for mmsi, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimated_counts)
    assert all(
        exact_counts[mmsi] >= 0.001 * total >= abs(exact_counts[mmsi] - estimate)
        for mmsi, estimate in estimated_counts.items()
    )
    assert all(
        row.on_deny_list == (row.mmsi in ("000000000", "111111111", "123456789"))
        for row in actual
    )


def test_heavy_senders(spark, data_dir):
    exact_counts = dict(as_tuples(run_sql(models_sql.ROWS_PER_SENDER, data_dir)))
    assert_heavy_senders(
        models.approx_heavy_senders(spark, data_dir).collect(),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_heavy_senders_when_cardinality_far_exceeds_sketch_capacity(spark):
    total, row_id = 1_000_000, col("id")
    mmsi = (
        when(row_id % 500 == 0, "000000000")
        .when(row_id % 1100 == 1, "just too light")
        .otherwise(row_id.cast("string"))
    )
    actual = estimates.find_heavy_senders(
        spark.range(total).select(mmsi.alias("mmsi"))
    ).collect()
    assert_heavy_senders(actual, {"000000000": 2000, "just too light": 910}, total)


def test_travel_companions(spark, data_dir):
    exact = index_by_key(run_sql(models_sql.EXACT_TRAVEL_COMPANIONS, data_dir), 3)
    actual = index_by_key(models.approx_travel_companions(spark, data_dir), 3)
    high_similarity_pairs = {
        pair for pair, (jaccard,) in exact.items() if jaccard >= 0.7
    }
    assert high_similarity_pairs and actual.items() <= exact.items()
    assert len(high_similarity_pairs & set(actual)) >= 0.95 * len(
        high_similarity_pairs
    ) and len(actual) >= 0.8 * len(exact)
