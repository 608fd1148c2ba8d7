"""Data skew tests: a 15-minute burst of pings from one MMSI is spread across partitions without changing results."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import MARCH_START_TS, as_tuples, assert_rows, make_df
from wakeline.operators.lookups import join_windows
from wakeline.operators.tracks import distinct_in_slices, with_steps
from wakeline.plans import detection, reports, tracks
from wakeline.runtime import BURST_ROWS, get_shuffle_partitions

PING_COUNT = 90_000


@pytest.fixture
def burst(spark, tune):
    tune("spark.sql.adaptive.coalescePartitions.enabled", False)
    row_id = col("id")
    ping_columns = {
        "mmsi": lit("1"),
        "unix_ts": MARCH_START_TS + row_id % 900,
        "lat": 55 + row_id / 1e7,
        "lon": lit(14.0),
    }
    return spark.range(PING_COUNT).withColumns(ping_columns).drop("id")


def in_one_window(pings):
    window = make_df(
        pings.sparkSession,
        [("1", MARCH_START_TS, MARCH_START_TS + 899)],
        "mmsi string, from_ts long, to_ts long",
    )
    return join_windows(window, pings)


@pytest.mark.parametrize("operator", [with_steps, distinct_in_slices, in_one_window])
def test_largest_partition_is_under_twice_the_average_size(spark, burst, operator):
    partition_sizes = (
        operator(burst)
        .withColumn("task", spark_partition_id())
        .toPandas()
        .task.value_counts()
    )
    assert (
        partition_sizes.sum() == PING_COUNT
        and partition_sizes.max() < 2 * PING_COUNT / get_shuffle_partitions(spark)
    )


@pytest.mark.parametrize(
    "query",
    [
        tracks.clean_tracks,
        tracks.implied_speed,
        tracks.track_slices,
        detection.first_ping_per_bucket,
        reports.trajectory_series,
    ],
)
def test_burst_splitting_preserves_query_results(spark, data_root, tune, query):
    baseline = as_tuples(query(spark, f"{data_root}/sf0.01"))
    tune(BURST_ROWS, 25)
    assert_rows(query(spark, f"{data_root}/sf0.01"), baseline)
