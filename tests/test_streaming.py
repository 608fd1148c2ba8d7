"""Test the streaming jobs' intermediate output, and that a failed batch causes no data loss or duplicates."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from tests.support import (
    CSV_HEADER,
    MARCH_START_TS,
    assert_rows,
    make_csv_line,
    make_feed_df,
    make_df,
    make_ping,
)
from wakeline import cli
from wakeline.jobs.staging import read_stage
from wakeline.sources.store import Store
from wakeline.streaming import alerts, tables
from wakeline.streaming.feed import read_feed, run_available_now


@pytest.fixture(autouse=True)
def few_state_partitions(tune):
    tune("spark.sql.shuffle.partitions", 2)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Return a helper that lands pings (plus a heartbeat if `now` is set) and runs the job from its checkpoint."""
    landing_dir = str(tmp_path / "feed")

    def land_and_run(job, pings=(), now=None):
        heartbeat = [make_ping(None, None, delay_s=now)] if now else []
        make_feed_df(spark, [*pings, *heartbeat]).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
        run_available_now(job(read_feed(spark, landing_dir), folder=out))

    return land_and_run


def count_state_rows(spark, checkpoint_dir: str) -> int:
    return spark.read.format("statestore").load(checkpoint_dir).count()


def test_deduplicates_at_lateness_limit_and_routes_later_pings_to_late_table(
    spark, deliver, out
):
    deliver(
        tables.keep_distinct_pings,
        [make_ping("1", 0), make_ping("1", 0, 55.3), make_ping("2", 600)],
    )
    deliver(
        tables.keep_distinct_pings,
        [
            make_ping("1", 0, delay_s=600),
            make_ping("3", 0, delay_s=600),
            make_ping("4", 0, delay_s=601),
        ],
        now=5000,
    )
    assert_rows(tables.read_distinct_pings(spark, out).select("mmsi"), zip("1123"))
    assert_rows(spark.read.parquet(f"{out}/{tables.LATE}").select("mmsi"), [("4",)])
    assert count_state_rows(spark, f"{out}/_checkpoint/{tables.DISTINCT}") == 0


def test_out_of_order_ping_updates_only_ping_count(spark, tmp_path, out):
    batches = [
        make_ping("1", 50, 55.5, ship_name=""),
        make_ping("1", 40, ship_name="NEW"),
    ], [make_ping("1", 10, ship_name="OLD", delay_s=9000)]
    for pings in batches:
        make_feed_df(spark, pings).write.mode("append").parquet(str(tmp_path / "feed"))
        cli.main(["watch", "positions", str(tmp_path / "feed"), out])
    assert_rows(
        tables.read_latest_positions(spark, out),
        [("1", MARCH_START_TS + 50, 55.5, 14.2, "NEW", 3)],
    )


@pytest.mark.parametrize("committed", [False, True])
def test_jump_alerts_use_event_time_and_recover_from_crash_before_or_after_commit(
    spark, deliver, out, crash_at_commit, committed
):
    deliver(alerts.alert_on_jumps, [make_ping("1", 0), make_ping("1", 120)])
    with crash_at_commit(0, StreamingQueryException, committed):
        deliver(alerts.alert_on_jumps, [make_ping("1", 60, 55.4, delay_s=500)], now=700)
    deliver(alerts.alert_on_jumps, now=5000)
    df = alerts.read_jump_alerts(spark, out)
    assert_rows(
        df.select(col("prev_ts") - MARCH_START_TS, col("unix_ts") - MARCH_START_TS),
        [(0, 60), (60, 120)],
    )


def test_pair_split_across_batches_alerts_once_and_old_buckets_are_evicted(
    spark, deliver, out
):
    deliver(
        alerts.alert_on_proximity, [make_ping("1", 30), make_ping("2", 100)], now=690
    )
    deliver(
        alerts.alert_on_proximity,
        [make_ping("2", 95, delay_s=600), make_ping("3", 3000)],
        now=9000,
    )
    assert_rows(
        alerts.read_proximity_alerts(spark, out),
        [("1", "2", MARCH_START_TS + 30, MARCH_START_TS + 95, 0.0)],
    )
    assert count_state_rows(spark, f"{out}/_checkpoint") == 0
    assert_rows(Store(spark, out).read("last_buckets").select("mmsi"), [("3",)])


def test_pair_is_suspected_then_cleared_then_suspected_again(spark, deliver, out):
    steps = [
        (
            [make_ping("1", 0), make_ping("2", 0, 55.2005), make_ping("2", 1, 55.2005)],
            (False, True, "suspected"),
        ),
        ([make_ping("1", 1000, 55.3)], (True, True, "cleared")),
        (
            [make_ping("1", 2000), make_ping("2", 2000, 55.2001)],
            (False, False, "suspected"),
        ),
    ]
    for step_no, (pings, expected) in enumerate(steps, 1):
        deliver(alerts.watch_collisions, pings, now=1000 * step_no - 1)
        assert_rows(
            alerts.read_watch_list(spark, out).select("moved_a", "moved_b", "status"),
            [expected],
        )


def test_silence_alert_opens_on_other_vessels_pings_and_closes_when_reporting_resumes(
    spark, deliver, out
):
    deliver(
        alerts.alert_on_silence,
        [
            make_ping("sinking", 0),
            make_ping("moored", 0, sog=0.0),
            make_ping("clock", 1801, sog=None),
        ],
        now=2500,
    )
    assert_rows(
        alerts.read_silence_alerts(spark, out), [("sinking", MARCH_START_TS, None)]
    )
    deliver(
        alerts.alert_on_silence, [make_ping("sinking", 3000, None, None)], now=90000
    )
    assert_rows(
        alerts.read_silence_alerts(spark, out),
        [("sinking", MARCH_START_TS, MARCH_START_TS + 3000)],
    )


@pytest.mark.parametrize(
    "job",
    [
        tables.keep_latest_positions,
        alerts.alert_on_jumps,
        alerts.alert_on_silence,
        alerts.watch_collisions,
    ],
)
def test_small_batch_does_not_rewrite_large_history(deliver, out, job):
    fleet_pings = [
        make_ping(str(mmsi), 0, 54.6 + mmsi // 2 * 0.002) for mmsi in range(1000)
    ]
    deliver(job, [*fleet_pings, make_ping("clock", 5000)], now=6000)
    old_files = set(Path(out).rglob("part-*"))
    deliver(job, [make_ping("0", 7000), make_ping("1", 7000, 55.3)], now=8000)
    row_counts = {
        file: pq.read_metadata(file).num_rows for file in Path(out).rglob("part-*")
    }
    assert (
        sum(row_counts.values()) >= 500
        and 0 < sum(row_counts[file] for file in row_counts.keys() - old_files) <= 5
    )


def test_backlog_split_into_batches_produces_same_alerts(spark, tmp_path):
    landing_dir = tmp_path / "feed"
    for hour in range(4):
        pings = [
            make_ping("1", 3600 * hour + 60 * minute, 55.2 + minute % 2)
            for minute in range(3)
        ]
        make_feed_df(spark, pings).coalesce(1).write.parquet(
            str(landing_dir / str(9 - hour))
        )
        os.utime(
            next(landing_dir.glob(f"{9 - hour}/part-*")),
            (MARCH_START_TS + hour, MARCH_START_TS + hour),
        )
    for name, batch_bytes in (("whole", None), ("cut", 1)):
        run_available_now(
            alerts.alert_on_jumps(
                read_feed(spark, str(landing_dir), batch_bytes), str(tmp_path / name)
            )
        )
    unsplit_dir, split_dir = (str(tmp_path / name) for name in ("whole", "cut"))
    assert (
        Store(spark, split_dir).notes["last_batch"] == 4
        and alerts.read_jump_alerts(spark, split_dir).count() == 6
    )
    assert_rows(
        alerts.read_jump_alerts(spark, split_dir),
        alerts.read_jump_alerts(spark, unsplit_dir),
    )


def test_open_windows_are_visible_and_closed_windows_are_evicted_from_state(
    spark, deliver, out
):
    areas_df = make_df(
        spark,
        [(1, 55.2, 14.2, 1.0)],
        "area_id bigint, center_lat double, center_lon double, radius_nm double",
    )

    def job(feed, folder):
        return tables.keep_area_traffic(feed, areas_df, folder)

    def read_first_window():
        return (
            tables.read_area_traffic(spark, out)
            .filter(col("window_start") == MARCH_START_TS)
            .drop("area_id", "window_start")
        )

    deliver(job, [make_ping("1", 0, sog=4.0), make_ping("1", 4100)])
    assert_rows(read_first_window(), [(1, 1, 4.0)])
    deliver(
        job,
        [
            make_ping("1", 3599, sog=8.0, delay_s=600),
            make_ping("2", 3599, sog=102.3, delay_s=600),
            make_ping("1", 90000),
        ],
    )
    assert_rows(read_first_window(), [(3, 2, 6.0)])
    assert (
        count_state_rows(spark, f"{out}/_checkpoint")
        == Store(spark, out).read("open_slides").count()
        == 1
    )


def test_landing_files_are_staged_exactly_once_on_batch_replay(
    spark, tmp_path, out, crash_at_commit
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "1.csv").write_text(f"{CSV_HEADER}\n{make_csv_line('1')}")
    with crash_at_commit(0, StreamingQueryException, committed=True):
        run_available_now(tables.stage_landing_files(spark, str(landing_dir), out))
    (landing_dir / "2.csv").write_text("Transfer failed")
    (landing_dir / "3.csv").write_text(f"Extra,{CSV_HEADER}\nx,{make_csv_line('3')}")
    run_available_now(
        tables.stage_landing_files(spark, str(landing_dir), out, files_per_batch=1)
    )
    assert_rows(read_stage(spark, out).select("mmsi"), zip("13"))
