"""Test the write jobs on small synthetic deliveries, covering reruns, crashes and out-of-order loads."""

import json
import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, timestamp_seconds

from tests.support import (
    CSV_HEADER,
    MARCH_START_TS,
    as_tuples,
    assert_rows,
    make_csv_line,
    make_feed_df,
    make_df,
    make_ping,
    zip_bytes,
)
from wakeline import cli
from wakeline.config import Circle, KeepRules
from wakeline.jobs import deliveries, encounter_tables, reporting, staging
from wakeline.operators.search import CollisionSearch
from wakeline.plans import inputs
from wakeline.runtime import materialize
from wakeline.sources.store import Store
from wakeline.sources.tables import read_pings

NORTH_VESSEL_LINES = [
    make_csv_line(
        "200000001", "13/12/2021 02:26:09", 55.229427, 14.244630, "NORDLYS Ø"
    ),
    make_csv_line(
        "200000001", "13/12/2021 02:27:09", 55.223427, 14.244630, "NORDLYS Ø"
    ),
]
EAST_VESSEL_LINES = [
    make_csv_line("200000002", f"13/12/2021 02:{minute}:05", 55.223087, lon)
    for minute, lon in ((27, 14.253495), (28, 14.243495), (29, 14.233495))
]
EXPECTED_REPORT = """\
==============================================================
  COLLISIONS — 1 CANDIDATE(S)
==============================================================

  [1] Distance : 81.3 m  (0.0439 nm)
  Vessel A  MMSI : 200000001
  Vessel A  Name : NORDLYS Ø
  Vessel A  Time : 2021-12-13 02:27:09 UTC
  Vessel A  Pos  : 55.223427°N  14.244630°E
  Vessel B  MMSI : 200000002
  Vessel B  Name : 200000002
  Vessel B  Time : 2021-12-13 02:28:05 UTC
  Vessel B  Pos  : 55.223087°N  14.243495°E
==============================================================
"""


def csv_text(*lines: str) -> str:
    return "\n".join([CSV_HEADER, *lines])


def read_staged_ids(spark, stage_dir) -> list[str]:
    return sorted(
        mmsi
        for (mmsi,) in as_tuples(
            staging.read_stage(spark, str(stage_dir)).select("mmsi")
        )
    )


def test_cli_builds_report_from_archive_and_overwrites_on_rerun(spark, tmp_path):
    members = {
        "1.csv": csv_text(NORTH_VESSEL_LINES[0], *EAST_VESSEL_LINES[1:]),
        "2.csv": csv_text(NORTH_VESSEL_LINES[1], EAST_VESSEL_LINES[0]),
    }
    archive = tmp_path / "month.zip"
    output_dir = tmp_path / "out"
    archive.write_bytes(zip_bytes(members))
    report_path = output_dir / reporting.REPORT_FILE

    def read_series_counts():
        return (
            spark.read.parquet(f"{output_dir}/results/{reporting.SERIES_TABLE}")
            .groupBy("series", "label")
            .count()
        )

    cli.main(["report", str(archive), str(output_dir)])
    assert report_path.read_text("utf-8") == EXPECTED_REPORT
    assert_rows(
        read_series_counts(),
        [
            ("A", "NORDLYS Ø (A)", 2),
            ("B", "200000002 (B)", 3),
            ("closest", "Closest approach (81 m)", 1),
        ],
    )

    cli.main(["report", str(archive), str(output_dir), "--bucket-offsets", "0", "1"])
    assert report_path.read_text("utf-8").splitlines()[1:] == [
        "  COLLISIONS — 0 CANDIDATE(S)",
        "=" * 62,
        "=" * 62,
    ]
    assert read_series_counts().isEmpty()
    assert len(read_staged_ids(spark, output_dir / "stage")) == 5

    cli.main(
        [
            "search",
            str(output_dir / "stage"),
            str(output_dir),
            "--max-dist-m",
            "81.4",
            "--days",
            *["2021-12-13"] * 2,
        ]
    )
    assert report_path.read_text("utf-8") == EXPECTED_REPORT
    assert staging.read_stage(
        spark, str(output_dir / "stage"), (date(2021, 12, 14), date(2021, 12, 31))
    ).isEmpty()

    (output_dir / "notes.txt").write_text("not the job's")
    cli.main(["report", str(archive), str(output_dir), "--center", "0", "0"])
    assert (
        read_series_counts().isEmpty()
        and spark.read.parquet(f"{output_dir}/stage/{staging.PINGS_TABLE}").count() == 0
    )
    assert not any(
        pq.read_metadata(file).num_rows for file in output_dir.rglob("part-*")
    )
    assert (output_dir / "notes.txt").exists()


def test_cli_rejects_invalid_radius_before_running(capsys):
    with pytest.raises(SystemExit):
        cli.main(["report", "month.zip", "out", "--radius-nm", "-4"])
    assert "not a circle on Earth" in capsys.readouterr().err


@pytest.fixture
def archives(tmp_path):
    archive_dir = tmp_path / "archives"
    archive_dir.mkdir()
    for name in "ab":
        members = {
            f"{day}.csv": csv_text(make_csv_line(f"{name}{day}")) for day in range(5)
        }
        (archive_dir / f"{name}.zip").write_bytes(zip_bytes(members))
    return archive_dir


ALL_IDS = [f"{name}{day}" for name in "ab" for day in range(5)]


def test_cli_audits_archives_and_runs_query(spark, archives, tmp_path, data_root):
    cli.main(["audit", str(archives), str(tmp_path / "audit")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "audit")).select("status", "valid_count"),
        [("ok", 1)] * 10,
    )
    cli.main(
        [
            "query",
            "ingest_pings",
            f"{data_root}/sf0.001",
            "--output",
            str(tmp_path / "pings"),
        ]
    )
    assert not spark.read.parquet(str(tmp_path / "pings")).isEmpty()


@pytest.mark.parametrize("finished_batches", [0, 2])
def test_crashed_load_resumes_without_data_loss_or_duplicates(
    spark, archives, tmp_path, crash_at_commit, finished_batches
):
    stage_dir = str(tmp_path / "stage")
    with crash_at_commit(finished_batches):
        staging.stage_archives(spark, str(archives), stage_dir, batches=3)
    with pytest.raises((RuntimeError, LookupError)):
        staging.read_stage(spark, stage_dir)
    files_before_resume = set(Path(stage_dir, staging.PINGS_TABLE).rglob("part-*"))
    staging.stage_archives(spark, str(archives), stage_dir, batches=3)
    assert read_staged_ids(spark, stage_dir) == ALL_IDS
    assert_rows(
        spark.read.parquet(f"{stage_dir}/{staging.PINGS_TABLE}").select("mmsi"),
        zip(ALL_IDS),
    )
    assert files_before_resume <= set(
        Path(stage_dir, staging.PINGS_TABLE).rglob("part-*")
    )


def test_rerun_drops_stale_data_when_archives_rules_or_batches_change(
    spark, archives, tmp_path
):
    stage_dir = str(tmp_path / "stage")
    assert (
        staging.stage_archives(
            spark, str(archives), stage_dir, batches=3, max_batches=2
        )
        == 1
    )
    (archives / "b.zip").write_bytes(
        zip_bytes({"0.csv": csv_text(make_csv_line("c0"))})
    )
    staging.stage_archives(spark, str(archives), stage_dir, batches=2)
    assert read_staged_ids(spark, stage_dir) == [*ALL_IDS[:5], "c0"]
    staging.stage_archives(
        spark, str(archives), stage_dir, KeepRules(Circle(0, 0, 1)), batches=2
    )
    assert read_staged_ids(spark, stage_dir) == []


@pytest.mark.parametrize("zipped", [True, False])
def test_read_stage_prunes_partitions_outside_date_range(spark, tmp_path, zipped):
    times = {
        "1": "12/12/2021 23:59:59",
        "2": "13/12/2021 00:00:00",
        "3": "13/12/2021 23:59:59",
    }
    text = csv_text(*(make_csv_line(mmsi, time) for mmsi, time in times.items()))
    delivery_path = tmp_path / "delivery"
    stage_dir = tmp_path / "stage"
    delivery_path.write_bytes(zip_bytes({"1.csv": text}) if zipped else text.encode())
    (staging.stage_archives if zipped else staging.stage_csv_files)(
        spark, str(delivery_path), str(stage_dir)
    )
    (out_of_range_file,) = (stage_dir / staging.PINGS_TABLE).rglob(
        "ping_date=2021-12-12/part-*"
    )
    # Deliberately corrupt this file so the read fails unless its partition is pruned.
    out_of_range_file.write_text("no longer Parquet")
    assert_rows(
        staging.read_stage(spark, str(stage_dir), (date(2021, 12, 13),) * 2).select(
            "mmsi"
        ),
        zip("23"),
    )


def test_stage_supports_extreme_years_and_open_ended_date_range(spark, tmp_path):
    year_1_ts = -62_135_596_800
    year_10000_ts = 253_402_300_800
    pings = [("1", year_1_ts), ("2", MARCH_START_TS), ("3", year_10000_ts), ("4", None)]
    staging.write_stage(
        make_df(spark, pings, "mmsi string, unix_ts bigint"), str(tmp_path), 0
    )
    assert_rows(staging.read_stage(spark, str(tmp_path)), pings)
    assert_rows(
        staging.read_stage(spark, str(tmp_path), (date.min, date.max)), pings[:2]
    )


def test_stages_new_files_incrementally_without_rewriting_existing_data(
    spark, tmp_path
):
    input_dir = tmp_path / "days"
    stage_dir = str(tmp_path / "stage")
    input_dir.mkdir()
    (input_dir / "1.csv").write_text(csv_text(make_csv_line("1"), make_csv_line("1")))
    cli.main(["stage", str(input_dir), stage_dir])
    initial_files = set(staging.read_stage(spark, stage_dir).inputFiles())

    for day in "23":
        (input_dir / f"{day}.csv").write_text(csv_text(make_csv_line(day)))
    os.utime(input_dir / "3.csv", (MARCH_START_TS, MARCH_START_TS))
    for location in (input_dir, input_dir / "*.csv"):
        cli.main(["stage", str(location), stage_dir])
    assert read_staged_ids(spark, stage_dir) == ["1", "1", "2", "3"]
    assert initial_files < set(staging.read_stage(spark, stage_dir).inputFiles())

    (input_dir / "2.csv").write_text(csv_text(make_csv_line("22")))
    with pytest.raises(SystemExit, match=r"1 file.* changed .*2\.csv"):
        cli.main(["stage", str(input_dir), stage_dir])
    cli.main(["stage", str(input_dir / "2.csv"), stage_dir, "--fresh"])
    assert_rows(
        spark.read.parquet(f"{stage_dir}/{staging.PINGS_TABLE}").select("mmsi"),
        [("22",)],
    )


LATER_TIME = "01/03/2023 00:00:09"
DELIVERIES = [
    (
        1,
        "x.csv",
        0,
        csv_text(
            make_csv_line("1", name="OLD"),
            make_csv_line("1", LATER_TIME, name="WITHDRAWN"),
        ),
    ),
    (
        2,
        "y.csv",
        0,
        csv_text(make_csv_line("2", name="B"), make_csv_line("2", name="A")),
    ),
    (3, "z.csv", 1, csv_text(make_csv_line("3", name="EMPTIED"))),
    (4, "x.csv", 2, csv_text(make_csv_line("1", name="SAME SECOND"))),
    (5, "x.csv", 2, csv_text(make_csv_line("1"))),
    (6, "y.csv", 3, "Transfer failed"),
    (7, "z.csv", 3, csv_text()),
]


def iter_delivery_batches(spark, splits):
    for file_ids in splits:
        batch_df = make_df(
            spark,
            [DELIVERIES[file_id - 1] for file_id in file_ids],
            "file_id long, file_name string, day long, csv_text string",
        )
        yield batch_df.withColumn(
            "delivered_at", timestamp_seconds(MARCH_START_TS + col("day") * 86400)
        )


parametrize_splits = pytest.mark.parametrize(
    "splits",
    [[(1, 2, 3, 4), (5, 6, 7), (5, 6, 7)], [(7, 6, 5), (4, 3, 2, 1)]],
    ids=["repeat", "reverse"],
)


@parametrize_splits
def test_keeps_latest_valid_delivery_per_file(spark, tmp_path, splits):
    for batch_df in iter_delivery_batches(spark, splits):
        deliveries.replace_redelivered(batch_df, str(tmp_path))
    assert_rows(
        staging.read_stage(spark, str(tmp_path)).select("file_id", "ship_name"),
        [(5, None), (2, "A"), (2, "B")],
    )
    assert_rows(
        deliveries.read_broken_deliveries(spark, str(tmp_path)).select("file_id"),
        [(6,)],
    )


@parametrize_splits
def test_upsert_keeps_latest_delivery_per_vessel_and_second(spark, tmp_path, splits):
    for batch_df in iter_delivery_batches(spark, splits):
        deliveries.upsert_pings(batch_df, str(tmp_path))
    expected = [(5, None), (1, "WITHDRAWN"), (2, "A"), (3, "EMPTIED")]
    assert_rows(
        staging.read_stage(spark, str(tmp_path)).select("file_id", "ship_name"),
        expected,
    )


def test_compaction_partitions_late_pings_by_event_date_and_is_idempotent(
    spark, tmp_path
):
    pings = [
        make_ping("1", 0, ship_name=None, delay_s=delay_s) for delay_s in (5, 5, 90000)
    ]
    feed_df = make_feed_df(
        spark,
        [
            *pings,
            make_ping("2", 86399, delay_s=1),
            make_ping("2", 86400),
            make_ping("3", None),
        ],
    )
    days = date(2023, 3, 1), date(2023, 3, 2)
    assert_rows(
        staging.compact_by_day(feed_df, str(tmp_path)),
        [(days[0], 4, 2, 2, 1), (days[1], 1, 1, 1, 0)],
    )
    store = Store(spark, str(tmp_path))
    assert all(
        "ping_date=2023-03-02" in file
        for file in store.read(staging.REPORTS_TABLE, days[1:]).inputFiles()
    )
    rerun_stats_df = staging.compact_by_day(
        store.read(staging.REPORTS_TABLE), str(tmp_path)
    )
    assert_rows(rerun_stats_df, [(days[0], 2, 2, 2, 1), (days[1], 1, 1, 1, 0)])
    assert spark.read.parquet(f"{tmp_path}/{staging.REPORTS_TABLE}").count() == 3


def get_pushed_filters(df, capsys) -> str:
    df.explain("formatted")
    return "".join(
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )


def test_incremental_load_pushes_down_both_time_bounds(
    spark, data_root, tmp_path, monkeypatch, capsys
):
    feed_df = read_pings(spark, f"{data_root}/sf0.001")
    captured_dfs = []
    monkeypatch.setattr(
        encounter_tables,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    for day in (10, 20):
        encounter_tables.upsert_encounters(feed_df, str(tmp_path), date(2023, 3, day))
    ntz_df = spark.read.parquet(f"{data_root}/sf0.001/ais_pings.parquet")
    later_loads = [
        inputs.split_into_loads(df, "received_at")[1] for df in (feed_df, ntz_df)
    ]
    assert 0 < later_loads[0].count() == later_loads[1].count() < feed_df.count()
    for df, time_column in zip(
        [captured_dfs[-1], *later_loads], ["ts", "received_at", "received_at"]
    ):
        filters = get_pushed_filters(df, capsys)
        assert (
            f"GreaterThanOrEqual({time_column}," in filters
            and f"LessThan({time_column}," in filters
        )


def test_match_across_midnight_is_counted_once_after_crash_and_rerun(
    spark, tmp_path, crash_at_commit
):
    pings_df = make_df(
        spark,
        [
            make_ping("1", 86390),
            make_ping("2", 86395),
            make_ping("2", 86410),
            make_ping("1", 86700),
        ],
    )
    store_dir = str(tmp_path)
    encounter_tables.upsert_encounters(pings_df, store_dir, date(2023, 3, 1))
    with crash_at_commit(0):
        encounter_tables.upsert_encounters(pings_df, store_dir, date(2023, 3, 2))
    for day in (2, 2, 1):
        encounter_tables.upsert_encounters(pings_df, store_dir, date(2023, 3, day))
    expected = [
        (
            "1",
            "2",
            0.0,
            MARCH_START_TS + 86390,
            MARCH_START_TS + 86395,
            2,
            MARCH_START_TS + 86390,
            MARCH_START_TS + 86410,
        )
    ]
    assert_rows(
        Store(spark, store_dir).read(encounter_tables.PAIRS).drop("shard"), expected
    )


def crossing(
    mmsi_prefix: str, second: int, separation_deg: float = 0.0005
) -> list[dict]:
    lats_by_mmsi = {
        f"{mmsi_prefix} a": (55.18, 55.2),
        f"{mmsi_prefix} b": (55.22, 55.2 + separation_deg),
    }
    return [
        make_ping(mmsi, second + offset, lat)
        for mmsi, lats in lats_by_mmsi.items()
        for offset, lat in zip((-700, 0), lats)
    ]


def test_refresh_adds_updates_and_retracts_collisions(spark, tmp_path):
    initial_pings = (
        crossing("unchanged", 1000)
        + crossing("updated", 5000)
        + crossing("retracted", 9000)
    )
    new_pings = (
        crossing("added", 13000)
        + crossing("updated", 17000, 0.0001)
        + crossing("retracted", 21000, 0.01)
    )
    encounter_tables.refresh_collisions(make_df(spark, initial_pings), str(tmp_path))
    changes_df = encounter_tables.refresh_collisions(
        make_df(spark, initial_pings + new_pings), str(tmp_path)
    )
    change_kinds = ("unchanged", "updated", "retracted", "added")
    assert_rows(
        changes_df.select("mmsi_a", "change_kind"),
        [(f"{kind} a", kind) for kind in change_kinds],
    )
    stored_collisions = Store(spark, str(tmp_path)).read(encounter_tables.COLLISIONS)
    assert_rows(
        stored_collisions.select("collision_rank", "mmsi_a"),
        [(1, "updated a"), (2, "added a"), (3, "unchanged a")],
    )

    stored_collisions = as_tuples(stored_collisions)
    rerun_changes_df = encounter_tables.refresh_collisions(
        make_df(spark, initial_pings + new_pings), str(tmp_path)
    )
    assert_rows(rerun_changes_df.select("change_kind"), [("unchanged",)] * 3)
    assert_rows(
        Store(spark, str(tmp_path)).read(encounter_tables.COLLISIONS), stored_collisions
    )


def test_geojson_export_overwrites_output_and_writes_single_ping_as_point(
    spark, tmp_path
):
    for mmsi_prefix in ("earlier", "later"):
        reporting.export_geojson(
            CollisionSearch(make_df(spark, crossing(mmsi_prefix, 1000))), str(tmp_path)
        )
    lines = spark.read.text(f"{tmp_path}/{reporting.FEATURES_TABLE}").collect()
    geometry_by_mmsi = {
        feature["properties"]["mmsi"]: feature["geometry"]
        for feature in (json.loads(line.value) for line in lines)
    }
    assert len(lines) == 2 and geometry_by_mmsi["later a"] == {
        "type": "Point",
        "coordinates": [14.2, 55.2],
    }
