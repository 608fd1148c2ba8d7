"""Tests that task count scales with input size, keeping tasks bounded even with few shuffle partitions configured."""

from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    raise_error,
    rand,
    spark_partition_id,
    when,
)

from tests.support import MARCH_START_TS, make_ping
from wakeline.analytics.identity import build_identity_history
from wakeline.analytics.patterns import count_encounters_by_ship_type
from wakeline.analytics.traffic import build_density_rollup
from wakeline.config import KeepRules, Thresholds
from wakeline.jobs.encounter_tables import refresh_collisions
from wakeline.operators import tracks
from wakeline.operators.search import CollisionSearch
from wakeline.runtime import TASK_BYTES, materialize
from wakeline.sources.filesystem import SharedPath
from wakeline.sources.text_file import write_text_file

PING_COUNT = 20_000
NO_GEOFENCE_RULES = KeepRules(circle=None)


@pytest.fixture
def pings(spark, tune, tmp_path):
    """Pings of vessels sailing in pairs for ten minutes, stored as Parquet that exceeds the task size limit."""
    tune("spark.sql.shuffle.partitions", 1)
    tune("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    tune(TASK_BYTES, 100_000)
    vessel = floor(col("id") / 10)
    minute = col("id") % 10
    coords = {
        "lat": 55 + minute / 1e3 + rand(1) / 1e5,
        "lon": floor(vessel / 2) / 10 + rand(2) / 1e5,
    }
    ping_cols = {
        "mmsi": vessel.cast("string"),
        "unix_ts": MARCH_START_TS + 60 * minute,
        **coords,
        "sog": lit(4.0),
    }
    path = str(tmp_path / "the pings")
    spark.range(PING_COUNT, numPartitions=1).withColumns(ping_cols).drop(
        "id"
    ).write.parquet(path)
    return spark.read.parquet(path)


def rows_per_file(df):
    return [
        pq.read_metadata(unquote(urlparse(file).path)).num_rows
        for file in df.inputFiles()
    ]


def test_per_area_search_bounds_track_cleaning_task_size(pings):
    area_pings = pings.withColumn("area_id", explode(lit([1, 2])))
    sizes = rows_per_file(
        CollisionSearch(area_pings, scope=["area_id"], carry=()).tracks
    )
    assert sum(sizes) >= 2 * PING_COUNT and max(sizes) < PING_COUNT / 2


def test_jump_filter_bounds_task_size(pings):
    sizes = rows_per_file(tracks.clean_tracks(pings))
    assert sum(sizes) == PING_COUNT and max(sizes) < PING_COUNT / 3


def test_materialize_restores_session_config_on_failure(spark, pings):
    conf_keys = (
        "shuffle.partitions",
        "files.maxPartitionBytes",
        "adaptive.advisoryPartitionSizeInBytes",
    )
    original_values = [spark.conf.get(f"spark.sql.{key}") for key in conf_keys]
    with pytest.raises(Exception, match="made up for the test"):
        materialize(
            pings.select(
                raise_error("a failure made up for the test").cast("int").alias("never")
            )
        )
    assert [spark.conf.get(f"spark.sql.{key}") for key in conf_keys] == original_values


def rows_per_task(df):
    return (
        df.withColumn("task", spark_partition_id())
        .toPandas()
        .task.value_counts()
        .tolist()
    )


def test_numbered_steps_bounds_task_size(pings):
    steps = tracks.numbered_steps(pings)
    assert steps.count() == PING_COUNT and max(rows_per_file(steps)) < PING_COUNT / 3


@pytest.mark.parametrize("operator", [tracks.with_steps, tracks.distinct_in_slices])
def test_unmaterialized_window_operators_bound_task_size(pings, operator):
    sizes = rows_per_task(operator(pings))
    assert sum(sizes) == PING_COUNT and max(sizes) < PING_COUNT / 3


def test_name_change_detection_bounds_task_size(pings):
    named_pings = pings.withColumns(
        {"ship_name": col("unix_ts").cast("string"), "ship_type": lit("Cargo")}
    )
    sizes = rows_per_file(build_identity_history(named_pings))
    assert sum(sizes) == PING_COUNT and max(sizes) < PING_COUNT / 3


def test_ping_matching_and_encounter_selection_bound_task_size(pings):
    search = CollisionSearch(pings, carry=())
    match_sizes = rows_per_task(search.matches)
    encounter_sizes = rows_per_file(search.encounters)
    assert max(match_sizes) < sum(match_sizes) / 3
    assert sum(encounter_sizes) == PING_COUNT / 20 and max(encounter_sizes) < sum(
        encounter_sizes
    )


def with_moored_vessels(pings):
    """Make every tenth pair of vessels stationary."""
    return pings.withColumn(
        "lat", when(col("mmsi").cast("int") % 20 < 2, 55.0).otherwise(col("lat"))
    )


def max_partition_share(df, tune):
    """Return the fraction of rows in the largest partition, reading at most one file per task."""
    tune("spark.sql.files.openCostInBytes", "128m")
    sizes = rows_per_task(df)
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("broadcast_bytes", [20_000, -1])
def test_stationary_vessel_filter_bounds_task_size(pings, tune, broadcast_bytes):
    tune("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    cleaned = tracks.clean_tracks(with_moored_vessels(pings))
    assert (
        cleaned.count() == 0.9 * PING_COUNT
        and max_partition_share(cleaned, tune) < 1 / 3
    )


def with_valid_defaults(pings):
    defaults = make_ping("1", 0)
    return pings.withColumns(
        {name: lit(defaults[name]) for name in defaults if name not in pings.columns}
    )


def requires_shuffle(df, capsys):
    """Return whether the physical plan contains a shuffle, which would run as a single task in this session."""
    df.explain()
    return " Exchange " in capsys.readouterr().out


def test_encounter_counts_by_ship_type_are_materialized(pings, tune, capsys):
    feed = materialize(
        with_valid_defaults(pings).where(
            col("unix_ts").isin(MARCH_START_TS, MARCH_START_TS + 540)
        )
    )
    tune(TASK_BYTES, 8_000)
    counts_by_type = count_encounters_by_ship_type(feed, NO_GEOFENCE_RULES)
    assert [row.encounter_count for row in counts_by_type.collect()] == [
        PING_COUNT / 20
    ]
    assert not requires_shuffle(counts_by_type, capsys)


def test_density_rollup_bounds_task_size(pings, tune):
    rollup = build_density_rollup(with_valid_defaults(pings))
    total = rollup.where("grain = 'all'").first()
    assert (total.vessel_minutes, total.vessel_count) == (
        PING_COUNT,
        PING_COUNT / 10,
    ) and max_partition_share(rollup, tune) < 1 / 2


def test_identity_history_versioning_bounds_task_size(pings, tune):
    tune("spark.sql.autoBroadcastJoinThreshold", -1)
    history = build_identity_history(
        with_valid_defaults(pings.withColumn("ship_name", col("lat").cast("string")))
    )
    assert (
        history.where("valid_to = valid_from + 60").count() == 0.9 * PING_COUNT
        and max_partition_share(history, tune) < 1 / 3
    )


def test_skewed_mmsi_is_split_across_tasks_when_stationary_vessels_are_not_broadcast(
    spark, pings, tune
):
    tune("spark.sql.autoBroadcastJoinThreshold", -1)
    ping_cols = {
        "mmsi": lit("busy"),
        "unix_ts": MARCH_START_TS + 60 * col("id"),
        "lat": 50 + rand(3) / 100,
    }
    skewed_pings = (
        spark.range(2 * PING_COUNT)
        .withColumns({**ping_cols, "lon": rand(4) / 100, "sog": lit(4.0)})
        .drop("id")
    )
    feed = materialize(with_moored_vessels(pings).unionByName(skewed_pings))
    search = CollisionSearch(feed, Thresholds(bucket_offsets=(0, 1)), carry=())
    sizes = rows_per_file(search.thinned)
    assert sum(sizes) == 2.9 * PING_COUNT and max(sizes) < PING_COUNT


def test_encounter_classification_bounds_task_size(pings, tune):
    tune("spark.sql.autoBroadcastJoinThreshold", -1)
    search = CollisionSearch(pings, carry=())
    assert search.near_misses.count() + search.collisions.count() == PING_COUNT / 20
    assert max_partition_share(search.verdicts, tune) < 1 / 2


def test_large_report_is_sorted_in_bounded_range_partitions(
    spark, pings, tmp_path, monkeypatch
):
    lines = spark.range(PING_COUNT).select(
        (-col("id")).alias("line_no"), col("id").cast("string").alias("line")
    )
    sizes = []
    original_fill_from = SharedPath.fill_from

    def spy_fill_from(target, sources):
        part_files = list(sources)
        sizes.extend(part.length() for part in part_files)
        original_fill_from(target, part_files)

    monkeypatch.setattr(SharedPath, "fill_from", spy_fill_from)
    write_text_file(materialize(lines), str(tmp_path / "report.txt"))
    assert (tmp_path / "report.txt").read_text().split() == [
        str(number) for number in reversed(range(PING_COUNT))
    ]
    assert max(sizes) < sum(sizes) / 2


def test_collision_change_detection_bounds_task_size(pings, tune, tmp_path):
    initial_lon_offset = when(
        col("unix_ts") == MARCH_START_TS, col("mmsi").cast("int") % 2 / 100
    ).otherwise(0)
    converging_pings = pings.where(
        col("unix_ts").isin(MARCH_START_TS, MARCH_START_TS + 540)
    ).withColumn("lon", col("lon") + initial_lon_offset)
    feed = materialize(with_valid_defaults(converging_pings))
    store_path = str(tmp_path / "collisions")
    tune(TASK_BYTES, 50_000)
    refresh_collisions(feed, store_path, NO_GEOFENCE_RULES)
    changes = refresh_collisions(feed, store_path, NO_GEOFENCE_RULES)
    assert changes.where("change_kind = 'unchanged'").count() == PING_COUNT / 20
    assert max(rows_per_file(changes)) < PING_COUNT / 40
