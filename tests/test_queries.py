"""Check each catalog query against a SQL or Python reference, using the sample tables plus edge-case rows."""

import csv
import io
import json
import zipfile
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward import write_edge_case_copy
from tests.support import as_tuples, assert_rows, assert_table, run_sql
from wakeline.plans import (
    detection,
    detection_sql,
    ingest,
    ingest_sql,
    inputs_sql,
    reports,
    reports_sql,
)
from wakeline.plans.catalog import QUERIES, get_reference_sql
from wakeline.sources.records import RECORD_HEADERS

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_copy(Path(data_root, "sf0.01"), folder)
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Yield a future per selected query. Queries run concurrently because they mostly wait on small inputs."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(get_reference_sql(QUERIES[name]), data_dir)
    assert expected.num_rows > 0
    assert_table(results[name].result(), expected)


def test_candidate_pairs_contain_each_match_exactly_once(spark, data_dir):
    candidates = as_tuples(detection.candidate_pairs(spark, data_dir))
    columns = "mmsi_a, ts_a, lat_a, lon_a, mmsi_b, ts_b, lat_b, lon_b, dist_m"
    matches = run_sql(f"{inputs_sql.SEARCH} SELECT {columns} FROM matches", data_dir)
    assert_rows([row for row in candidates if row[-1] <= 100], matches)
    assert len(set(candidates)) == len(candidates)


def test_geojson_features_match_reference_tracks(spark, data_dir):
    exported = reports.trajectory_geojson_export(spark, data_dir).collect()
    expected = {}
    for row in run_sql(reports_sql.GEOJSON_CONTENT, data_dir).to_pylist():
        points = row["points"]
        geometry = (
            {"type": "LineString", "coordinates": points}
            if points[1:]
            else {
                "type": "Point",
                "coordinates": points[0],
            }
        )
        properties = {"name": row["shown_name"]} | {
            key: row[key] for key in ("mmsi", "side", "collision_rank", "times")
        }
        feature = {"type": "Feature", "geometry": geometry, "properties": properties}
        expected[row["mmsi_a"], row["mmsi_b"], row["side"], len(points)] = feature
    assert len(exported) == len(expected)
    assert {row[:4]: json.loads(row.feature) for row in exported} == expected


def unzip(archive_id: int, content: bytes):
    """Yield the metadata (including status) and records of each archive member, using the standard library."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        yield {"archive_id": archive_id, "member_name": "", "status": "unreadable"}, []
        return
    for entry in archive.infolist():
        reader = csv.DictReader(io.StringIO(archive.read(entry).decode("utf-8-sig")))
        is_valid = set(RECORD_HEADERS.values()) <= set(reader.fieldnames or ())
        records = [
            {name: row[header] or None for name, header in RECORD_HEADERS.items()}
            for row in reader
            if is_valid
        ]
        status = "ok" if is_valid else "missing_columns" if entry.file_size else "empty"
        if not entry.is_dir():
            yield {
                "archive_id": archive_id,
                "member_name": entry.filename,
                "status": status,
            }, records


@pytest.fixture(scope="module")
def members(data_dir):
    archives = pq.read_table(f"{data_dir}/ais_archives.parquet").to_pylist()
    return [
        member
        for row in archives
        for member in unzip(row["archive_id"], row["zip_bytes"])
    ]


@pytest.fixture(scope="module")
def unzipped(members, tmp_path_factory):
    """Return a data folder holding the archive records as raw and typed tables for the reference SQL to read."""
    folder = tmp_path_factory.mktemp("unzipped")
    rows = [member | record for member, records in members for record in records]
    pq.write_table(pa.Table.from_pylist(rows), folder / "ais_reports.parquet")
    feed_columns = "* EXCLUDE (unix_ts), make_timestamp(unix_ts * 1000000) AS ts, ts AS received_at"
    pings = run_sql(
        f"SELECT {feed_columns} FROM ({ingest_sql.with_typed_fields('FROM ais_reports')})",
        folder,
    )
    pq.write_table(pings, folder / "ais_pings.parquet")
    return folder


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (ingest.zip_csv_scan, "SELECT * EXCLUDE (status) FROM ais_reports"),
        (ingest.archive_ingest_to_stage, ingest_sql.INGEST_PINGS),
        (ingest.rerun_after_crash, ingest_sql.PARQUET_STAGE_SCAN),
        (reports.archive_to_collision_report, detection_sql.RANKED_COLLISIONS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_archive_query_matches_sql_on_unzipped_records(
    spark, data_dir, unzipped, query, statement
):
    assert_table(query(spark, data_dir).toArrow(), run_sql(statement, unzipped))


def test_rerun_with_new_settings_leaves_no_stale_outputs(spark, data_dir, unzipped):
    distance_nm_sql = inputs_sql.distance("{}", "centre_{}", 3440.065)
    with_centre_sql = f"SELECT *, 55.225e0 AS centre_lat, 14.245e0 AS centre_lon FROM ({inputs_sql.VALID})"
    expected = []
    for run_no, radius_nm, limit_m, window_s in [(1, 50, 100, 600), (2, 25, 200, 300)]:
        pings_sql = f"FROM ({with_centre_sql}) WHERE {distance_nm_sql} <= {radius_nm}"
        statement = f"""{inputs_sql.search(pings_sql, limit_m)}
            SELECT {run_no}, staged.*, (SELECT 4 + 10 * count(*) FROM ranked),
                   (SELECT count(*) FROM tracks WHERE mmsi IN (mmsi_a, mmsi_b) AND abs(unix_ts - ts_a) <= {window_s})
                   + (mmsi_a IS NOT NULL)::INT, mmsi_a, mmsi_b
            FROM (SELECT count(*), count(DISTINCT mmsi), max({distance_nm_sql}) {pings_sql}) staged
            LEFT JOIN ranked ON collision_rank = 1"""
        expected += as_tuples(run_sql(statement, unzipped))
    assert_rows(reports.rerun_with_new_settings(spark, data_dir), expected)


def test_audit_covers_every_archive_member(spark, data_dir, members, unzipped):
    statement = f"""
        SELECT archive_id, member_name, count(*), count(*) FILTER ({inputs_sql.is_valid()}), min(unix_ts), max(unix_ts)
        FROM ({ingest_sql.with_typed_fields("FROM ais_reports")}) GROUP BY ALL"""
    stats_by_member = {
        row[:2]: row[2:] for row in as_tuples(run_sql(statement, unzipped))
    }
    member_rows = (tuple(member.values()) for member, _ in members)
    expected = [
        member + stats_by_member.get(member[:2], (0, 0, None, None))
        for member in member_rows
    ]
    assert_rows(ingest.archive_member_audit(spark, data_dir), expected)
