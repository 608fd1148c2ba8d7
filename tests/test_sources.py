"""Test the ZIP and CSV readers on synthetic files, many of them deliberately corrupt or malformed."""

import gzip
import io
import zipfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    count_if,
    lit,
    spark_partition_id,
)

from tests.support import CSV_HEADER, assert_rows, make_csv_line, make_df, zip_bytes
from wakeline.analytics.audits import audit_members
from wakeline.runtime import MEMBER_BYTES
from wakeline.sources.archives import (
    list_members,
    read_member_records,
    read_archive_records,
)
from wakeline.sources.filesystem import SharedPath
from wakeline.sources.landing import land_files
from wakeline.sources.records import (
    RECORD_HEADERS,
    read_csv_records,
    parse_text_records,
)
from wakeline.sources.text_file import write_text_file

REORDERED_HEADER = 'Name,Unused,"MMSI",Navigational status,Type of mobile,Ship type,SOG,Longitude,Latitude,# Timestamp'
FILES = {
    "plain.csv": f"{CSV_HEADER}\nt1,1,la,lo,s,n,k,m,v\n\nt2,2\nt3,3,,,,,,,,surplus,more\n \n",
    "other.txt": f'\N{BYTE ORDER MARK}{REORDERED_HEADER}\r\n"Å, ""B""","x,y", 4 ,v,m,"",s,lo,la,t4\r\n\r\n,,5,,,,,,,t5',
    "only header.csv": CSV_HEADER,
    "joined.csv": f"\N{BYTE ORDER MARK}{CSV_HEADER}\n{CSV_HEADER}\r\nt8,8\n{CSV_HEADER}",
    "lacks a column.csv": f"{CSV_HEADER.replace('SOG', 'sog')}\n{make_csv_line('6')}\n",
    "late header.csv": f"\n{CSV_HEADER}\n{make_csv_line('7')}\n",
    "empty.csv": "",
}
NULL_FIELDS = (None,) * 7
RECORDS = [
    ("1", "t1", "la", "lo", "s", "n", "k", "m", "v"),
    ("2", "t2", *NULL_FIELDS),
    ("3", "t3", *NULL_FIELDS),
    (None, " ", *NULL_FIELDS),
    (" 4 ", "t4", "la", "lo", "s", 'Å, "B"', None, "m", "v"),
    ("5", "t5", *NULL_FIELDS),
    ("8", "t8", *NULL_FIELDS),
    *[tuple(RECORD_HEADERS.values())] * 2,
]


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "odd name ø 100%"
    path.mkdir()
    return path


def test_each_archive_member_is_parsed_with_its_own_header(spark, folder):
    (folder / "a b.zip").write_bytes(
        zip_bytes({"day/": ""} | {f"day/{name}": text for name, text in FILES.items()})
    )
    assert_rows(
        read_archive_records(spark, str(folder)).select(*RECORD_HEADERS), RECORDS
    )


def test_each_csv_file_is_parsed_with_its_own_header_across_splits(spark, folder, tune):
    tune("spark.sql.files.maxPartitionBytes", 64)
    for name, text in FILES.items():
        (folder / name).write_bytes(text.encode())
        (folder / f"{name}.gz").write_bytes(gzip.compress(text.encode()))
    assert_rows(
        read_csv_records(spark, str(folder)).select(*RECORD_HEADERS), RECORDS * 2
    )


def test_csv_text_column_yields_same_records_as_files(spark):
    assert_rows(
        parse_text_records(make_df(spark, zip(FILES.values()), "csv_text string")),
        RECORDS,
    )


@pytest.mark.parametrize("count", [39_999, 40_000, 40_001])
def test_large_csv_text_is_parsed_in_parallel_without_data_loss(spark, count):
    text = "\n".join([CSV_HEADER, *(f",{mmsi}" for mmsi in range(count))])
    df = parse_text_records(make_df(spark, [(text,)], "csv_text string")).withColumn(
        "task", spark_partition_id()
    )
    num_rows, num_mmsis, num_tasks = df.agg(
        F.count("*"), count_distinct("mmsi"), count_distinct("task")
    ).first()
    assert num_rows == num_mmsis == count and num_tasks == 4 + (count > 40_000)


def test_empty_folder_yields_no_records(spark, folder):
    assert read_archive_records(spark, str(folder)).isEmpty()
    assert read_csv_records(spark, str(folder)).isEmpty()


def test_audit_reports_corruption_without_affecting_valid_members(spark, folder):
    text = f"{CSV_HEADER}\n{make_csv_line('1')}\n{CSV_HEADER}\n{make_csv_line('2', '01/03/2023 00:00:09', lat=0)}\n"
    valid_zip = zip_bytes(
        {
            "good.csv": text,
            "rotten.csv": text + "intact",
            "empty.csv": "",
            "log.txt": "hello",
        },
        zipfile.ZIP_STORED,
    )
    archives = {
        "mixed": valid_zip.replace(b"intact", b"broken"),
        "cut off": valid_zip[:-30],
        "no zip": b"try again",
        "no bytes": b"",
        "no members": zip_bytes({}),
    }
    for method in (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA):
        compressed = zip_bytes({"garbled.csv": text}, method)
        archives[f"method {method}"] = compressed[:60] + b"\xff" * 20 + compressed[80:]
    for name, content in archives.items():
        (folder / f"{name}.zip").write_bytes(content)

    audit_df = audit_members(list_members(spark, str(folder)))
    assert_rows(
        audit_df.select(
            "member_name",
            "status",
            "record_count",
            "valid_count",
            col("last_ts") - col("first_ts"),
        ),
        [
            ("good.csv", "ok", 3, 1, 9),
            ("rotten.csv", "unreadable", 0, 0, None),
            ("empty.csv", "empty", 0, 0, None),
            ("log.txt", "missing_columns", 0, 0, None),
            *[("", "unreadable", 0, 0, None)] * 3,
            *[("garbled.csv", "unreadable", 0, 0, None)] * 3,
        ],
    )


def test_storage_error_fails_job_instead_of_marking_archive_corrupt(spark, folder):
    (folder / "a.zip").write_bytes(zip_bytes(FILES))
    members_df = list_members(spark, str(folder)).withColumn(
        "archive", concat("archive", lit(".elsewhere"))
    )
    with pytest.raises(PythonException, match="StorageError"):
        read_member_records(members_df).count()


def test_large_archive_member_is_parsed_in_parallel_without_data_loss(
    spark, folder, tune
):
    tune(MEMBER_BYTES, 1 << 20)
    tune("spark.sql.files.maxPartitionBytes", 1 << 18)
    count = 200_000
    buffer = io.StringIO()
    print(
        CSV_HEADER,
        *(make_csv_line(str(mmsi), name="ØØØ") for mmsi in range(count)),
        sep="\n",
        file=buffer,
    )
    (folder / "big.zip").write_bytes(
        zip_bytes({"big.csv": buffer.getvalue(), "small.csv": FILES["only header.csv"]})
    )
    valid_zip = zip_bytes(
        {"rotten at its end.csv": buffer.getvalue() + "intact"}, zipfile.ZIP_STORED
    )
    (folder / "rotten.zip").write_bytes(valid_zip.replace(b"intact", b"broken"))
    df = read_archive_records(spark, str(folder)).withColumn(
        "task", spark_partition_id()
    )
    num_rows, num_mmsis, num_name_matches, num_tasks = df.agg(
        F.count("*"),
        count_distinct("mmsi"),
        count_if(col("ship_name") == "ØØØ"),
        count_distinct("task"),
    ).first()
    assert (num_rows, num_mmsis, num_name_matches) == (
        count,
        count,
        count,
    ) and num_tasks > 1


def test_land_files_preserves_exact_bytes(spark, folder):
    texts = dict(enumerate(FILES.values(), -1))
    land_files(
        make_df(spark, texts.items(), "file_id bigint, csv_text string"),
        str(folder),
        "file_id",
        "csv_text",
        ".csv",
    )
    assert {
        int(path.stem): path.read_bytes().decode() for path in folder.iterdir()
    } == texts


def test_write_text_file_preserves_order_across_partitions_and_overwrites_longer_file(
    spark, folder, tune
):
    tune("spark.sql.adaptive.coalescePartitions.enabled", False)
    for count in (500, 20):
        lines = [(line_no, f"{line_no}°" * (line_no % 3)) for line_no in range(count)]
        write_text_file(
            make_df(spark, reversed(lines), "line_no bigint, line string"),
            str(folder / "out.txt"),
        )
        assert (folder / "out.txt").read_bytes().decode() == "".join(
            f"{line}\n" for _, line in lines
        )
    assert [file.name for file in folder.rglob("[!.]*")] == ["out.txt"]


def test_externally_modified_file_survives_failed_write_and_is_backed_up_on_overwrite(
    spark, folder, monkeypatch
):
    lines_df = make_df(spark, [(1, "new")], "line_no bigint, line string")
    path = folder / "out.txt"
    original_fill = SharedPath.fill_from
    write_text_file(lines_df, str(path))
    path.write_text("edited by hand")

    def failing_fill(target, sources):
        original_fill(target, [])
        raise ConnectionError("a failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SharedPath, "fill_from", failing_fill)
        write_text_file(lines_df, str(path))
    assert path.read_text() == "edited by hand"
    write_text_file(lines_df, str(path))
    assert [
        file.read_text() for file in (path, *folder.glob("_retired/*-out.txt"))
    ] == ["new\n", "edited by hand"]
