"""Read raw text records from CSV files whose column order varies between files.

Spark's CSV reader applies one header to a whole scan. Here each line carries the `positions` of the required fields,
parsed from its own file's header, so any mix of layouts can be read in one pass.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    count,
    explode,
    explode_outer,
    get,
    lit,
    ltrim,
    rtrim,
    sequence,
    size,
    split,
    substring_index,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from wakeline.functions.evaluation import with_computed_once
from wakeline.functions.parsing import split_csv
from wakeline.operators.grouping import restore_copies
from wakeline.runtime import materialize, get_shuffle_partitions
from wakeline.sources.filesystem import resolve_arrow_filesystem

# Maps each required record column to its header in the feed's CSV files.
RECORD_HEADERS = {
    "mmsi": "MMSI",
    "ts_text": "# Timestamp",
    "lat_text": "Latitude",
    "lon_text": "Longitude",
    "sog_text": "SOG",
    "ship_name": "Name",
    "ship_type": "Ship type",
    "mobile_type": "Type of mobile",
    "nav_status": "Navigational status",
}

_LINES_PER_BLOCK = 10_000


def _strip_carriage_return(line: Column) -> Column:
    return rtrim(line, lit("\r"))


def parse_header_positions(header: Column) -> Column:
    """Return the 1-based position of each required field in a header line, or null if any is missing."""
    names = split_csv(ltrim(_strip_carriage_return(header), lit("\N{BYTE ORDER MARK}")))
    positions = transform(
        lit(list(RECORD_HEADERS.values())), lambda name: array_position(names, name)
    )
    return when(array_min(positions) > 0, positions.cast("array<int>"))


def parse_header_positions_from_text(text: Column) -> Column:
    """Apply `parse_header_positions` to the first line of a file's text."""
    return parse_header_positions(substring_index(text, "\n", 1))


def is_record() -> Column:
    """Return whether a `line` after the header is a record: it is non-empty and its file has valid `positions`."""
    return col("positions").isNotNull() & (_strip_carriage_return(col("line")) != "")


def parse_fields(lines: DataFrame) -> DataFrame:
    """Replace `line` and `positions` with the record columns. Missing fields are null and extra fields are ignored."""
    fields = {
        name: try_element_at("_fields", get("positions", index))
        for index, name in enumerate(RECORD_HEADERS)
    }
    tokenized = lines.withColumn(
        "_fields", split_csv(_strip_carriage_return(col("line")))
    )
    parsed = with_computed_once(tokenized, fields).drop("_fields", "line", "positions")
    return parsed.withColumns(
        {name: when(col(name) != "", col(name)) for name in fields}
    )


def parse_text_records(files: DataFrame, text_column: str = "csv_text") -> DataFrame:
    """Parse records from a column of CSV file contents, keeping each file's other columns.

    Parsing costs far more than shuffling text, so lines are repartitioned in blocks to parallelize large files.
    """
    with_lines = files.withColumns(
        {
            "positions": parse_header_positions_from_text(col(text_column)),
            text_column: split(text_column, "\n"),
        }
    )
    block_starts = sequence(lit(1), size(text_column), lit(_LINES_PER_BLOCK))
    line_slices = transform(
        block_starts, lambda start: F.slice(text_column, start + 1, _LINES_PER_BLOCK)
    )
    blocks = with_lines.withColumn(text_column, explode_outer(line_slices)).repartition(
        get_shuffle_partitions(files.sparkSession)
    )
    return parse_fields(
        blocks.withColumn("line", explode(text_column))
        .drop(text_column)
        .filter(is_record())
    )


def _file_metadata_columns() -> list[Column]:
    fields = {
        "file": "file_path",
        "modified_at": "file_modification_time",
        "size": "file_size",
    }
    return [col(f"_metadata.{field}").alias(name) for name, field in fields.items()]


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List each `file` at a path, folder or glob with its `modified_at` and `size`, without reading its content."""
    return (
        spark.read.format("binaryFile").load(location).select(*_file_metadata_columns())
    )


def read_file_lines(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    """Read every `line` of the files at a location, with the `list_files` metadata columns. Large files are split."""
    return (
        reader.option("lineSep", "\n")
        .text(location)
        .select(*_file_metadata_columns(), col("value").alias("line"))
    )


def _with_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_header(uri: str) -> str:
        filesystem, path = resolve_arrow_filesystem(uri)
        with io.BufferedReader(filesystem.open_input_stream(path)) as stream:
            return stream.readline().decode("utf-8-sig", "replace").rstrip("\r\n")

    for batch in batches:
        yield batch.append_column(
            "header", pa.array(map(read_header, batch["file"].to_pylist()), pa.string())
        )


def parse_file_records(
    lines: DataFrame, files: DataFrame, repeated_headers: bool = True
) -> DataFrame:
    """Parse records from `read_file_lines` output for the given distinct files, dropping one header line per file.

    Lines have no line numbers, so repeated headers are recovered by a second scan that counts them. They have no valid
    timestamp, so callers that need only valid pings can skip that scan with `repeated_headers=False`.
    """
    # Opening a file is slow on an object store, so even a short file list is distributed across the cluster.
    file_uris = files.select("file").repartition(
        files.sparkSession.sparkContext.defaultParallelism, "file"
    )
    headers = file_uris.mapInArrow(_with_headers, "file string, header string")
    layouts = materialize(
        headers.withColumn("positions", parse_header_positions(col("header"))).hint(
            "rebalance"
        )
    )
    with_layout = lines.join(layouts, "file")
    is_header = _strip_carriage_return(col("line")) == col("header")
    data_lines = with_layout.filter(~is_header).select("file", "positions", "line")
    if repeated_headers:
        header_groups = with_layout.filter(is_header).groupBy(
            "file", "positions", col("header").alias("line")
        )
        duplicate_headers = materialize(
            header_groups.agg((count("*") - 1).alias("copies")).filter("copies > 0")
        )
        data_lines = data_lines.union(restore_copies(duplicate_headers))
    return parse_fields(data_lines.filter(is_record()))


def read_csv_records(spark: SparkSession, location: str) -> DataFrame:
    """Read records and their source `file` from a CSV file, folder or glob, skipping files missing required headers."""
    return parse_file_records(
        read_file_lines(spark.read, location), list_files(spark, location)
    )
