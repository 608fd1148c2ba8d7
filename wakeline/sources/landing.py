"""Export deliveries from a table to a landing folder for the file-based jobs to ingest."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index

from wakeline.sources.filesystem import SharedPath, resolve_arrow_filesystem


def land_files(
    deliveries: DataFrame, folder: str, id_column: str, content_column: str, suffix: str
) -> None:
    """Write each row's content to `<id><suffix>` from the executors. A file appears only once it is complete."""
    target = SharedPath(deliveries.sparkSession, folder)
    target.make_folder()
    uri = target.uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_arrow_filesystem(uri)
        for batch in batches:
            for file_id, content in zip(
                batch[id_column].to_pylist(), batch[content_column]
            ):
                staging_path = f"{path}/.draft-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(staging_path) as stream:
                    stream.write(content.as_py())
                filesystem.move(staging_path, f"{path}/{file_id}{suffix}")
            yield batch.select([id_column])

    files = deliveries.select(id_column, col(content_column).cast("binary"))
    files.mapInArrow(write_files, files.select(id_column).schema).write.format(
        "noop"
    ).mode("append").save()


def extract_delivery_id(path: Column) -> Column:
    """Extract the delivery ID from the path of a file written by `land_files`."""
    return substring_index(substring_index(path, "/", -1), ".", 1).cast("long")
