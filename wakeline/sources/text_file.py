"""Write a DataFrame of lines to a single ordered text file."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from wakeline.runtime import bounded_tasks, new_scratch_folder, temporary_scratch
from wakeline.sources.filesystem import StagingFolder, SharedPath
from wakeline.sources.store import RETIRED_DIR


def write_text_file(lines: DataFrame, path: str) -> None:
    """Write `line`, ordered by `line_no`, to a single UTF-8 file.

    Tasks format, sort and write range partitions in parallel; only concatenating the part files is serial. An existing
    file is replaced only once the new one is complete. If this application did not write it, it is archived in a
    sibling `_retired` directory.
    """
    spark = lines.sparkSession
    target = SharedPath(lines.sparkSession, path)
    writer = (
        lines.orderBy("line_no")
        .select("line")
        .write.options(maxRecordsPerFile=0, compression="none")
    )
    with temporary_scratch(spark):
        parts_dir = SharedPath(spark, new_scratch_folder(spark, "lines"))
        with bounded_tasks(lines):
            writer.text(str(parts_dir))
        part_files = sorted(parts_dir.names(), key=lambda name: int(name.split("-")[1]))
        staging = StagingFolder(target.parent, ".draft")
        try:
            (staging.path / target.name).fill_from(
                parts_dir / name for name in part_files
            )
            if target.exists():
                target.withdraw(
                    target.parent / f"{RETIRED_DIR}/{uuid.uuid4().hex}-{target.name}"
                )
            staging.publish(target.name, target)
        finally:
            staging.remove()
