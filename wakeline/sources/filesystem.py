"""File system operations that Spark's readers and writers do not provide.

The driver uses the Hadoop FileSystem API, as Spark does. Python workers have no JVM access and use Arrow file systems,
which cover local and mounted paths, HDFS and the common object stores.

Only files and folders created by the running application are ever deleted. Ownership is tracked in memory, so no
argument, setting or stored list can cause anything else to be deleted.
"""

from __future__ import annotations

import copy
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote, unquote

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

_COPY_BUFFER_BYTES = 1 << 20
_FILES_MEASURED = 32

# Path -> (modification time, size) for each live file this application wrote, to detect files replaced since.
_own_files: dict[str, tuple[int, int]] = {}


def resolve_arrow_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    ascii_uri = quote(uri, safe=string.punctuation)
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", ascii_uri))


def list_file_uris(spark: SparkSession, location: str) -> DataFrame:
    """List the URI of each `file` at a path, folder or glob, including the empty files that a scan skips.

    The DataFrame is built from Spark's file listing in the JVM, so the URIs never pass through Python.
    """
    jvm = spark._jvm
    input_files = spark.read.format("binaryFile").load(location)._jdf.inputFiles()
    uris = jvm.scala.Predef.genericWrapArray(input_files).toSeq()
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(spark._jsparkSession.createDataset(uris, encoder), spark).toDF(
        "file"
    )


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files, using an evenly spaced sample when there are many."""
    files = sorted(rows.inputFiles())
    sampled_files = files[:: len(files) // _FILES_MEASURED + 1]
    sizes = [
        SharedPath(rows.sparkSession, unquote(file)).length() for file in sampled_files
    ]
    return sum(sizes) * len(files) // max(len(sizes), 1)


class SharedPath:
    """A file or folder on any file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_of = self._hadoop.fs.Path
        unqualified = self._path_of(str(path))
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def _at(self, text: str) -> SharedPath:
        other = copy.copy(self)
        other._path, other._text = self._path_of(text), text
        return other

    def __truediv__(self, name: str) -> SharedPath:
        return self._at(f"{self._text.rstrip('/')}/{name}")

    @property
    def parent(self) -> SharedPath:
        return self._at(self._path.getParent().toString())

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def length(self) -> int:
        """Return the file size in bytes, or 0 if the file does not exist."""
        return self._fs.getFileStatus(self._path).getLen() if self.exists() else 0

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def _new_folder(self, prefix: str) -> SharedPath:
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[SharedPath]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        staging = StagingFolder(self, prefix)
        try:
            yield staging.path
        finally:
            staging.remove()

    def folder_until_exit(self, prefix: str) -> SharedPath:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._new_folder(prefix)
        self._fs.deleteOnExit(folder._path)
        return folder

    def names(self) -> list[str]:
        """Return the sorted names of this folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(self._path))
        names = (entries[index].getName() for index in range(len(entries)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create this file with the given text, failing if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def fill_from(self, sources: Iterable[SharedPath]) -> None:
        """Create this file by concatenating `sources`, streaming them rather than loading them into memory."""
        with closing(self._fs.create(self._path, False)) as target:
            for source in sources:
                with closing(source._fs.open(source._path)) as stream:
                    self._hadoop.io.IOUtils.copyBytes(
                        stream, target, _COPY_BUFFER_BYTES
                    )

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def _stamp(self) -> tuple[int, int]:
        status = self._fs.getFileStatus(self._path)
        return status.getModificationTime(), status.getLen()

    def withdraw(self, backup_path: SharedPath) -> None:
        """Delete this file if this application published it; otherwise move it to `backup_path`."""
        if _own_files.pop(self._text, None) == self._stamp():
            self._fs.delete(self._path, False)
        else:
            self.move_to(backup_path)


class StagingFolder:
    """A new, uniquely named folder where files are written before being moved to their final paths."""

    def __init__(self, parent: SharedPath, prefix: str) -> None:
        self.path = parent._new_folder(prefix)

    def publish(self, name: str, target: SharedPath) -> None:
        """Move a staged file to `target`, so that readers never see a partial file."""
        (self.path / name).move_to(target)
        _own_files[str(target)] = target._stamp()

    def remove(self) -> None:
        self.path._fs.delete(self.path._path, True)
