"""Spark session setup, tuning settings and shared scratch space."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wakeline.sources.filesystem import SharedPath, input_bytes

CHECKPOINT_DIR = "spark.checkpoint.dir"

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One search generates more classes than the default codegen cache holds, so loads and batches would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # By default Spark starts one task per file just to list the files of a micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
    # The state of a large feed does not fit on the heap, and each micro-batch should checkpoint only its changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Scratch output is read only after the write has returned, so it needs no _SUCCESS marker.
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Shuffle data is less compact than the input files, and some steps replicate rows a few times.
_SHUFFLE_EXPANSION_FACTOR = 4
_SMALL_FILES_PER_TASK = 32

_application_folders: dict[str, str] = {}
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


@dataclass(frozen=True)
class Setting:
    """A session setting that tunes how work is partitioned without affecting search results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SLICE_SECONDS = Setting("spark.wakeline.sliceSeconds", 900)
BURST_ROWS = Setting("spark.wakeline.burstRows", 10_000)
CROWD_ROWS = Setting("spark.wakeline.crowdRows", 500)
TASK_ROWS = Setting("spark.wakeline.taskRows", 250_000)
TASK_BYTES = Setting("spark.wakeline.taskBytes", 16 << 20)
MEMBER_BYTES = Setting("spark.wakeline.memberBytes", 256 << 20)
TABLE_SHARDS = Setting("spark.wakeline.tableShards", 8)
COMPACTION_THRESHOLD = Setting("spark.wakeline.mergeAfter", 16)


def build_session(
    app_name: str = "wakeline", options: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with master and sizing from `spark-submit` or `options`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_SESSION_OPTIONS | (options or {})
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_partitions_for_bytes(spark: SparkSession, size_bytes: int) -> int:
    return max(
        get_shuffle_partitions(spark),
        math.ceil(size_bytes * _SHUFFLE_EXPANSION_FACTOR / TASK_BYTES.of(spark)),
    )


def estimate_partitions(*dfs: DataFrame) -> int:
    """Estimate a shuffle partition count from the input file sizes, with the session's setting as the minimum."""
    return _estimate_partitions_for_bytes(
        dfs[0].sparkSession, sum(map(input_bytes, dfs))
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by `keys`, scaling the partition count with the input size."""
    num_partitions = estimate_partitions(rows)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions > get_shuffle_partitions(rows.sparkSession)
        else rows.repartition(*keys)
    )


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def is_large(rows: DataFrame) -> bool:
    """Return whether the total size of the DataFrame's input files exceeds `TASK_BYTES`."""
    return input_bytes(rows) > TASK_BYTES.of(rows.sparkSession)


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized DataFrame fits a broadcast join, which avoids shuffling the other side."""
    return input_bytes(materialized_df) <= _get_conf_bytes(
        materialized_df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


@contextmanager
def bounded_tasks(rows: DataFrame) -> Iterator[None]:
    """Cap scan and shuffle partitions at about `TASK_BYTES` within this context, keeping any lower existing limits.

    By default, Spark coalesces a shuffle to one partition per core and never exceeds the session's partition count, so
    each task's sorts and hash tables would grow with the input.
    """
    spark = rows.sparkSession
    size_bytes = input_bytes(rows)
    task_bytes = TASK_BYTES.of(spark)
    limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.files.openCostInBytes": task_bytes // _SMALL_FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": task_bytes,
    }
    with ExitStack() as stack:
        if size_bytes > task_bytes:
            overrides = {
                key: min(limit, _get_conf_bytes(spark, key))
                for key, limit in limits.items()
            }
            overrides["spark.sql.shuffle.partitions"] = _estimate_partitions_for_bytes(
                spark, size_bytes
            )
            for key, value in overrides.items():
                stack.callback(spark.conf.set, key, spark.conf.get(key))
                spark.conf.set(key, value)
        yield


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakeline-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    root = _get_scratch_root(spark)
    if root not in _application_folders:
        _application_folders[root] = str(
            SharedPath(spark, root).folder_until_exit("wakeline")
        )
    return _application_folders[root]


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the cluster's shared checkpoint directory.

    The folder is deleted when the enclosing `temporary_scratch` exits or, outside one, when the application exits.
    """
    return f"{_temporary_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch folder and delete it on exit. Results must be written elsewhere before then."""
    with SharedPath(spark, _get_scratch_root(spark)).temporary_folder(
        "wakeline"
    ) as folder:
        token = _temporary_folder.set(str(folder))
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(
    rows: DataFrame, session: SparkSession | None = None, options: dict | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet in shared scratch space and read it back, optionally in another `session`.

    The copy survives executor loss and supports column pruning. It also gives Spark accurate size statistics, so a
    later join broadcasts it only if it is under the session's threshold. `options` are passed to the writer.
    """
    folder = new_scratch_folder(rows.sparkSession, "step")
    # Timestamps and coordinates have high cardinality, so dictionary encoding would only slow down the write.
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in rows.dtypes
        if dtype in ("double", "bigint")
    }
    with bounded_tasks(rows):
        rows.write.options(
            **_NO_SUCCESS_MARKER_OPTIONS, **encoding_options, **(options or {})
        ).parquet(folder)
    return (session or rows.sparkSession).read.schema(rows.schema).parquet(folder)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame if its input is large; otherwise return it unchanged.

    Shuffles deferred to the caller's action use the session's partition count regardless of their size.
    """
    return materialize(rows) if is_large(rows) else rows


def materialize_if_any(rows: DataFrame) -> DataFrame | None:
    """Materialize a DataFrame, or return None if it is empty. The emptiness check needs no extra Spark job."""
    spark = rows.sparkSession
    folder = new_scratch_folder(rows.sparkSession, "step")
    with bounded_tasks(rows):
        rows.withColumn("any", lit(1)).write.options(
            **_NO_SUCCESS_MARKER_OPTIONS
        ).parquet(folder, partitionBy="any")
    partition_path = SharedPath(spark, folder) / "any=1"
    return (
        spark.read.schema(rows.schema).parquet(str(partition_path))
        if partition_path.exists()
        else None
    )
