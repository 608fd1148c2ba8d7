"""DataFrame helpers shared by the corpus operators: checkpointing, document keys and size-bounded broadcasts."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import wraps
from itertools import accumulate
from typing import Concatenate

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from wakeline.runtime import (
    new_scratch_folder,
    get_shuffle_partitions,
    temporary_scratch,
)

type Operator[**P] = Callable[Concatenate[DataFrame, P], DataFrame]

DOC_KEY = ("doc_id", "text_hash")

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: the executor and its Python worker hold several copies of each batch of full texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Dictionary encoding does not shrink hashes or text. Small row groups keep large checkpoints splittable.
_STEP_FORMAT = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}


@contextmanager
def _override_step_settings(spark: SparkSession) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in _STEP_SETTINGS.items():
            if (previous := spark.conf.get(key)) != value:
                stack.callback(spark.conf.set, key, previous)
                spark.conf.set(key, value)
        yield


def _append(rows: DataFrame, folder: str) -> DataFrame:
    with _override_step_settings(rows.sparkSession):
        rows.write.mode("append").options(**_STEP_FORMAT).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def checkpoint_to_scratch(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage, clean up its shuffle files, and read it back.

    The checkpoint survives executor loss. Spark also knows its size and can split skewed keys when joining with it,
    which it cannot do when joining directly with an aggregate.
    """
    return _append(rows, new_scratch_folder(rows.sparkSession, "step"))


def checkpoint_and_union(
    spark: SparkSession, parts: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union any number of DataFrames, checkpointing each one before requesting the next."""
    folder = new_scratch_folder(spark, "parts")
    union_df = spark.createDataFrame([], schema)
    for part in parts:
        union_df = _append(part, folder)
    return union_df


def stores_result[**P](operator: Operator[P]) -> Operator[P]:
    """Decorate an operator to checkpoint its result and delete its intermediate checkpoints."""

    @wraps(operator)
    def wrapper(rows: DataFrame, /, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        folder = new_scratch_folder(rows.sparkSession, "result")
        with temporary_scratch(rows.sparkSession):
            return _append(operator(rows, *args, **kwargs), folder)

    return wrapper


def doc_key() -> list[Column]:
    """Return the `DOC_KEY` columns. Rows with the same id and text have the same key."""
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        _text_hash(col("text")).alias("text_hash"),
    ]


def _text_hash(text: Column) -> Column:
    return xxhash64(text.cast("string"))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def sanitize_utf8(column: str = "text") -> Column:
    """Convert invalid UTF-8, which Spark allows, to replacement characters so Python can decode the column."""
    return make_valid_utf8(col(column).cast("string")).alias(column)


def join_results(
    rows: DataFrame,
    results_df: DataFrame,
    on: Sequence[str] = DOC_KEY,
    how: str = "left",
) -> DataFrame:
    """Join results to the input rows with null-safe equality, regardless of the input's other column names.

    The join key `text_hash` is computed from the input's `text`. Columns of `results_df` replace input columns of the
    same name.
    """
    result_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in results_df.columns if name not in on]
    )
    left_keys = {
        name: (
            _text_hash(col("given.text"))
            if name == "text_hash"
            else col(f"given.{name}")
        )
        for name in on
    }
    conditions = [
        value.eqNullSafe(col(f"found.{name}")) for name, value in left_keys.items()
    ]
    joined_df = (
        rows.drop(*result_cols)
        .alias("given")
        .join(results_df.alias("found"), conditions, how)
    )
    return joined_df.select("given.*", *(f"found.{name}" for name in result_cols))


def deduplicate_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one row per key, choosing the row whose JSON representation sorts first.

    `keys` must hold the key of every row in `docs`, and nothing else.
    """
    duplicate_keys = checkpoint_to_scratch(
        keys.groupBy(*keys.columns).count().filter(col("count") > 1).drop("count")
    )
    if duplicate_keys.isEmpty():
        return docs
    key_cols = [
        _text_hash(col("text")) if name == "text_hash" else name
        for name in keys.columns
    ]
    min_row = min_by(struct("*"), to_json(struct("*"))).alias("row")
    deduped_df = (
        join_results(docs, duplicate_keys, keys.columns, "semi")
        .groupBy(*key_cols)
        .agg(min_row)
        .select("row.*")
    )
    return join_results(docs, duplicate_keys, keys.columns, "anti").union(deduped_df)


def with_exclusive_prefix_sum(
    rows: DataFrame, order: Sequence[str | Column], value_col: str, name: str
) -> DataFrame:
    """Add the sum of `value_col` over all preceding rows of a materialized DataFrame.

    Only one sum per range partition is collected to the driver.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    ranged_df = rows.withColumn(
        "_tie", monotonically_increasing_id()
    ).repartitionByRange(num_partitions, *order, "_tie")
    checkpoint_df = checkpoint_to_scratch(
        ranged_df.withColumn("_range", spark_partition_id())
    )
    partition_sums = dict(
        checkpoint_df.groupBy("_range").agg(F.sum(value_col)).collect()
    )
    offsets = accumulate(
        (
            partition_sums.get(index, 0)
            for index in range(max(partition_sums, default=0))
        ),
        initial=0,
    )
    partition_offset = from_json(lit(str(list(offsets))), "array<bigint>")[
        col("_range")
    ]
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order, "_tie")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        partition_offset + F.sum(value_col).over(running_window) - col(value_col)
    )
    return checkpoint_df.repartitionById(num_partitions, "_range").select(
        *rows.columns, prefix_sum.alias(name)
    )


def iter_row_blocks(
    rows: DataFrame, size: Callable[[Row], int], target_size: int
) -> Iterator[list[Row]]:
    """Stream rows to the driver in blocks, yielding each block once its total size reaches `target_size`."""
    block, block_size = [], 0
    for row in rows.toLocalIterator():
        block.append(row)
        if (block_size := block_size + size(row)) >= target_size:
            yield block
            block, block_size = [], 0
    if block:
        yield block


def broadcast_object[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size along with its class. Return a function that tasks call to load a copy."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)
