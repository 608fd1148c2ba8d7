from pathlib import Path

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, spark_partition_id

from tests.llm.corpus import documents, generate_text
from tests.support import make_df
from wakeline.llm.arrays import rebatch_by_key
from wakeline.llm.frames import (
    checkpoint_to_scratch,
    stores_result,
    with_exclusive_prefix_sum,
)
from wakeline.llm.sampling import sample_per_label, text_metadata_columns


@given(st.lists(st.integers(0, 9)), st.integers(1, 9), st.integers(1, 9))
def test_rebatching_preserves_rows_and_key_groups(
    keys, input_batch_size, target_batch_size
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        input_batch_size
    )
    output_batches = [
        table["key"].to_pylist()
        for table in rebatch_by_key(batches, "key", target_batch_size)
    ]
    assert sum(output_batches, []) == sorted(keys) and sum(
        len(set(batch)) for batch in output_batches
    ) == len(set(keys))


def test_prefix_sum_distributes_duplicate_rows_across_partitions(spark):
    df = checkpoint_to_scratch(
        make_df(spark, [(1, 2)] * 3000 + [(0, 5), (2, 1)], "place int, amount long")
    )
    totals_df = with_exclusive_prefix_sum(df, ["place"], "amount", "before")
    assert [row.before for row in totals_df.orderBy("place", "before").collect()] == [
        0,
        *range(5, 6006, 2),
    ]
    assert (
        max(
            row["count"]
            for row in totals_df.groupBy(spark_partition_id()).count().collect()
        )
        < 800
    )


def test_operator_cleans_up_intermediate_checkpoints(spark):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("_SUCCESS"))

    initial_checkpoints = list_checkpoints()
    result_df = stores_result(
        lambda df: checkpoint_to_scratch(checkpoint_to_scratch(df).filter("id < 3"))
    )(spark.range(9))
    assert result_df.count() == 3 and len(list_checkpoints() - initial_checkpoints) == 1


def test_sampling_respects_row_and_size_limits_and_uses_most_frequent_label(spark):
    rows = [(n, generate_text(n, 3), "many") for n in range(300)] + [
        (n, generate_text(n, 100), "long") for n in range(50)
    ]
    docs = documents(
        spark,
        [
            *rows,
            (1, "x", "rare"),
            (2, "x", "rare"),
            (3, "x", "wrong"),
            (4, "y" * 5000, "rare"),
        ],
    )
    sample_df = sample_per_label(
        docs,
        docs.select(*text_metadata_columns(), col("lang").alias("label")),
        20,
        3000,
    )
    sizes = {
        row[0]: row[1:]
        for row in sample_df.groupBy("label")
        .agg(count("*"), F.sum(length("text")))
        .collect()
    }
    assert set(sizes) == {"many", "long", "rare"}
    assert (
        sizes["many"][0] == 20
        and 2400 < sizes["long"][1] <= 3000
        and sizes["rare"] == (1, 1)
    )
