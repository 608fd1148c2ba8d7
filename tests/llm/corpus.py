"""Builders of small corpora. All texts here are made up for the tests from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po ve du ha jo".split(),
    "bb": "strö ach ber keit zung pf ich wer ßen grün und sch".split(),
    "cc": "да но ри ска вет ло чи жу ны ком пре тый".split(),
}
# Column names the operators use internally. Input columns with these names must pass through unchanged.
PASSTHROUGH_COLUMNS = "key start end text_hash count label component given found row day offset size _range a.b".split()


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[str | None | tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from texts (assigned ids from 0) or tuples of leading column values."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, records, DOCUMENT_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*PASSTHROUGH_COLUMNS, *result_columns)),
    )


def assert_passthrough_preserved(result_df: DataFrame) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert set(
        result_df.select([f"`{name}`" for name in PASSTHROUGH_COLUMNS]).first()
    ) == {"mine"}
