from collections import Counter

import pytest
from pyspark.sql.functions import concat, is_valid_utf8, lit

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.llm.test_toxicity import LABEL_SCHEMA, example
from tests.support import assert_rows, make_df

ITEM = generate_text("item", 25)
PASSAGE = generate_text("passage", 60, "bb")
LONG = generate_text("long", 20_000)
INJECTED_DOCS = [
    (1000, LONG),
    (1001, f"{LONG} more"),
    (1002, f"first\n{PASSAGE}\n{generate_text('a', 90)}"),
    (1003, f"{generate_text('b', 90)} {PASSAGE}"),
    (1004, PASSAGE),
    (1005, f"{generate_text('c', 50)} {ITEM}"),
    *[(1006, generate_text("d", 70))] * 2,
    (None, generate_text("e", 70)),
    (1007, None),
    (1008, ""),
]


def write_tables(docs, output_dir):
    spark = docs.sparkSession
    docs.write.parquet(f"{output_dir}/documents.parquet")
    make_df(
        spark, [(n, int(n % 4 == 0)) for n in range(200)], LABEL_SCHEMA
    ).write.parquet(f"{output_dir}/labels.parquet")
    make_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    base_rows = [
        (n, example(n), "aa", f"source{n % 3}", len(example(n))) for n in range(300)
    ]
    return write_tables(
        documents(spark, base_rows + INJECTED_DOCS), tmp_path_factory.mktemp("corpus")
    )


@pytest.fixture(scope="module")
def outputs(spark, data_dir):
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in STAGES:
        docs = with_conflicting_columns(stage_dfs[-1], "score", "taken", "kept_text")
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    return stage_dfs


def test_each_stage_drops_only_expected_documents(outputs):
    dropped_ids_by_stage = [list(range(0, 300, 4)), [1001, 1006, 1008], [1004], [1005]]
    for input_df, output_df, expected in zip(
        outputs, outputs[1:], dropped_ids_by_stage
    ):
        assert (
            output_df.dtypes == input_df.dtypes
            and output_df.count() == input_df.count() - len(expected)
        )
        assert_rows(
            input_df.select("doc_id").exceptAll(output_df.select("doc_id")),
            zip(expected),
        )


def test_removes_only_the_duplicate_passage(outputs):
    changed_df = outputs[4].exceptAll(outputs[0]).select("doc_id", "text", "n_chars")
    expected_texts = {
        1002: f"first\n{generate_text('a', 90)}",
        1003: generate_text("b", 90),
    }
    assert_rows(
        changed_df,
        [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()],
    )


def test_mix_upsamples_retained_words_by_50_percent(outputs):
    retained_word_count, mixed_word_count = (
        sum(len((row.text or "").split()) for row in df.collect())
        for df in outputs[-2:]
    )
    assert (
        mixed_word_count == pytest.approx(1.5 * retained_word_count, rel=0.005)
        and outputs[-1].columns[:5] == DOCUMENT_COLUMNS
    )


def test_end_to_end_run_matches_stage_by_stage_output(spark, data_dir, outputs):
    assert_rows(corpus_pipeline.run(spark, data_dir), outputs[-1])


@pytest.mark.parametrize(
    ("stage", "repeats_left"), list(zip(dict(STAGES), [2, 1, 0, 2, None]))
)
def test_each_stage_handles_nulls_and_duplicates_in_isolation(
    spark, data_dir, stage, repeats_left
):
    docs = documents(
        spark,
        [
            (None, None),
            (None, generate_text("f", 40)),
            *[(2000, generate_text("g", 40), "aa", "known", None)] * 2,
        ],
    )
    rows = dict(STAGES)[stage](spark, docs, data_dir).collect()
    if stage == "source_mixing":
        assert [
            sum(row.taken for row in rows if row.doc_id == doc_id)
            for doc_id in (2000, None)
        ] == [135, 45]
    else:
        assert Counter(row.doc_id for row in rows) == Counter(
            {None: 2, 2000: repeats_left}
        )


def test_invalid_utf8_passes_through(spark, tmp_path):
    # Deliberately append a byte that makes the text invalid UTF-8.
    invalid_text = concat("text", lit(b" \xff").cast("string"))
    docs = documents(spark, map(example, range(40))).withColumn("text", invalid_text)
    mixed_df = corpus_pipeline.run(spark, write_tables(docs, tmp_path))
    assert not mixed_df.filter(~is_valid_utf8("text")).isEmpty()


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(documents(spark, []), tmp_path)
        ).collect()
        == []
    )
