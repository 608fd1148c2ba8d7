import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_passthrough_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df
from wakeline.llm.mixing import (
    capped_targets,
    mixed_texts,
    plan_mix,
    shard_quotas,
    compute_document_sizes,
)
from wakeline.llm.recipe import standard_mix

WEIGHTS_SCHEMA = "source string, weight double"


def test_excess_is_redistributed_until_targets_are_within_caps(spark):
    rows = [
        ("a", 3.0, 10),
        ("b", 1.0, 1000),
        ("c", 2.0, 250),
        ("d", 1.0, 0),
        ("e", 0.0, 50),
    ]
    sources_df = make_df(spark, rows, f"{WEIGHTS_SCHEMA}, source_size long")
    for budget, targets in [
        (900, [20.0, 380.0, 500.0, 0.0, 0.0]),
        (9000, [20.0, 2000.0, 500.0, 0.0, 0.0]),
    ]:
        assert_rows(
            capped_targets(sources_df, budget, 2).select("source", "target"),
            zip("abcde", targets),
        )


def test_quotas_match_sequential_sainte_lague_allocation(spark):
    targets = {1: 53.0, 2: 24.0, 3: 24.0, 4: 8.0, 5: 90.0}
    capacity = {1: 99, 2: 99, 3: 99, 4: 99, 5: 7}
    allocated, expected = Counter(), Counter()
    for block_idx in range(60):
        selected_source = max(
            (n for n in targets if allocated[n] < capacity[n]),
            key=lambda n: targets[n] / (2 * allocated[n] + 1),
        )
        allocated[selected_source] += 1
        expected[block_idx // 16, selected_source] += 1
    candidate_blocks = [
        (source_no, target, source_block_idx)
        for source_no, target in targets.items()
        for source_block_idx in range(capacity[source_no])
    ]
    quotas_df = shard_quotas(
        make_df(spark, candidate_blocks, "source_no long, target double, turn long"),
        60,
        16,
    )
    assert_rows(
        quotas_df.select("shard", "source_no", "quota"),
        [(*key, count) for key, count in expected.items()],
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    sources = ["big"] * 5 + ["other", "other", "unweighted", None]
    texts = [
        generate_text(i, rng.randint(1, 300)).replace(" ", "\n ", 3) for i in range(400)
    ]
    rows = [
        (doc_id, text, "aa", rng.choice(sources)) for doc_id, text in enumerate(texts)
    ]
    edge_case_rows = [
        (None, generate_text(1, 2500), "aa", "small"),
        (500, None, "aa", "big"),
        (501, "", "aa", "wordless"),
    ]
    duplicate_row = (502, generate_text(2, 90), "aa", "small")
    long_row = (503, generate_text(3, 40_000), "aa", "big")
    return documents(spark, [*rows, *edge_case_rows, *[duplicate_row] * 3, long_row])


def build_mix_plan(docs, seed=1):
    weights = [
        ("big", 1.0),
        ("other", 0.25),
        ("other", 0.25),
        ("small", 9.0),
        (None, 0.1),
        ("wordless", 1.0),
    ]
    weights_df = make_df(
        docs.sparkSession,
        [*weights, ("unweighted", float("nan")), ("absent", 5.0)],
        WEIGHTS_SCHEMA,
    )
    return plan_mix(
        compute_document_sizes(docs),
        weights_df,
        budget_ratio=0.7,
        max_passes=2,
        shard_blocks=500,
        seed=seed,
    )


@pytest.fixture(scope="module")
def mix(corpus):
    return build_mix_plan(with_conflicting_columns(corpus, "taken", "target"))


def test_sources_meet_targets_and_repeat_only_after_a_full_pass(corpus, mix):
    rows = mix.documents.collect()
    targets = {row.source: row.target for row in rows}
    assert len(rows) == corpus.count() and sum(targets.values()) == pytest.approx(
        0.7 * sum(row.size for row in rows)
    )
    assert (
        targets["big"]
        == pytest.approx(2 * targets["other"])
        == pytest.approx(10 * targets[None])
    )
    assert (targets["small"], targets["unweighted"], targets["wordless"]) == (
        2 * 2770,
        0,
        0,
    )
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target)
            <= 2 * mix.block_words
        )
    assert all(
        0 <= row.taken <= (1 if row.source == "big" else 2) * row.size for row in rows
    )
    assert all(
        row.taken >= row.size
        for row in rows
        if row.target > row.source_size + mix.block_words
    )


def test_mixed_texts_fill_fixed_size_blocks_matching_quotas(corpus, mix):
    mixed_df = mixed_texts(with_conflicting_columns(corpus, "taken", "shard"), mix)
    assert_passthrough_preserved(mixed_df)
    original_texts = {row.doc_id: row.text for row in corpus.collect()}
    block_sizes = Counter()
    for row in mixed_df.orderBy("position").collect():
        assert (
            row.text in original_texts[row.doc_id]
            and len(row.text.split()) == row.taken
        )
        assert block_sizes[row.shard, row.slot, row.source] == row.position
        block_sizes[row.shard, row.slot, row.source] += row.taken
    assert set(block_sizes.values()) == {mix.block_words}
    assert sorted(500 * shard + slot for shard, slot, _ in block_sizes) == list(
        range(len(block_sizes))
    )
    assert_rows(
        mix.quotas,
        [
            (*key, count)
            for key, count in Counter((key[0], key[2]) for key in block_sizes).items()
        ],
    )


def test_mix_depends_on_seed_but_not_partitioning(corpus, mix, tune):
    tune("spark.sql.shuffle.partitions", 3)
    assert_rows(build_mix_plan(corpus.repartition(7)).passages, mix.passages)
    assert set(build_mix_plan(corpus, seed=2).documents.collect()) != set(
        mix.documents.collect()
    )


def test_standard_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sizes = {"Z": 300, "a": 300, "é": 300, "\N{ROCKET}": 50, None: 250}
    docs = documents(
        spark,
        [(1, generate_text(1, size), "aa", source) for source, size in sizes.items()],
    )
    expected = [
        (source, float(num_words), num_words)
        for source, num_words in zip(sizes, [600, 275, 550, 100, 275])
    ]
    assert_rows(
        standard_mix(docs).documents.select("source", "target", "taken"), expected
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_returns_empty_mix(spark, texts):
    mix = standard_mix(docs := documents(spark, texts))
    assert_rows(
        mix.documents.select("size", "target", "taken"), [(0, 0.0, 0)] * len(texts)
    )
    assert mixed_texts(docs, mix).collect() == []
