import random

import pytest

from tests.llm.corpus import (
    assert_passthrough_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df
from wakeline.llm.decontamination import (
    INDEX_BYTES,
    Containment,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("index_bytes", [1 << 20, 30_000])
def test_contamination_matches_brute_force_across_item_sizes(spark, tune, index_bytes):
    tune(INDEX_BYTES, index_bytes)
    rng = random.Random(1)
    items = [generate_text(("item", i), round(5 * 1.13**i)) for i in range(40)]
    texts = []
    for i in range(300):
        words = rng.choice(items).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        split_idx = rng.randrange(len(words))
        texts.append(
            " ".join(
                [
                    *words[split_idx:],
                    generate_text(i, rng.choice([0, 30, 3000])),
                    *words[: split_idx + 4],
                ]
            )
        )
    containments = [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(map(shingles, items))
    ]
    matches_df = find_contamination(
        documents(spark, texts), make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    assert_rows(
        matches_df.select("doc_id", "item_id", "containment"),
        [row for row in containments if row[2] >= 0.8],
    )
    assert (
        sum(0.6 < row[2] < 0.8 for row in containments) > 20
        and sum(0.8 <= row[2] < 1 for row in containments) > 20
    )


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 14, "bb")
    words = item.split()
    items = [
        (1, item),
        (1, item),
        (None, generate_text(2, 20)),
        (2, None),
        (3, ""),
        (4, "too few words here"),
    ]
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too few words here"),
        (4, " ".join(words[:11])),
        (None, generate_text(3, 40)),
        (7, "a"),
    ]
    contaminated_rows = [
        (5, " ".join(words[:12])),
        (None, item.upper().replace(" ", "!!\n")),
        *[(6, f"{generate_text(4, 100_000)} {item}")] * 2,
        (7, generate_text(2, 20)),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + contaminated_rows), "item_id", "containment"
    )
    benchmark_df = with_conflicting_columns(
        make_df(spark, items, BENCHMARK_SCHEMA), "doc_id"
    )
    matches_df = find_contamination(docs, benchmark_df).select(
        "doc_id", "item_id", "containment"
    )
    assert_rows(
        matches_df,
        [(5, 1, 0.8), (None, 1, 1.0), (6, 1, 1.0), (6, 1, 1.0), (7, None, 1.0)],
    )
    assert_passthrough_preserved(clean_df := drop_contaminated(docs, benchmark_df))
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], ["a b c d e"]), (["a b c d e"], []), ([None], ["a b c d e", ""])],
)
def test_empty_corpus_or_benchmark_drops_no_rows(spark, texts, items):
    assert drop_contaminated(
        documents(spark, texts), make_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    ).count() == len(texts)


def test_rejects_unachievable_false_negative_rate():
    with pytest.raises(ValueError):
        Containment(permutations=4).hits_needed(10, 19)
