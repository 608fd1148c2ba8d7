"""Compare byte- and word-level substring deduplication, and their minimiser partitioning, with brute force."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_passthrough_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows
from wakeline.llm import frames, minimisers
from wakeline.llm.arrays import ngram_hashes
from wakeline.llm.minimisers import BUCKET_PIECES, minimiser_runs
from wakeline.llm.run_length_index import RunLengthIndex, suffix_array
from wakeline.llm.substring_dedup import remove_repeated_words
from wakeline.llm.suffix_dedup import remove_repeated_bytes

small_alphabet_sequences = st.lists(
    st.lists(st.sampled_from(b"ab\0"), max_size=40).map(bytes), min_size=1, max_size=5
)


def brute_force_dedup(sequences, window):
    """Yield the removed spans and remaining tokens for each sequence."""
    counts = Counter(
        tuple(tokens[pos : pos + window])
        for tokens in sequences
        for pos in range(len(tokens) - window + 1)
    )
    for tokens in sequences:
        removal_mask = [False] * len(tokens)
        for pos in range(len(tokens) - window + 1):
            if counts[tuple(tokens[pos : pos + window])] > 1:
                removal_mask[pos : pos + window] = [True] * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], [
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        ]


def check_bytes(docs, rows, window):
    expected = brute_force_dedup([(text or "").encode() for _, text in rows], window)
    actual = remove_repeated_bytes(docs, window).collect()
    assert_rows(
        [
            (row.doc_id, list(map(tuple, row.removed_spans)), list(row.kept_bytes))
            for row in actual
        ],
        [(doc_id, *outcome) for (doc_id, _), outcome in zip(rows, expected)],
    )


def check_words(docs, rows, window):
    expected = brute_force_dedup(
        [(text or "").encode().split() for _, text in rows], window
    )
    actual = remove_repeated_words(docs, window).collect()
    assert_rows(
        [
            (
                row.doc_id,
                list(map(tuple, row.removed_spans)),
                (row.kept_text or "").encode().split(),
            )
            for row in actual
        ],
        [(doc_id, *outcome) for (doc_id, _), outcome in zip(rows, expected)],
    )


parametrize_bytes_and_words = pytest.mark.parametrize(
    ("check", "window"), [(check_bytes, 60), (check_words, 9)]
)


@given(small_alphabet_sequences)
@settings(deadline=None)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(strings):
    suffixes = [string[pos:] for string in strings for pos in range(len(string) + 1)]
    expected_lengths = [
        max(
            (
                len(commonprefix([suffix, other]))
                for j, other in enumerate(suffixes)
                if j != i
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert (
        RunLengthIndex.build(strings).matching_statistics().tolist() == expected_lengths
    )


def test_run_length_bwt_round_trips_and_compresses_repetitive_text():
    text = (generate_text(1, 40) * 50).encode()
    index = RunLengthIndex.build([text])
    bwt = np.repeat(index.run_symbols, index.run_lengths)
    next_row = np.argsort(bwt, kind="stable")
    row = int(bwt.argmax())
    decoded = []
    for _ in text:
        decoded.append(bwt[row := next_row[row]])
    assert bytes(decoded) == text and len(index.run_lengths) < len(text) / 40


def test_suffix_array_is_sorted_when_rank_and_position_overflow_a_machine_word():
    text = random.Random(1).randbytes(2_200_000)
    order = suffix_array(np.frombuffer(text, np.uint8))
    prefixes = [text[pos : pos + 16] for pos in order[::100]]
    assert prefixes == sorted(prefixes) and len(np.unique(order)) == len(text)


@given(
    small_alphabet_sequences, st.integers(1, 9), st.integers(1, 9), st.integers(1, 30)
)
@settings(deadline=None, max_examples=300)
def test_runs_cover_each_window_once_with_the_correct_minimiser(
    texts, window, ngram_size, block_size
):
    ngram_size = min(ngram_size, window)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(minimisers, "_BLOCK_UNITS", block_size)
        runs = minimiser_runs(
            np.frombuffer(b"".join(texts), np.uint8),
            np.array(list(map(len, texts))),
            window,
            ngram_size,
        )
    hashes = [
        ngram_hashes(np.array(list(text), np.uint64), ngram_size) for text in texts
    ]
    seen = []
    for text_idx, start, window_count, minimiser, may_repeat in zip(*runs.values()):
        positions = range(start, start + window_count)
        assert {
            hashes[text_idx][pos : pos + window - ngram_size + 1].min()
            for pos in positions
        } == {minimiser.view(np.uint64)}
        assert window_count <= window and (
            may_repeat
            or len({texts[text_idx][pos : pos + window] for pos in positions})
            == window_count
        )
        seen += [(text_idx, pos) for pos in positions]
    assert seen == [
        (text_idx, pos)
        for text_idx, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize(
    ("check", "window"),
    [(check_bytes, 400), (check_bytes, 7), (check_words, 35), (check_words, 1)],
)
def test_edge_case_rows_match_brute_force(spark, check, window):
    passage = generate_text("passage", 120, "cc")
    split_passage_words = generate_text("halves", 60, "bb").split()
    rows = [
        (1, f"{generate_text(1, 90)} {passage} {generate_text(2, 70)}"),
        (2, f"{generate_text(3, 10)}\n\t{passage.replace(' ', '  ', 5)}"),
        (3, f"{generate_text(4, 100)} {generate_text(5, 50)} {generate_text(4, 100)}"),
        (4, "tick tock " * 300),
        (5, "x" * 401),
        (6, "y" * 400),
        (7, None),
        (8, ""),
        (9, " \n "),
        (None, generate_text(6, 100)),
        (None, f"{generate_text(7, 20)} {generate_text(6, 100)}"),
        (None, None),
        *[(10, generate_text(8, 100))] * 2,
        (10, generate_text(9, 100)),
        (11, " ".join(split_passage_words[:30])),
        (12, " ".join(split_passage_words[30:])),
        (13, " ".join(split_passage_words)),
        (14, passage.upper().replace(" ", "\N{NO-BREAK SPACE}", 50)),
    ]
    check(documents(spark, rows), rows, window)


@parametrize_bytes_and_words
def test_edited_copies_match_brute_force(spark, check, window):
    rng, rows = random.Random(3), []
    for doc_id in range(150):
        words = generate_text(doc_id % 25, 150, "bb").split()[rng.randrange(40) :]
        for _ in range(rng.randrange(25)):
            words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
        rows.append((doc_id, " ".join(words)))
    check(documents(spark, rows), rows, window)


@parametrize_bytes_and_words
def test_buckets_skewed_by_boilerplate_are_split_without_missing_duplicates(
    spark, tune, monkeypatch, check, window
):
    tune(BUCKET_PIECES, 5)
    ngram_sizes = []
    original_pieces = minimisers._pieces
    monkeypatch.setattr(
        minimisers,
        "_pieces",
        lambda *args: ngram_sizes.append(args[-1]) or original_pieces(*args),
    )
    rows = [
        (
            n,
            f"{generate_text(n, 12)} {generate_text('stock', 6 if n % 2 else 20)} {generate_text(-n, 12)}",
        )
        for n in range(1, 200)
    ]
    check(documents(spark, rows), rows, window)
    assert len(ngram_sizes) > 2 and ngram_sizes == sorted(set(ngram_sizes))


@parametrize_bytes_and_words
def test_each_skewed_bucket_split_materialises_two_steps_and_misses_no_duplicates(
    spark, tune, monkeypatch, check, window
):
    tune(BUCKET_PIECES, 20)
    split_calls = []
    original_pieces = minimisers._pieces
    append_calls = []
    original_append = frames._append
    monkeypatch.setattr(
        minimisers,
        "_pieces",
        lambda *args: split_calls.append(args) or original_pieces(*args),
    )
    monkeypatch.setattr(
        frames,
        "_append",
        lambda *args: append_calls.append(args) or original_append(*args),
    )
    rows = [
        (
            n,
            f"{generate_text(n % 70, 12)} {generate_text('stock', 6 if n % 2 else 12)} {generate_text(~(n % 70), 12)}",
        )
        for n in range(90)
    ]
    check(documents(spark, rows), rows, window)
    assert len(split_calls) > 1 and len(append_calls) <= 5 + 2 * len(split_calls)


@parametrize_bytes_and_words
def test_finds_duplicates_at_the_end_of_a_very_long_text(spark, check, window):
    rows = [
        (1, f"{generate_text(1, 70_000)} {generate_text(2, 30)}"),
        (2, generate_text(2, 30)),
    ]
    check(documents(spark, rows), rows, window)


def test_kept_text_preserves_whitespace(spark):
    rows = ["a\tb\n\n1 2 3 c  d\n", " 1 2 3 e", "f\n1  2\n3\n", "1 2 3", " g  h ", None]
    deduplicated = (
        remove_repeated_words(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [row.kept_text for row in deduplicated] == [
        "a\tb\n\nc  d\n",
        " e",
        "f",
        "",
        " g  h ",
        None,
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_conflicting_columns_and_invalid_window(spark, remove):
    assert remove(documents(spark, [])).collect() == []
    result = remove(
        with_conflicting_columns(
            documents(spark, ["a b c"] * 2), "removed_spans", "kept_text", "kept_bytes"
        ),
        2,
    )
    assert_passthrough_preserved(result)
    assert [len(row.removed_spans) for row in result.collect()] == [1, 1]
    with pytest.raises(ValueError):
        remove(documents(spark, ["a"]), 0)
