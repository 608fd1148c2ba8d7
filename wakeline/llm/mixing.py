"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order, repeated up to the pass limit, and split into blocks. A
source's blocks get the quotients target / 1, target / 3, target / 5 and so on, and the highest quotients are allocated
to the mix. Allocating shard by shard gives integer quotas that keep every shard, and every prefix of the shard
sequence, proportional to the targets. Seeded sampling then selects the blocks for each quota, exhausting one pass over
a source before starting the next.

Sources, blocks and documents all stay in DataFrames and are sorted with range partitioning to tolerate source skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    call_function,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from wakeline.llm.frames import (
    DOC_KEY,
    join_results,
    doc_key,
    deduplicate_by_key,
    checkpoint_to_scratch,
    text_bytes,
    with_exclusive_prefix_sum,
)
from wakeline.llm.spans import iter_texts_with_spans
from wakeline.llm.words import word_bounds, word_count
from wakeline.operators.sequences import with_rank
from wakeline.runtime import get_shuffle_partitions

_SMALLEST_TARGET_BLOCKS = 200
_MAX_SHORTENED_BLOCKS = 1 << 20
_NUMBERS_PER_ROW = 256
_ROW_KEY = (*DOC_KEY, "source")
# Uniquely identifies each row with at least one word, including duplicate rows.
_POSITION_COLUMNS = ("source_no", "offset", "size")


@dataclass(frozen=True)
class Mix:
    """A mix plan. It references documents by key and contains no text.

    `documents` has one row per input row: `doc_id`, `text_hash`, `source`, its `size` in words, its source's
    `source_size` and `target`, and the number of words `taken` from it, including repeats. `quotas` has the block
    count, `quota`, per `shard` and `source`. `passages` maps a document's word range [`start`, `end`) to a `position`
    in the block identified by `shard` and `slot`.
    """

    block_words: int
    documents: DataFrame
    quotas: DataFrame
    passages: DataFrame


def _explode_range(df: DataFrame, count: Column, output_col: str) -> DataFrame:
    """Explode each row into one row per index in [0, `count`), distributing large ranges across tasks."""
    chunk_starts = explode(
        sequence(lit(0).cast("bigint"), count - 1, lit(_NUMBERS_PER_ROW))
    )
    chunks = df.filter(count > 0).withColumn(output_col, chunk_starts)
    chunk_indices = sequence(
        output_col, least(col(output_col) + _NUMBERS_PER_ROW, count) - 1
    )
    return chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    ).withColumn(output_col, explode(chunk_indices))


def _div(dividend: Column | str, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def capped_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Add `target`: `budget` split by `weight`, capped at `max_passes` * `source_size`, with any excess reallocated."""
    cap = col("source_size") * float(max_passes)
    weight = col("weight")
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * scale
        agg_exprs = (
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        num_capped, capped_total, uncapped_weight = sources.agg(*agg_exprs).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = max(scale, (budget - (capped_total or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def shard_quotas(
    candidates: DataFrame, total_blocks: int, shard_blocks: int
) -> DataFrame:
    """Select the `total_blocks` highest Sainte-Laguë quotients and count them per shard and source.

    `candidates` has `source_no`, `target` and `turn`, a zero-based index over the source's available blocks. Ties go
    to the lower `source_no`. Returns `shard`, `source_no`, `quota` and `first_turn`, the lowest `turn` in that quota.
    """
    quotient = col("target") / (2 * col("turn") + 1)
    allocated = with_rank(candidates, [quotient.desc(), "source_no"], "seat").filter(
        col("seat") <= total_blocks
    )
    by_shard = allocated.groupBy(
        _div(col("seat") - 1, shard_blocks).alias("shard"), "source_no"
    )
    return by_shard.agg(F.count("*").alias("quota"), F.min("turn").alias("first_turn"))


def _select_blocks(
    blocks: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Sample blocks to fill each quota and assign each block a `slot` in its `shard`."""
    pass_index = _div(col("block") * block_words, col("source_size"))
    sample_key = xxhash64(lit(seed), "source_no", "block")
    ranked_blocks = with_rank(
        blocks, [pass_index, sample_key, "block"], "turn", ["source_no"]
    ).withColumn("turn", col("turn") - 1)
    allocations = _explode_range(quotas, col("quota"), "turn").withColumn(
        "turn", col("first_turn") + col("turn")
    )
    # Space each source's blocks evenly so the proportions also hold within a shard.
    relative_position = (col("turn") - col("first_turn") + 0.5) / col("quota")
    slots = with_rank(
        allocations, [relative_position, "source_no"], "slot", ["shard"]
    ).withColumn("slot", col("slot") - 1)
    return slots.join(ranked_blocks, ["source_no", "turn"]).select(
        "source_no", "block", "shard", "slot"
    )


def _assign_document_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's source columns and `offset`, the number of preceding words in the source's seeded order."""
    with_source_no = checkpoint_to_scratch(
        join_results(doc_sizes, sources.select("source", "source_no"), ["source"])
    )
    sort_keys = ["source_no", xxhash64(lit(seed), *DOC_KEY), *DOC_KEY]
    global_offsets = with_exclusive_prefix_sum(
        with_source_no, sort_keys, "size", "offset"
    )
    source_starts = checkpoint_to_scratch(
        with_exclusive_prefix_sum(
            sources.drop("source"), ["source_no"], "source_size", "source_start"
        )
    )
    return checkpoint_to_scratch(
        global_offsets.join(source_starts, "source_no").withColumn(
            "offset", col("offset") - col("source_start")
        )
    )


def _join_blocks_to_documents(
    doc_offsets: DataFrame,
    selected_blocks: DataFrame,
    block_words: int,
    max_passes: int,
) -> DataFrame:
    """Return one passage for each overlap between a selected block and a document."""
    doc_begin = col("begin")
    block_begin = col("block") * block_words
    pass_offsets = array(
        *(
            col("offset") + col("source_size") * pass_index
            for pass_index in range(max_passes)
        )
    )
    block_ids = sequence(
        _div(doc_begin, block_words), _div(doc_begin + col("size") - 1, block_words)
    )
    overlaps = (
        doc_offsets.filter("size > 0")
        .withColumn("begin", explode(pass_offsets))
        .withColumn("block", explode(block_ids))
    )
    return overlaps.join(selected_blocks, ["source_no", "block"]).select(
        *_ROW_KEY,
        *_POSITION_COLUMNS,
        "shard",
        "slot",
        greatest(doc_begin - block_begin, lit(0)).alias("position"),
        greatest(block_begin - doc_begin, lit(0)).alias("start"),
        least(block_begin + block_words - doc_begin, "size").alias("end"),
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Compute and checkpoint the metadata needed to plan a mix: each row's key, `source` and `size` in words."""
    return checkpoint_to_scratch(
        docs.select(
            *doc_key(), col("source").cast("string"), word_count("text").alias("size")
        )
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    *,
    budget_ratio: float = 1.0,
    max_passes: int = 1,
    max_block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 1,
) -> Mix:
    """Plan a mix of `budget_ratio` times the corpus word count, using each word at most `max_passes` times.

    `doc_sizes` is the output of `compute_document_sizes`. `weights` has `source` and `weight`. Weights are summed per
    source; a source without a positive, finite weight contributes nothing. A null source is treated as a regular
    source. Null and empty texts have size 0, long texts span multiple blocks, duplicate rows count as separate
    documents, and empty input yields an empty mix. The block size is reduced if it is too coarse to approximate the
    smallest target. The plan is deterministic for a given seed, regardless of input order.
    """
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_sources = with_rank(
        join_results(source_sizes, source_weights, ["source"]).fillna({"weight": 0.0}),
        ["source"],
        "source_no",
    )
    total_words = weighted_sources.agg(F.sum("source_size")).first()[0] or 0
    sources = checkpoint_to_scratch(
        capped_targets(weighted_sources, budget_ratio * total_words, max_passes)
    )

    active_sources = sources.filter("target > 0").select(
        "source_no", "source_size", "target"
    )
    total_target, min_target = (
        value or 0
        for value in active_sources.agg(F.sum("target"), F.min("target")).first()
    )
    preferred_block_words = max(
        1, min_target / _SMALLEST_TARGET_BLOCKS, total_target / _MAX_SHORTENED_BLOCKS
    )
    block_words = min(max_block_words, int(preferred_block_words))
    blocks = _explode_range(
        active_sources, _div(col("source_size") * max_passes, block_words), "block"
    )
    quotas = checkpoint_to_scratch(
        shard_quotas(
            blocks.withColumnRenamed("block", "turn"),
            round(total_target / block_words),
            shard_blocks,
        )
    )

    doc_offsets = _assign_document_offsets(doc_sizes, sources, seed)
    passages = checkpoint_to_scratch(
        _join_blocks_to_documents(
            doc_offsets,
            _select_blocks(blocks, quotas, block_words, seed),
            block_words,
            max_passes,
        )
    )
    sampled_word_counts = passages.groupBy(*_POSITION_COLUMNS).agg(
        F.sum(col("end") - col("start")).alias("taken")
    )
    documents = doc_offsets.join(
        checkpoint_to_scratch(sampled_word_counts), list(_POSITION_COLUMNS), "left"
    ).fillna({"taken": 0})
    return Mix(
        block_words,
        documents.select(*_ROW_KEY, "size", "source_size", "target", "taken"),
        quotas.join(sources, "source_no").select("shard", "source", "quota"),
        passages,
    )


def _extract_passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def iter_passages() -> Iterator[list[bytes]]:
        for text, starts, ends in iter_texts_with_spans(texts, spans):
            word_starts, word_ends = word_bounds(text)
            yield [
                text[start:end]
                for start, end in zip(word_starts[starts], word_ends[ends - 1])
            ]

    return pa.array(iter_passages(), pa.list_(pa.binary()), size=len(texts))


def mixed_texts(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return one row per passage in `mix`, with its document's columns and `text` replaced by the passage text.

    Adds `shard`, `slot` and `position`, which define the read order, and `taken`, the passage's word count.
    """
    passage = struct("shard", "slot", "position", struct("start", "end").alias("span"))
    # Store the passage lists in `taken`, which is overwritten anyway, to avoid clobbering other input columns.
    doc_passages = (
        mix.passages.groupBy(*_ROW_KEY, "offset")
        .agg(collect_list(passage).alias("taken"))
        .drop("offset")
    )
    joined = join_results(
        deduplicate_by_key(docs, mix.documents.select(*_ROW_KEY)),
        checkpoint_to_scratch(doc_passages),
        _ROW_KEY,
        "inner",
    )
    texts = arrow_udf(_extract_passages, "array<binary>")(text_bytes(), "taken.span")
    exploded = joined.withColumn(
        "taken", explode(arrays_zip(col("taken").alias("place"), texts.alias("text")))
    )
    location = col("taken.place")
    return exploded.withColumns(
        {
            "text": col("taken.text").cast("string"),
            "taken": location["span"]["end"] - location["span"]["start"],
            **{name: location[name] for name in ("shard", "slot", "position")},
        }
    )
