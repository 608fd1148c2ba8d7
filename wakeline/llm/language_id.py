"""Compression-based language identification: a text compresses best with a dictionary built from its own language."""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count_distinct,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    when,
)

from wakeline.llm.frames import broadcast_object
from wakeline.llm.sampling import sample_per_label, text_metadata_columns
from wakeline.runtime import temporary_scratch

# Long texts mostly match against themselves. Compressing in frames makes every part match against the dictionary.
_COMPRESSION_FRAME_BYTES = 8192
_PASSAGES_PER_DICTIONARY = 64
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double"


def _normalise_text(column: str) -> Column:
    """Return lowercase, single-spaced words as UTF-8. Case, digits and symbols carry no language signal."""
    normalised = regexp_replace(
        concat(lit(" "), lower(column), lit(" ")), r"[^\p{L}\p{M}]+", " "
    )
    return when(col(column).rlike(r"\p{L}"), normalised.cast("binary"))


def train_dictionaries(
    docs: DataFrame,
    *,
    dictionary_bytes: int = 1 << 20,
    model_bytes: int = 32 << 20,
    sample_rows: int = 2000,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each `lang` from the words in a sample of its texts.

    Each language contributes at most `sample_rows` texts and `dictionary_bytes`, or an equal share of `model_bytes` if
    that is smaller. Rows with a null `lang` or no letters are ignored, and duplicate texts count once.
    """
    with temporary_scratch(docs.sparkSession):
        examples = docs.select("text", "lang").filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        num_languages = docs.agg(count_distinct("lang")).first()[0]
        bytes_per_language = min(dictionary_bytes, model_bytes // max(num_languages, 1))
        passages = _split_into_passages(
            examples, max(bytes_per_language // _PASSAGES_PER_DICTIONARY, 1)
        )
        labels = passages.select(*text_metadata_columns(), col("lang").alias("label"))
        sample = sample_per_label(passages, labels, sample_rows, bytes_per_language)
        texts_by_language: dict[str, list[bytes]] = {}
        for language, _, text in sorted(
            sample.select("label", "text_hash", _normalise_text("text"))
            .dropna()
            .collect()
        ):
            texts_by_language.setdefault(language, []).append(text)
    return {
        language: _shuffle_word_pairs(b"".join(texts))
        for language, texts in texts_by_language.items()
    }


def _shuffle_word_pairs(text: bytes) -> bytes:
    """Shuffle word pairs with a fixed seed, so that a verbatim match on a quotation cannot decide a prediction."""
    pairs = [b" ".join(pair) for pair in batched(text.split(), 2)]
    random.Random(1).shuffle(pairs)
    return b" ".join(pairs)


def _split_into_passages(examples: DataFrame, max_chars: int) -> DataFrame:
    """Split long texts into passages, so that any part can be sampled and no single text dominates the sample."""
    chunks = regexp_extract_all("text", lit(f"(?s).{{1,{max_chars}}}"), 0)
    passages = when(octet_length("text") > max_chars, chunks).otherwise(array("text"))
    return examples.select("lang", explode(passages).alias("text"))


def _compressed_sizes(texts: list[bytes], dictionary: bytes, level: int) -> list[int]:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(level=level)
    compress = zstandard.ZstdCompressor(level=level, dict_data=zstd_dict).compress
    return [
        sum(
            len(compress(text[start : start + _COMPRESSION_FRAME_BYTES]))
            for start in range(0, len(text), _COMPRESSION_FRAME_BYTES)
        )
        for text in texts
    ]


def _classify(
    texts: list[bytes], dictionaries: Mapping[str, bytes], level: int
) -> pa.StructArray:
    """Predict each text's language by compressed size. Empty texts are labelled `und` (undetermined)."""
    languages = sorted(dictionaries)
    sizes = np.array(
        [_compressed_sizes(texts, dictionaries[name], level) for name in languages]
        or [[0] * len(texts)]
    )
    sorted_sizes = np.sort(sizes, axis=0)
    has_prediction = sorted_sizes[0] > 0
    # Each extra byte over the smallest compressed size halves a language's odds.
    score = 1 / np.exp2(np.maximum(sorted_sizes[0] - sorted_sizes, -64)).sum(axis=0)
    margin = (
        (sorted_sizes[1] - sorted_sizes[0]) / np.maximum(sorted_sizes[1], 1)
        if len(languages) > 1
        else score
    )
    labels = np.array([*languages, "und"], object)[
        np.where(has_prediction, sizes.argmin(axis=0), -1)
    ]
    columns = [
        pa.array(labels, pa.string()),
        pa.array(score * has_prediction),
        pa.array(margin * has_prediction),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "margin"])


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = 0.02,
    level: int = 7,
) -> DataFrame:
    """Add language predictions by compressing each full `text` with every dictionary at the given Zstandard `level`.

    `lang_pred` is the language with the smallest compressed size, with ties broken by name, and `score` is its share
    of the total odds. `margin` is the relative size reduction over the second-best language. Predictions below
    `min_margin` are rejected and get `und` in `lang_accepted`. The result is `und` with score 0 if the text is null or
    has no letters, or if there are no dictionaries. Rows are classified independently, without a shuffle, so duplicate
    rows get the same result.
    """
    fetch_dictionaries = broadcast_object(docs.sparkSession, dict(dictionaries))

    @arrow_udf(_PREDICTION_SCHEMA)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_dictionaries = fetch_dictionaries()
        for texts in batches:
            yield _classify(texts.fill_null(b"").to_pylist(), local_dictionaries, level)

    prediction = col("lang_pred")
    accepted = when(
        prediction["margin"] >= min_margin, prediction["lang_pred"]
    ).otherwise("und")
    fields = {name: prediction[name] for name in ("lang_pred", "score", "margin")}
    return docs.withColumn("lang_pred", classify(_normalise_text("text"))).withColumns(
        fields | {"lang_accepted": accepted}
    )
