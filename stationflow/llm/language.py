"""Identify languages with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. All filters use the same hash functions and are
interleaved, with one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask of
the languages that contain it. The predicted language is the one that matches the most n-grams in
the text, after correcting for its filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    bit_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    length,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from stationflow.llm.arrays import counts_to_offsets
from stationflow.llm.tables import text_of, with_struct_fields
from stationflow.llm.tasks import map_slices, iter_slices, struct_array

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 3, 5)
_SPACE = ord(" ")
# Odd 64-bit multipliers: one for the rolling n-gram hash, and the others for mapping a hash to its filter slots.
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROBE_MULTIPLIERS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xC2B2AE3D27D4EB4F))
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_MAX_LANGUAGES = 512


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, ordered by descending language frequency.

    Language ``i`` is stored in bit ``i % 8`` of ``planes[i // 8]``.
    """

    languages: Sequence[str]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        ngram_counts = np.zeros(len(texts))
        for text_indices, ngram_hashes in _hash_ngrams(texts):
            slots = _probe_slots(ngram_hashes, self.planes.shape[1])
            for index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce(
                    [plane[slot_indices] for slot_indices in slots]
                )
                histogram = np.bincount(
                    text_indices << 8 | masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits[:, index] += histogram @ _BITS_OF_BYTE
            ngram_counts += histogram.sum(axis=1)

        hit_rates = hits.reshape(len(texts), -1) / np.maximum(ngram_counts, 1)[:, None]
        fp_rates = self.false_positive_rates
        scores = np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)
        best_idx = np.where(
            ngram_counts > 0, scores.argmax(axis=1), len(self.languages)
        )
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            score=scores.max(axis=1),
        )


def train_language_filters(
    labelled: DataFrame,
    texts_per_language: int = 2000,
    slots: int = 1 << 21,
    min_relative_frequency: float = 0.25,
) -> LanguageFilters:
    """Build Bloom filters from the ``text`` and ``lang`` columns, ignoring rows with no text or label.

    Up to ``texts_per_language`` distinct, untruncated texts per language are sampled by hash. An n-gram
    is added to a language's filter if its frequency there is at least ``min_relative_frequency`` times
    its highest frequency in any language, which excludes quotations and mislabelled text. Every eight
    languages use ``slots`` bytes, which must be a power of two. Up to 512 languages are supported.
    """
    df = (
        labelled.select(col("lang").cast("string"), text_of().alias("text"))
        .dropna()
        .filter(col("text") != "")
    )
    df = df.withColumn("draw", xxhash64("text"))
    text_counts = df.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    text_counts = dict(
        text_counts.orderBy(desc("texts"), "lang").take(_MAX_LANGUAGES + 1)
    )
    if len(text_counts) > _MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {_MAX_LANGUAGES} values.")
    languages = list(text_counts)

    planes = np.zeros((max(1, -(-len(languages) // 8)), slots), np.uint8)
    if languages:
        df = df.select(
            (array_position(lit(languages), col("lang")) - 1).alias("language"),
            "text",
            "draw",
        )
        sample = _sample_per_language(
            df, list(text_counts.values()), texts_per_language
        )
        filter_words = _build_filter_words(
            sample, slots, min_relative_frequency
        ).toArrow()
        planes.ravel().view("<i8")[filter_words["word"].to_numpy()] = filter_words[
            "bits"
        ].to_numpy()
    fill_ratios = (
        np.concatenate(
            [np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in planes]
        )
        / slots
    )
    return LanguageFilters(languages, planes, fill_ratios ** len(_PROBE_MULTIPLIERS))


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its n-gram hit rate as ``score``.

    The score covers the full text and is corrected for false positives. Only ``text`` is read. If it is
    null or has no letters, or the filters contain no languages, the result is ``und`` with score 0. Ties
    are broken by the most labelled texts, then by language name. Duplicate rows get the same result, and
    empty input returns no rows. Only existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    return with_struct_fields(
        documents,
        map_slices(text_of(), filters.predict, "lang_pred string, score double"),
    )


def keep_identified(
    documents: DataFrame, filters: LanguageFilters, min_score: float = 0.3
) -> DataFrame:
    """Keep rows that score at least ``min_score`` for a known language, filling null ``lang`` with the prediction.

    If the filters contain no languages, nothing can be scored, so only texts without letters are dropped.
    """
    if not filters.languages:
        return documents.filter(text_of().rlike(r"\p{L}"))
    predictions = identify_languages(
        documents.select("text", struct("*").alias("row")), filters
    )
    accepted = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    row_with_lang = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return accepted.select(row_with_lang.alias("row")).select("row.*")


def _sample_per_language(
    df: DataFrame, text_counts: list[int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` texts per language, prefiltering to about twice that many to keep the shuffle small."""
    candidates = df.filter(
        pmod("draw", lit(text_counts)[col("language")]) < 2 * limit
    ).distinct()
    rank = row_number().over(Window.partitionBy("language").orderBy("draw"))
    return (
        candidates.withColumn("place", rank)
        .filter(col("place") <= limit)
        .select("language", "text")
    )


def _build_filter_words(
    sample: DataFrame, slots: int, min_relative_frequency: float
) -> DataFrame:
    """Return the index (``word``) and value (``bits``) of each non-zero 64-bit word in the filter planes."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for chunk in iter_slices(texts):
                    hashes = np.concatenate(
                        [hashes for _, hashes in _hash_ngrams(texts[chunk])]
                    )
                    hashes, counts = np.unique(hashes, return_counts=True)
                    slot_indices = pa.FixedSizeListArray.from_arrays(
                        np.stack(_probe_slots(hashes, slots), 1).ravel(),
                        len(_PROBE_MULTIPLIERS),
                    )
                    columns = [
                        np.full(len(hashes), language),
                        slot_indices.cast(pa.list_(pa.int64())),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["language", "slots", "uses"])

    counts = sample.mapInArrow(
        count_ngrams, "language long, slots array<long>, uses long"
    )
    counts = counts.groupBy("language", "slots").agg(F.sum("uses").alias("uses"))
    lengths = sample.groupBy("language").agg(F.sum(length("text")).alias("length"))
    frequency = col("uses") / col("length")
    ngram_stats = counts.join(lengths, "language").withColumn(
        "highest", F.max(frequency).over(Window.partitionBy("slots"))
    )
    return (
        ngram_stats.filter(frequency >= min_relative_frequency * col("highest"))
        .select("language", explode("slots").alias("slot"))
        .groupBy(expr(f"(language div 8 * {slots} + slot) div 8").alias("word"))
        .agg(
            bit_or(expr("shiftleft(1L, int(slot % 8 * 8 + language % 8))")).alias(
                "bits"
            )
        )
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(text indices, n-gram hashes)`` for each n-gram order.

    Text is first normalized to lowercase letters, with a single space before, between and after words.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(code_points.view("<U1"))
    offsets = counts_to_offsets([len(text) for text in padded])
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = True
    text_indices = np.repeat(
        np.arange(len(padded)), np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )
    code_points = np.where(is_letter, code_points, _SPACE)[keep_mask].astype(np.uint64)

    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for order in range(1, max(_NGRAM_ORDERS) + 1):
        hashes = (hashes[:-1] ^ code_points[order - 1 :]) * _ROLLING_HASH_MULTIPLIER
        if order in _NGRAM_ORDERS:
            start_text_indices = text_indices[: len(hashes)]
            is_valid = (
                code_points != _SPACE
                if order == 1
                else start_text_indices == text_indices[order - 1 :]
            )
            yield start_text_indices[is_valid], hashes[is_valid]


def _probe_slots(ngram_hashes: np.ndarray, slots: int) -> list[np.ndarray]:
    shift = np.uint64(65 - slots.bit_length())
    return [
        (ngram_hashes * multiplier >> shift).view(np.int64)
        for multiplier in _PROBE_MULTIPLIERS
    ]
