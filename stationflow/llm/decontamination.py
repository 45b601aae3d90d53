"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Documents and benchmark items use the same normalisation: A-Z are lower-cased, and a word is a run of ASCII
letters, digits and non-ASCII characters. The automaton contains every word n-gram of the benchmark items
and matches each text in a single pass within the scan task. The corpus is not shuffled.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from stationflow.llm.arrays import expand_counts, word_spans
from stationflow.llm.tables import (
    document_key,
    settle,
    unused_column_name,
    text_of,
    with_struct_fields,
    join_findings,
)
from stationflow.llm.tasks import map_slices, struct_array, text_bytes

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPACE = ord(" ")
_NORMALISED = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_OVERLAP_SCHEMA = "n_words long, hit_words array<struct<start: long, end: long>>, item_ids array<string>"


def benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str] = ("text",), ngram_size: int = 10
) -> DataFrame:
    """Return distinct ``(item_id, words)`` rows for every ``ngram_size`` consecutive normalised words of an item.

    Each of ``fields``, such as a question and an answer, is tokenised separately. A shorter field yields a
    single n-gram, and a field without words yields none. IDs are cast to string, with null as the empty string.
    """
    field_text = explode(array(*map(text_of, fields)))
    texts = benchmark.select(
        text_of("item_id").alias("item_id"), field_text.alias("text")
    )
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    items = texts.select(
        "item_id", regexp_extract_all(lowercased, lit(_WORD), 0).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, ngram_size), " ")
    )
    return (
        items.select("item_id", explode(ngrams).alias("words"))
        .filter(col("words") != "")
        .distinct()
    )


def find_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 10,
    automaton_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with the words covered by a benchmark n-gram match.

    Adds ``n_words``; ``hit_words``, the start and end of each matched word in code points of the original
    text; and ``item_ids``, the matched items sorted as strings. Null or empty text has no words, duplicate
    rows get the same result, and an empty benchmark matches nothing. Texts are never truncated, empty input
    produces empty output, and existing columns are replaced only if they share a name with a new one.

    The n-grams are sized before being sent to the executors, as an automaton needs about 40 times their
    size in memory. If they exceed ``automaton_bytes``, they are sharded across several automata and the
    corpus is scanned once per shard, with the same result.
    """
    ngrams = settle(
        benchmark_windows(benchmark, fields, ngram_size), "benchmark-windows"
    )
    total_bytes = (
        ngrams.agg(F.sum(octet_length("words") + octet_length("item_id"))).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / automaton_bytes)
    if n_shards == 1:
        return with_struct_fields(
            documents,
            map_slices(text_of(), _OverlapScanner(ngrams.toArrow()), _OVERLAP_SCHEMA),
        )

    def scan_shard(shard: int) -> DataFrame:
        scanner = _OverlapScanner(
            ngrams.filter(
                pmod(xxhash64("item_id", "words"), lit(n_shards)) == shard
            ).toArrow()
        )
        hits = documents.select(
            document_key().alias("key"),
            map_slices(text_of(), scanner, _OVERLAP_SCHEMA).alias("found"),
        )
        return settle(hits.select("key", "found.*"), "benchmark-hits")

    unions = [
        array_sort(array_distinct(flatten(collect_set(c)))).alias(c)
        for c in ("hit_words", "item_ids")
    ]
    shard_hits = reduce(DataFrame.union, map(scan_shard, range(n_shards)))
    merged = shard_hits.groupBy("key").agg(
        struct(F.max("n_words").alias("n_words"), *unions)
    )
    temp_col = unused_column_name(documents, "overlap")
    return with_struct_fields(
        join_findings(documents, merged, temp_col), col(temp_col)
    ).drop(temp_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the rows with no benchmark overlap, unchanged. ``options`` are passed to ``find_overlap``."""
    annotated = find_overlap(
        documents.select("doc_id", "text", struct("*").alias("row")),
        benchmark,
        **options,
    )
    return annotated.filter(size("hit_words") == 0).select("row.*")


class _OverlapScanner:
    """Matches n-grams in batches of texts. The automaton is far larger than its input, so each task builds its own."""

    def __init__(self, ngrams: pa.Table):
        items_by_ngram = defaultdict(list)
        for item_id, ngram in zip(
            ngrams["item_id"].to_pylist(), ngrams["words"].to_pylist()
        ):
            items_by_ngram[ngram].append(item_id)
        self._patterns = [
            f" {ngram} ".encode().decode("latin-1") for ngram in items_by_ngram
        ]
        self._items = list(items_by_ngram.values())
        self._word_counts = np.array(
            [ngram.count(" ") + 1 for ngram in items_by_ngram], np.int64
        )
        self._automaton = None

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        # Prefix each text with two spaces that survive whitespace collapsing, so no match spans two texts.
        boundaries = offsets + 2 * np.arange(len(offsets))
        padded = np.insert(
            np.frombuffer(data.tobytes().translate(_NORMALISED), np.uint8),
            offsets.repeat(2),
            _SPACE,
        )
        keep_mask = padded != _SPACE
        starts, ends = word_spans(keep_mask, boundaries)
        keep_mask[ends] = keep_mask[boundaries] = keep_mask[boundaries + 1] = True
        word_offsets = np.searchsorted(starts, boundaries)
        word_to_text, _ = expand_counts(np.diff(word_offsets))

        normalised = padded[keep_mask]
        match_ends, pattern_ids = self._matches(normalised)
        word_ends = (
            np.flatnonzero((normalised[1:] == _SPACE) & (normalised[:-1] != _SPACE)) + 1
        )
        last_word_idx = np.searchsorted(word_ends, match_ends)
        start_counts = np.bincount(
            last_word_idx + 1 - self._word_counts[pattern_ids],
            minlength=len(starts) + 1,
        )
        hit_idx = np.flatnonzero(
            np.cumsum(
                start_counts
                - np.bincount(last_word_idx + 1, minlength=len(start_counts))
            )
        )

        item_ids = [set() for _ in range(len(texts))]
        for text_idx, pattern_id in set(
            zip(word_to_text[last_word_idx].tolist(), pattern_ids.tolist())
        ):
            item_ids[text_idx].update(self._items[pattern_id])

        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        hit_text_idx = word_to_text[hit_idx]

        def to_char_offsets(positions: np.ndarray) -> np.ndarray:
            pos = positions - 2 * (hit_text_idx + 1)
            text_start = offsets[hit_text_idx]
            return (
                pos
                - text_start
                - (
                    np.searchsorted(continuations, pos)
                    - np.searchsorted(continuations, text_start)
                )
            )

        hit_words = struct_array(
            start=to_char_offsets(starts[hit_idx]), end=to_char_offsets(ends[hit_idx])
        )
        return struct_array(
            n_words=np.diff(word_offsets),
            hit_words=pa.ListArray.from_arrays(
                np.searchsorted(hit_idx, word_offsets), hit_words
            ),
            item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        )

    def _matches(self, normalised: np.ndarray) -> np.ndarray:
        """Return a two-row array: the position of each match's trailing space, and its pattern index."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for index, pattern in enumerate(self._patterns):
                self._automaton.add_word(pattern, index)
            self._automaton.make_automaton()
        matches = (
            self._automaton.iter(normalised.tobytes().decode("latin-1"))
            if self._patterns
            else ()
        )
        return np.fromiter(matches, np.dtype((np.int64, 2))).T
