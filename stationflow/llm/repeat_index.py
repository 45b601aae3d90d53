"""Index the repeated byte strings of a corpus with enhanced suffix arrays.

A suffix array of the whole corpus would not fit in one task, so it is partitioned by content. Every window
of ``min_bytes`` has a minimizer: its substring of about half that length with the smallest hash. Consecutive
windows with the same minimizer form a segment. Identical windows have identical minimizers, so they are
assigned to the same suffix array, and segments whose minimizer occurs only once need not be indexed.

1. Exclude exact duplicate texts, then shuffle only the minimizers to find those that recur.
2. Extract and deduplicate their segments.
3. For each minimizer bucket, sort the suffixes and scan the longest common prefix (LCP) intervals for maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substr,
    xxhash64,
)

from stationflow.llm.arrays import (
    find_equal_runs,
    expand_counts,
    mix64,
    counts_to_offsets,
    span_hashes,
    window_hashes,
)
from stationflow.llm.buckets import bucket_count, pack_buckets, unpack_field
from stationflow.llm.suffix_array import DIVERSE, find_maximal_repeats, sort_suffixes
from stationflow.llm.tables import KEY_TYPE, document_key, settle, text_of
from stationflow.llm.tasks import binary_array, iter_slices, struct_array, text_bytes

SEGMENT_KEY = ["minimizer", "segment"]
# Substituted for null document ids.
MAX_DOC_ID = 2**63 - 1

_TEXT_BYTES_PER_BUCKET = 16 << 20
_INDEX_SCHEMA = (
    "minimizer long, segment long, first_doc long, "
    "repeats array<struct<repeat: long, offset: long, length: long, first_doc: long>>"
)


class RepeatIndex(NamedTuple):
    """The materialized tables of a repeat index.

    Attributes:
        documents: One row per document ``key``, with its id ``doc``, its ``size`` and the id of its ``original``.
        places: Segment locations in the originals: ``key``, ``start``, ``size`` and the ``SEGMENT_KEY`` columns.
        segments: One row per distinct segment that has ``repeats``. Each segment and each repeat has a
            ``first_doc``, the smallest id of a document containing it.
    """

    documents: DataFrame
    places: DataFrame
    segments: DataFrame


def build_index(
    documents: DataFrame,
    dedup_key: Column,
    min_bytes: int,
    max_segments: int,
    work_dir: str,
) -> RepeatIndex:
    """Index the originals, i.e. the document with the smallest id for each ``dedup_key``.

    Each suffix array covers about ``max_segments`` segments. The tables are materialized in ``work_dir``.
    """
    texts, metadata = _with_originals(documents, dedup_key, work_dir)
    return RepeatIndex(
        metadata, *_index_originals(texts, metadata, min_bytes, max_segments, work_dir)
    )


def _with_originals(
    documents: DataFrame, dedup_key: Column, work_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the texts, and document metadata with ``size`` and ``original`` (the smallest ``doc`` per ``dedup_key``).

    In both DataFrames, ``unit`` is a hash of ``dedup_key``.
    """
    texts = documents.select(
        document_key().alias("key"),
        coalesce("doc_id", lit(MAX_DOC_ID)).alias("doc"),
        xxhash64(dedup_key).alias("unit"),
        F.hash(dedup_key).alias("check"),
        text_of().alias("text"),
    )
    metadata = settle(
        texts.withColumn("size", octet_length("text")).drop("text").distinct(),
        "documents",
        work_dir,
    )
    join_keys = ["unit", "check", "size"]
    originals = settle(
        metadata.groupBy(join_keys).agg(F.min("doc").alias("original")),
        "originals",
        work_dir,
    )
    return texts, metadata.join(originals, join_keys)


def _index_originals(
    texts: DataFrame,
    metadata: DataFrame,
    min_bytes: int,
    max_segments: int,
    work_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the locations of candidate segments in the originals, and the repeats in each distinct segment."""
    n_buckets = bucket_count(
        metadata.agg(F.sum("size")).first()[0], _TEXT_BYTES_PER_BUCKET
    )
    starts = metadata.filter(col("doc") == col("original")).join(
        _recurring_segments(texts, min_bytes, n_buckets), "unit"
    )
    starts = settle(starts.select("key", "starts"), "recurring", work_dir)
    candidate_texts = texts.select("key", "doc", "text").join(
        starts.hint("merge"), "key"
    )
    schema = f"key {KEY_TYPE}, doc long, start long, minimizer long, data binary"
    extracted = candidate_texts.mapInArrow(
        partial(_extract_segments, min_bytes), schema
    )
    locations = settle(extracted, "places", work_dir)
    segments = locations.groupBy("minimizer", "data").agg(
        F.min("doc").alias("first_doc"), F.count("*").alias("copies")
    )
    segments = settle(segments, "segments", work_dir).withColumn(
        "segment", xxhash64("data")
    )

    skewed_keys = settle(
        segments.groupBy("minimizer").count().filter(col("count") > max_segments),
        "crowded",
        work_dir,
    )
    bucket = pmod("minimizer", lit(bucket_count(segments.count(), max_segments)))
    bucketed = (
        segments.join(skewed_keys, "minimizer", "left_anti")
        .withColumn("bucket", bucket)
        .groupBy("bucket")
    )
    index = bucketed.applyInArrow(
        lambda table: _find_bucket_repeats(table, min_bytes), _INDEX_SCHEMA
    )
    index = index.union(
        _split_by_window(
            segments.join(skewed_keys, "minimizer", "left_semi"), min_bytes, work_dir
        )
    )
    locations = locations.withColumns(
        {"segment": xxhash64("data"), "size": F.length("data")}
    ).drop("doc", "data")
    return locations, settle(index, "index", work_dir)


class _Segments(NamedTuple):
    """Parallel arrays describing the segments of a slice of texts, ordered by position."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    minimizer: np.ndarray


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> _Segments:
    width = max((min_bytes - 1) // 2, 1)
    hashes = window_hashes(data, width)
    # Pack the position into the low 32 bits so one minimum yields both the smallest hash and its leftmost position.
    rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    n_compared = 1
    while step := min(n_compared, min_bytes - width + 1 - n_compared):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_compared += step

    sentinel = np.iinfo(np.uint32).max
    minimizer_pos = np.full(len(data), sentinel, np.uint32)
    minimizer_pos[: len(rolling_min)] = rolling_min.astype(np.uint32)
    text_idx, from_end = expand_counts(np.minimum(np.diff(offsets), min_bytes - 1))
    minimizer_pos[offsets[text_idx + 1] - 1 - from_end] = sentinel

    starts, n_windows = find_equal_runs(minimizer_pos)
    starts, n_windows = (
        starts[minimizer_pos[starts] != sentinel],
        n_windows[minimizer_pos[starts] != sentinel],
    )
    text_idx, _ = expand_counts(np.diff(np.searchsorted(starts, offsets)))
    return _Segments(
        text_idx,
        starts - offsets[text_idx],
        n_windows + min_bytes - 1,
        mix64(hashes[minimizer_pos[starts]]),
    )


def _recurring_segments(texts: DataFrame, min_bytes: int, n_buckets: int) -> DataFrame:
    """Return, per ``unit``, the ``starts`` of all segments whose minimizer occurs more than once.

    Hash collisions may add a few false positives.
    """

    def emit_minimizers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            chunk = chunk.take(
                find_equal_runs(chunk["unit"].to_numpy(), chunk["check"].to_numpy())[0]
            )
            segments = _split_into_segments(*text_bytes(chunk["text"]), min_bytes)
            units = chunk["unit"].to_numpy()[segments.text]
            indices, keys = _salt_local_repeats(segments.minimizer, units)
            tags = (keys >> 32).astype(np.uint32)
            starts = segments.start[indices].astype(np.int32)
            yield pack_buckets(
                keys % np.uint64(n_buckets),
                tags=tags,
                units=units[indices],
                starts=starts,
            )

    def filter_recurring(bucket: pa.Table) -> pa.Table:
        tags = unpack_field(bucket, "tags", np.uint32)
        order = np.argsort(tags)
        units = unpack_field(bucket, "units", np.int64)[order]
        starts = unpack_field(bucket, "starts", np.int32)[order]
        first_idx, counts = find_equal_runs(tags[order])
        differs_from_first = (units != units[first_idx].repeat(counts)) | (
            starts != starts[first_idx].repeat(counts)
        )
        is_recurring = np.logical_or.reduceat(differs_from_first, first_idx).repeat(
            counts
        )
        return pa.table({"unit": units[is_recurring], "start": starts[is_recurring]})

    # Salts depend on the slice contents, so a retried task must see its rows in the same order.
    sorted_texts = texts.select("unit", "check", "text").sortWithinPartitions(
        "unit", "check"
    )
    minimizers = sorted_texts.mapInArrow(
        emit_minimizers, "bucket long, tags binary, units binary, starts binary"
    )
    recurring_starts = minimizers.groupBy("bucket").applyInArrow(
        filter_recurring, "unit long, start int"
    )
    return recurring_starts.groupBy("unit").agg(collect_set("start").alias("starts"))


def _salt_local_repeats(
    keys: np.ndarray, units: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the record indices and shuffle keys to emit. To limit skew, a slice emits each unsalted key only once.

    Records that share a key within the slice get the same per-slice salt, so they are still grouped together.
    One of them is also emitted unsalted, to match records from other slices.
    """
    duplicate_idx = np.flatnonzero(_duplicate_mask(keys))
    duplicate_keys, first_idx = np.unique(keys[duplicate_idx], return_index=True)
    salted = keys.copy()
    salted[duplicate_idx] = mix64(
        keys[duplicate_idx] + keys.sum() + units.view(np.uint64).sum()
    )
    return np.concatenate(
        [np.arange(len(keys)), duplicate_idx[first_idx]]
    ), np.concatenate([salted, duplicate_keys])


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    pair_starts = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[pair_starts]] = is_duplicate[order[pair_starts + 1]] = True
    return is_duplicate


def _extract_segments(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row for each segment that begins at one of its text's ``starts``."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        data, offsets = text_bytes(chunk["text"])
        row_idx, _ = expand_counts(chunk["starts"].value_lengths().to_numpy())
        start_mask = np.zeros(len(data) + 1, bool)
        start_mask[
            np.minimum(
                offsets[row_idx] + chunk["starts"].flatten().to_numpy(), len(data)
            )
        ] = True
        segments = _split_into_segments(data, offsets, min_bytes)
        is_selected = start_mask[offsets[segments.text] + segments.start]
        text_idx, start, size, minimizer = (field[is_selected] for field in segments)
        segment_idx, byte_idx = expand_counts(size)
        segment_data = binary_array(
            data[(offsets[text_idx] + start)[segment_idx] + byte_idx],
            counts_to_offsets(size),
        )
        columns = [
            chunk["key"].take(text_idx),
            chunk["doc"].take(text_idx),
            start,
            minimizer.view(np.int64),
            segment_data,
        ]
        yield pa.record_batch(columns, ["key", "doc", "start", "minimizer", "data"])


def _find_bucket_repeats(segments: pa.Table, min_bytes: int) -> pa.Table:
    """Return the segments in one bucket that contain maximal repeats, along with those repeats."""
    data, offsets = text_bytes(segments["data"].combine_chunks())
    segment_idx, offset = expand_counts(np.diff(offsets) - min_bytes + 1)
    # A suffix whose first window is unique is in no LCP interval. A segment with duplicates is inserted twice.
    has_copies = (offset == 0) & (segments["copies"].to_numpy()[segment_idx] > 1)
    is_recurring = _duplicate_mask(
        window_hashes(data, min_bytes)[offsets[segment_idx] + offset]
    )
    suffixes = np.concatenate(
        [np.flatnonzero(is_recurring | has_copies), np.flatnonzero(has_copies)]
    )
    segment_idx = segment_idx[suffixes]
    offset = offset[suffixes]

    order, lcp = sort_suffixes(
        data, offsets[segment_idx] + offset, offsets[segment_idx + 1]
    )
    segment_idx = segment_idx[order]
    offset = offset[order]
    is_copy = order >= len(order) - has_copies.sum()
    positions = offsets[segment_idx] + offset
    prev_bytes = np.where(offset > 0, data[positions - 1].astype(np.int64), DIVERSE)
    first, count, length = np.fromiter(
        find_maximal_repeats(lcp, prev_bytes, min_bytes), np.dtype((np.int64, 3))
    ).T

    interval_idx, member_offset = expand_counts(count)
    members = first[interval_idx] + member_offset
    first_docs = np.minimum.reduceat(
        segments["first_doc"].to_numpy()[segment_idx[members]],
        counts_to_offsets(count)[:-1],
    )
    segment_order = np.argsort(segment_idx[members])
    segment_order = segment_order[~is_copy[members[segment_order]]]
    interval_idx = interval_idx[segment_order]
    members = members[segment_order]
    repeats = struct_array(
        repeat=span_hashes(data, positions[first], positions[first] + length).view(
            np.int64
        )[interval_idx],
        offset=offset[members],
        length=length[interval_idx],
        first_doc=first_docs[interval_idx],
    )
    starts, counts = find_equal_runs(segment_idx[members])
    matched_segments = segments.select([*SEGMENT_KEY, "first_doc"]).take(
        segment_idx[members[starts]]
    )
    return matched_segments.append_column(
        "repeats", pa.ListArray.from_arrays(counts_to_offsets(counts), repeats)
    )


def _split_by_window(segments: DataFrame, min_bytes: int, work_dir: str) -> DataFrame:
    """Build the index for skewed minimizers, which have too many distinct segments for one task.

    Their suffixes are partitioned by their first ``min_bytes``, which yields exactly the LCP intervals of that depth.
    """
    offsets = explode(sequence(lit(0).cast("long"), F.length("data") - min_bytes))
    window = substr("data", col("offset") + 1, lit(min_bytes))
    suffixes = segments.withColumn("offset", offsets).withColumn("data", window)
    intervals = suffixes.groupBy("data").agg(
        F.min("first_doc").alias("earliest"), F.sum("copies").alias("n")
    )
    members = suffixes.join(
        settle(intervals.filter(col("n") > 1), "intervals", work_dir), "data"
    )
    repeat = struct(
        xxhash64("data").alias("repeat"),
        "offset",
        lit(min_bytes).cast("long").alias("length"),
        col("earliest").alias("first_doc"),
    )
    return members.groupBy(*SEGMENT_KEY, "first_doc").agg(
        collect_list(repeat).alias("repeats")
    )
