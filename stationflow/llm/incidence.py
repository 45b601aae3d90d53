"""Build the sparse incidence matrix of shingle sets by shingles, keeping only entries that can affect overlap.

Identical sets are deduplicated into one row. Columns with a single entry are dropped, and identical
columns are merged into one weighted column. All intersection sizes are preserved.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, inline, sort_array, struct

from stationflow.llm.arrays import (
    find_equal_runs,
    expand_counts,
    mix64,
    counts_to_offsets,
    span_hashes,
    word_spans,
)
from stationflow.llm.buckets import bucket_count, pack_buckets, unpack_field
from stationflow.llm.tables import document_key, text_of
from stationflow.llm.tasks import map_slices, iter_slices, struct_array, text_bytes

_SLICE_BYTES = 2 << 20
_ENTRIES_PER_BUCKET = 1 << 20
# A shingle is hot if at least _HOT_HOLDERS distinct sets in a slice contain it. Only the top _MAX_HOT are used.
_HOT_HOLDERS, _MAX_HOT = 8, 100_000
# Within a bucket, a shingle is identified by 39 more bits of its hash. Codes below this value index hot shingles.
_FIRST_PLAIN_CODE = 1 << 39
_CODE = np.dtype([("low", "<u4"), ("high", "u1")])


def profile_documents(documents: DataFrame, words: int) -> DataFrame:
    """Return each document's ``key``, shingle set hash (``node``), set ``size`` and ``hot`` shingle candidates."""
    schema = "node long, size long, hot array<struct<shingle: long, holders: long>>"
    profile = map_slices(
        text_of(), partial(_profile_texts, words), schema, _SLICE_BYTES
    )
    return documents.select(
        document_key().alias("key"), profile.alias("profile")
    ).select("key", "profile.*")


def build_incidence_rows(
    documents: DataFrame, profiles: DataFrame, words: int
) -> DataFrame:
    """Return one row per ``node`` with its ``shared`` shingle count and its ``entries``, rarest column first.

    Each entry has a ``rank`` (the column sort key), the ``column``, its ``lead`` (one of the smallest
    nodes in the column) and its ``weight`` in shingles.
    """
    hot_candidates = profiles.select("node", inline("hot")).groupBy("shingle")
    frequencies = hot_candidates.agg(
        F.sum("holders").alias("holders"), F.min("node").alias("lead")
    )
    top_shingles = (
        frequencies.orderBy(desc("holders"), "shingle")
        .limit(_MAX_HOT)
        .toArrow()
        .sort_by("shingle")
    )
    hot = _HotShingles(
        *(top_shingles[field].to_numpy() for field in _HotShingles._fields)
    )
    buckets = bucket_count(profiles.agg(F.sum("size")).first()[0], _ENTRIES_PER_BUCKET)

    texts = documents.select(text_of().alias("text"))
    postings = texts.mapInArrow(
        partial(_emit_postings, words, hot, buckets),
        "bucket long, codes binary, nodes binary",
    )
    entries = postings.groupBy("bucket").applyInArrow(
        lambda bucket: _shared_entries(bucket, hot),
        "node long, rank long, column long, lead long, weight long",
    )
    merged = (
        entries.repartition("node")
        .groupBy("node", "rank", "column", "lead")
        .agg(F.sum("weight").alias("weight"))
    )
    return merged.groupBy("node").agg(
        F.sum("weight").alias("shared"),
        sort_array(collect_list(struct("rank", "column", "lead", "weight"))).alias(
            "entries"
        ),
    )


class _HotShingles(NamedTuple):
    """Hot shingles in ascending order. Their postings are bucketed by node instead of by shingle to avoid skew."""

    shingle: np.ndarray
    holders: np.ndarray
    lead: np.ndarray


def _shingle_sets(
    texts: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, their text indices, and each text's set hash."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    starts, ends = word_spans((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    # Zero-pad each text's word hashes so that a short text yields one padded shingle.
    padded_offsets = counts_to_offsets(word_counts + words)
    padded = np.zeros(padded_offsets[-1] + words, np.uint64)
    text_idx, word_idx = expand_counts(word_counts)
    padded[padded_offsets[text_idx] + word_idx] = span_hashes(data, starts, ends)
    window_hashes = padded[: padded_offsets[-1]]
    for step in range(1, words):
        window_hashes = mix64(window_hashes) + padded[step : step + padded_offsets[-1]]

    counts = np.minimum(word_counts, np.maximum(word_counts - words + 1, 1))
    text_idx, word_idx = expand_counts(counts)
    shingles = mix64(window_hashes[padded_offsets[text_idx] + word_idx]).view(np.int64)
    for text_shingles in np.split(shingles, counts_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    distinct_idx, _ = find_equal_runs(text_idx, shingles)
    nodes = np.zeros(len(texts), np.int64)
    np.add.at(nodes, text_idx[distinct_idx], shingles[distinct_idx])
    return shingles[distinct_idx], text_idx[distinct_idx], nodes


def _profile_texts(words: int, texts: pa.Array) -> pa.Array:
    shingles, text_idx, nodes = _shingle_sets(texts, words)
    sizes = np.bincount(text_idx, minlength=len(texts))

    dedup_mask = np.isin(text_idx, np.unique(nodes, return_index=True)[1])
    shingles = shingles[dedup_mask]
    text_idx = text_idx[dedup_mask]
    values, frequencies = np.unique(shingles, return_counts=True)
    values = values[frequencies >= _HOT_HOLDERS]
    frequencies = frequencies[frequencies >= _HOT_HOLDERS]
    # Emit each hot shingle once, on the smallest node that contains it.
    hot_positions = np.flatnonzero(_search_sorted(values, shingles) >= 0)
    hot_positions = hot_positions[
        np.lexsort((nodes[text_idx[hot_positions]], shingles[hot_positions]))
    ]
    lead_text_idx = text_idx[hot_positions[counts_to_offsets(frequencies)[:-1]]]
    hot_candidates = struct_array(shingle=values, holders=frequencies).take(
        np.argsort(lead_text_idx)
    )
    hot = pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(lead_text_idx, minlength=len(texts))),
        hot_candidates,
    )
    return struct_array(node=nodes, size=sizes, hot=hot)


def _emit_postings(
    words: int, hot: _HotShingles, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the postings of each distinct shingle set in a partition, packed by bucket."""
    seen = set()
    for texts in (
        batch["text"][part]
        for batch in batches
        for part in iter_slices(batch["text"], _SLICE_BYTES)
    ):
        shingles, text_idx, nodes = _shingle_sets(texts, words)
        new_nodes = {
            node: idx for idx, node in enumerate(nodes.tolist()) if node not in seen
        }
        seen.update(new_nodes)
        dedup_mask = np.isin(text_idx, np.fromiter(new_nodes.values(), np.int64))
        shingles, nodes = shingles[dedup_mask], nodes[text_idx[dedup_mask]]

        hot_idx = _search_sorted(hot.shingle, shingles)
        int_codes = np.where(
            hot_idx >= 0,
            hot_idx,
            shingles >> 25 & _FIRST_PLAIN_CODE - 1 | _FIRST_PLAIN_CODE,
        )
        codes = np.empty(len(int_codes), _CODE)
        codes["low"], codes["high"] = int_codes & 0xFFFFFFFF, int_codes >> 32
        bucket_ids = np.where(hot_idx >= 0, nodes, shingles) % buckets
        yield pack_buckets(
            bucket_ids, codes=codes.view(f"V{_CODE.itemsize}"), nodes=nodes
        )


def _shared_entries(bucket: pa.Table, hot: _HotShingles) -> pa.Table:
    codes = unpack_field(bucket, "codes", _CODE)
    nodes = unpack_field(bucket, "nodes", np.int64)
    codes = codes["high"].astype(np.int64) << 32 | codes["low"]
    order = np.argsort(codes)
    starts, counts = find_equal_runs(codes[order])
    order = order[
        np.repeat((counts > 1) | (codes[order[starts]] < _FIRST_PLAIN_CODE), counts)
    ]
    order = order[np.lexsort((nodes[order], codes[order]))]
    order = order[find_equal_runs(codes[order], nodes[order])[0]]
    codes, nodes = codes[order], nodes[order]

    starts, counts = find_equal_runs(codes)
    rank = counts.copy()
    column = np.add.reduceat(mix64(nodes), starts).view(np.int64)
    lead = nodes[starts]
    is_hot = codes[starts] < _FIRST_PLAIN_CODE
    hot_idx = codes[starts[is_hot]]
    rank[is_hot], column[is_hot], lead[is_hot] = (
        hot.holders[hot_idx] + 2**40,
        hot.shingle[hot_idx],
        hot.lead[hot_idx],
    )

    shared_idx = np.flatnonzero(rank > 1)
    _, first_idx, weights = np.unique(
        column[shared_idx], return_index=True, return_counts=True
    )
    merged_idx, entry_idx = expand_counts(counts[shared_idx[first_idx]])
    col_idx = shared_idx[first_idx][merged_idx]
    fields = {
        "rank": rank[col_idx],
        "column": column[col_idx],
        "lead": lead[col_idx],
        "weight": weights[merged_idx],
    }
    return pa.table({"node": nodes[starts[col_idx] + entry_idx], **fields})


def _search_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if it is absent."""
    idx = np.searchsorted(sorted_values, values)
    return np.where(
        (idx < len(sorted_values)) & (np.append(sorted_values, 0)[idx] == values),
        idx,
        -1,
    )
