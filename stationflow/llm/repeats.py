"""List or remove the repeated byte strings of a corpus using its suffix array index."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    inline,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stationflow.functions.columns import bind
from stationflow.llm.arrays import mix64
from stationflow.llm.repeat_index import (
    MAX_DOC_ID,
    SEGMENT_KEY,
    RepeatIndex,
    build_index,
)
from stationflow.llm.suffix_array import DIVERSE, find_maximal_repeats
from stationflow.llm.tables import (
    document_key,
    settle,
    unused_column_name,
    text_of,
    join_findings,
)
from stationflow.storage import temporary_folder

# A group is identified by the relative positions of its occurrences and the start offset of the first one.
_GROUP_KEY = ["arrangement", "first_start"]
_FIRST_REACH = 128
_REACH_GROWTH = 16
_LAST_REACH = 1 << 15
_PARTS_SCHEMA = (
    "branch long, repeat_id long, length long, n_occurrences long, may_grow boolean"
)
_ROWS_PER_BATCH = 10_000


def remove_repeats(
    documents: DataFrame, min_bytes: int = 50, segments_per_array: int = 20_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``min_bytes`` substring that also occurs in a document with a smaller id.

    Adds ``removed``, the maximal removed ranges as ``start`` and ``end`` byte offsets, and ``kept``, the remaining
    bytes. ``kept`` is binary because a range boundary can split a multi-byte character. Existing columns with
    these two names are replaced, and all others are preserved.

    Substrings are matched against the original input and never span documents. Null text is treated as empty,
    a null id sorts last, and rows with the same id are not deduplicated against each other. Long texts are not
    truncated, and empty input yields empty output. ``segments_per_array`` bounds memory without affecting results.
    """
    with temporary_folder(documents.sparkSession, "repeats") as work_dir:
        # Index only the first of any identical texts. It has all their substrings, and the duplicates are removed in full.
        index = build_index(
            documents, text_of(), min_bytes, segments_per_array, work_dir
        )
        is_duplicate = (col("doc") > col("original")) & (col("size") >= min_bytes)
        duplicates = index.documents.filter(is_duplicate).select(
            "key", lit(0).alias("start"), col("size").alias("end")
        )
        # All repeats in a segment contain its minimizer, so their union is one contiguous range.
        earlier_repeats = F.filter(
            "repeats", lambda repeat: repeat["first_doc"] < col("first_doc")
        )
        covered_ranges = index.segments.select(
            *SEGMENT_KEY,
            "first_doc",
            array_min(earlier_repeats["offset"]).alias("low"),
            array_max(
                transform(
                    earlier_repeats, lambda repeat: repeat["offset"] + repeat["length"]
                )
            ).alias("high"),
        )
        is_duplicate_segment = coalesce("key.doc_id", lit(MAX_DOC_ID)) > col(
            "first_doc"
        )
        spans = index.places.join(covered_ranges, SEGMENT_KEY).select(
            "key",
            (col("start") + when(is_duplicate_segment, 0).otherwise(col("low"))).alias(
                "start"
            ),
            (
                col("start")
                + when(is_duplicate_segment, col("size")).otherwise(col("high"))
            ).alias("end"),
        )
        runs = (
            _with_run(spans.dropna().union(duplicates), "key")
            .groupBy("key", "run")
            .agg(F.max("end").alias("end"))
        )
        removed = runs.groupBy("key").agg(
            sort_array(collect_list(struct(col("run").alias("start"), "end")))
        )
        removed = settle(removed.toDF("key", "runs"), "repeated-bytes")

    temp_col = unused_column_name(documents, "runs")
    runs = coalesce(col(temp_col), array())
    remaining_bytes = bind(
        text_of().cast("binary"), lambda data: _remove_byte_runs(data, runs)
    )
    return (
        join_findings(documents, removed, temp_col)
        .withColumns({"removed": runs, "kept": remaining_bytes})
        .drop(temp_col)
    )


def repeat_groups(
    documents: DataFrame, min_bytes: int = 50, segments_per_array: int = 20_000
) -> DataFrame:
    """Find all occurrences of every maximal repeat of at least ``min_bytes``, within or across documents.

    Returns one row per occurrence: ``repeat_id``, ``length``, ``n_occurrences``, ``doc_id`` and the byte offset
    ``start``. No group can be extended in either direction without losing an occurrence, and every repeated
    substring of ``min_bytes`` is contained in a group with exactly the same occurrences. Null texts have no repeats,
    and duplicate rows count as one document. For periodic text, the row count is quadratic in its length.
    """
    with temporary_folder(documents.sparkSession, "repeats") as work_dir:
        index = build_index(
            documents, document_key(), min_bytes, segments_per_array, work_dir
        )
        groups = _extend_repeats(
            _merge_across_segments(index, work_dir), documents, work_dir
        )
        return settle(
            groups.select(
                "repeat_id", "length", "n_occurrences", "key.doc_id", "start"
            ),
            "repeat-groups",
        )


def _merge_across_segments(index: RepeatIndex, work_dir: str) -> DataFrame:
    """Return repeat occurrences, merging overlapping repeats whose occurrences have the same relative positions."""
    repeat_key = ["minimizer", "repeat"]
    occurrences = index.places.join(index.segments, SEGMENT_KEY).select(
        "minimizer", "key", "start", inline("repeats")
    )
    occurrences = occurrences.select(
        *repeat_key, "length", "key", (col("start") + col("offset")).alias("start")
    )
    occurrences = settle(occurrences.distinct(), "occurrences", work_dir)

    anchors = settle(
        occurrences.groupBy(repeat_key).agg(
            F.min(struct("key", "start")).alias("head")
        ),
        "heads",
        work_dir,
    )
    repeats = (
        occurrences.join(anchors, repeat_key)
        .groupBy(*repeat_key, "length", "head")
        .agg(
            bit_xor(xxhash64("key", col("start") - col("head.start"))).alias(
                "arrangement"
            ),
            count("*").alias("n_occurrences"),
        )
    )
    spans = repeats.filter("n_occurrences > 1").selectExpr(
        "*", "head.*", "head.start + length AS end"
    )
    runs = _with_run(spans, "arrangement").groupBy(
        "arrangement", col("run").alias("first_start"), "n_occurrences"
    )
    groups = runs.agg(
        min_by(struct(repeat_key), "start").alias("opening"), F.max("end").alias("end")
    )
    groups = groups.selectExpr(
        "opening.*", *_GROUP_KEY, "end - first_start AS length", "n_occurrences"
    )
    return (
        occurrences.drop("length")
        .join(settle(groups, "groups", work_dir), repeat_key)
        .drop(*repeat_key)
    )


def _extend_repeats(
    occurrences: DataFrame, documents: DataFrame, work_dir: str
) -> DataFrame:
    """Return the occurrences of all maximal repeats that have one of the groups as a prefix.

    A maximal repeat begins with the group of its first window, so groups only extend to the right. Each iteration
    reads further ahead, splits groups where their occurrences diverge, and continues with subgroups that still match.
    """
    texts = documents.select(
        document_key().alias("key"), text_of().cast("binary").alias("data")
    )
    # Among groups that start at the same position, the one with the most occurrences is a superset of the others.
    largest_group = max_by(
        struct(xxhash64(*_GROUP_KEY).alias("repeat_id"), "length"), "n_occurrences"
    )
    seeds = (
        occurrences.groupBy("key", "start")
        .agg(largest_group.alias("seed"))
        .select("key", "start", "seed.*")
    )
    active = settle(seeds, "seeds", work_dir)
    reach = _FIRST_REACH
    results = []
    while not results or not active.isEmpty():
        spans = active.groupBy("key").agg(
            collect_list(struct("repeat_id", "start", "length")).alias("spots")
        )
        contexts = texts.join(spans, "key").select(
            "key", inline(_extract_contexts(col("data"), col("spots"), reach))
        )
        contexts = settle(
            contexts.distinct().withColumn("branch", xxhash64("repeat_id", "after")),
            "context",
            work_dir,
        )
        prev_byte = (
            when(F.min("before") == F.max("before"), F.min("before"))
            .otherwise(DIVERSE)
            .alias("before")
        )
        branches = contexts.groupBy("repeat_id", "length", "after", "branch").agg(
            prev_byte, count("*").alias("copies")
        )
        sorted_branches = branches.repartition("repeat_id").sortWithinPartitions(
            "repeat_id", "after"
        )
        subgroups = settle(
            sorted_branches.mapInArrow(partial(_split_groups, reach), _PARTS_SCHEMA),
            "parts",
            work_dir,
        )
        extended = settle(
            contexts.select("branch", "key", "start").join(subgroups, "branch"),
            "found",
            work_dir,
        )
        results.append(extended.filter(~col("may_grow")))
        active = extended.filter("may_grow")
        reach = min(reach * _REACH_GROWTH, _LAST_REACH)
    return reduce(DataFrame.union, results)


def _extract_contexts(data: Column, spans: Column, reach: int) -> Column:
    """Add ``before`` (the preceding byte value) and ``after`` (up to ``reach`` following bytes) to each span."""

    def add_context(data: Column, span: Column) -> Column:
        prev_byte = conv(F.hex(substr(data, span["start"], lit(1))), 16, 10).cast("int")
        after = substr(data, span["start"] + span["length"] + 1, lit(reach))
        return span.withField(
            "before", when(span["start"] > 0, prev_byte).otherwise(DIVERSE)
        ).withField("after", after)

    return bind(
        data, lambda data: transform(spans, lambda span: add_context(data, span))
    )


def _split_groups(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split groups into subgroups. Input branches must be sorted; each represents occurrences with the same ``after``."""
    groups = groupby(
        (row for batch in batches for row in batch.to_pylist()),
        itemgetter("repeat_id", "length"),
    )
    output_rows = (
        row
        for (_, length), branches in groups
        for row in _emit_interval_rows(branches, length, reach)
    )
    while rows := list(islice(output_rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows)


def _emit_interval_rows(
    branches: Iterator[dict], length: int, reach: int
) -> Iterator[dict]:
    """Yield a row for each branch in each left-diverse LCP interval of one group.

    Only the most recent branch's bytes are held in memory.
    """
    leaves, previous = [], b""
    for row in branches:
        leaves.append(
            (
                row["branch"],
                row["copies"],
                row["before"],
                length + _common_prefix_length(previous, row["after"]),
            )
        )
        previous = row["after"]
        # Insert a branch with multiple occurrences twice so that it forms its own interval.
        if row["copies"] > 1:
            leaves.append((row["branch"], 0, row["before"], length + len(previous)))
    branch_ids, counts, prev_bytes, lcp = np.array(leaves, np.int64).T
    for first, n_leaves, depth in find_maximal_repeats(
        np.append(lcp[1:], 0), prev_bytes, length
    ):
        members = slice(first, first + n_leaves)
        repeat = {
            "repeat_id": mix64(
                branch_ids[members][:1].view(np.uint64) + np.uint64(depth)
            )
            .view(np.int64)
            .item(),
            "length": depth,
            "n_occurrences": counts[members].sum().item(),
            "may_grow": depth == length + reach,
        }
        yield from (
            {"branch": branch_id, **repeat}
            for branch_id in branch_ids[members][counts[members] > 0].tolist()
        )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(left), len(right))
    return (
        size
        - (
            (int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])).bit_length()
            + 7
        )
        // 8
    )


def _with_run(spans: DataFrame, *partition_cols: str) -> DataFrame:
    """Group overlapping or adjacent spans (gaps and islands), adding each group's start offset as ``run``."""
    window = Window.partitionBy(*partition_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_run_starts = spans.withColumn(
        "run", when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    )
    return with_run_starts.withColumn(
        "run", F.max("run").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def _remove_byte_runs(data: Column, runs: Column) -> Column:
    """Return the bytes outside the sorted ``runs``.

    The remaining chunks are concatenated as strings, which Spark does without validating UTF-8.
    """
    starts = array_prepend(runs["end"], 0)
    ends = array_append(runs["start"], F.length(data))
    chunks = zip_with(
        starts,
        ends,
        lambda start, end: substr(data, start + 1, end - start).cast("string"),
    )
    return array_join(chunks, "").cast("binary")
