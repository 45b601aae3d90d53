from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.llm.repeats import remove_repeats, repeat_groups
from stationflow.llm.suffix_array import DIVERSE, find_maximal_repeats, sort_suffixes
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)


def reference_repeat_removal(rows: list[tuple], width: int) -> list[tuple]:
    encoded_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank_by_window = {}
    for _, rank, data in sorted(encoded_docs, key=lambda doc: doc[1]):
        for start in range(len(data) - width + 1):
            first_rank_by_window.setdefault(data[start : start + width], rank)
    results = []
    for doc_id, rank, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_rank_by_window[data[start : start + width]] < rank:
                removal_mask[start : start + width] = b"x" * width
        removed_spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                doc_id,
                removed_spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def overlapping_text_rows() -> list[tuple]:
    """Generate near-duplicates and texts built from fragments of about the minimum repeat length, some periodic."""
    rng = random.Random(0)
    source = generate_text(0, 150) + "a" * 120 + "ab\x00" * 50
    starts = [rng.randrange(len(source)) for _ in range(400)]
    fragments = [source[start : start + rng.randint(20, 70)] for start in starts]
    texts = ["".join(rng.sample(fragments, 4)) for _ in range(80)] + [
        replace_random_words(generate_text(7, 80), seed, 3) for seed in range(40)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "segments_per_array", "rows"),
    [
        (50, 20_000, overlapping_text_rows() + edge_case_rows()),
        (50, 2, overlapping_text_rows()),
        (7, 20_000, overlapping_text_rows()),
    ],
    ids=["usual", "crowded minimizers", "short strings"],
)
def test_remove_repeats_matches_brute_force_reference(
    spark, width, segments_per_array, rows
):
    result_df = remove_repeats(documents(spark, rows), width, segments_per_array)
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "removed", "kept"),
        reference_repeat_removal(rows, width),
    )
    assert_passthrough_columns_preserved(result_df)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.text("ab\x00", min_size=1, max_size=30))
def test_find_maximal_repeats_matches_brute_force_reference(text):
    starts_by_substring = defaultdict(list)
    for start in range(len(text)):
        for end in range(start + 2, len(text) + 1):
            starts_by_substring[text[start:end]].append(start)
    padded_text = f"^{text}$"
    expected = {
        repeat: starts
        for repeat, starts in starts_by_substring.items()
        if all(
            len({padded_text[start + offset] for start in starts}) > 1
            for offset in (0, len(repeat) + 1)
        )
    }

    data = np.frombuffer(text.encode(), np.uint8)
    suffix_array, lcp = sort_suffixes(
        data, np.arange(len(data)), np.full(len(data), len(data))
    )
    intervals = find_maximal_repeats(
        lcp, np.where(suffix_array > 0, data[suffix_array - 1].astype(int), DIVERSE), 2
    )
    assert {
        text[suffix_array[rank] :][:length]: sorted(suffix_array[rank : rank + count])
        for rank, count, length in intervals
    } == expected


def test_repeat_groups_list_each_occurrence_once(spark):
    passage = generate_text(0, 100)
    footer = generate_text(1, 12)
    rows = [
        (1, f"1{passage}2{passage}3"),
        (2, f"45{passage}6{footer}"),
        (3, footer),
        (3, footer),
    ]
    rows += [(4, generate_text(2, 50)), (5, None)]
    passage_size = len(passage.encode())
    footer_size = len(footer.encode())
    groups = defaultdict(list)
    for repeat_id, *occurrence in collect_sorted_rows(
        repeat_groups(documents(spark, rows))
    ):
        groups[repeat_id].append(tuple(occurrence))
    assert sorted(groups.values()) == [
        [(footer_size, 2, 2, passage_size + 3), (footer_size, 2, 3, 0)],
        [
            (passage_size, 3, 1, 1),
            (passage_size, 3, 1, passage_size + 2),
            (passage_size, 3, 2, 2),
        ],
    ]


def test_groups_are_maximal_complete_and_cover_every_repeated_window(spark):
    passage = generate_text(0, 150)
    rows = [
        (2000, passage),
        (2001, f"x{passage}y"),
        (2002, passage[200:700]),
        *overlapping_text_rows()[65:90],
    ]
    texts = {doc_id: text.encode() for doc_id, text in rows}

    def find_occurrences(substring: bytes) -> set:
        lookahead = b"(?=%s)" % re.escape(substring)
        return {
            (doc_id, match.start())
            for doc_id, data in texts.items()
            for match in re.finditer(lookahead, data)
        }

    groups = defaultdict(set)
    for repeat_id, length, count, doc_id, start in collect_sorted_rows(
        repeat_groups(documents(spark, rows))
    ):
        groups[repeat_id, texts[doc_id][start : start + length], count].add(
            (doc_id, start)
        )
    assert len({substring for _, substring, _ in groups}) == len(groups)
    assert (passage.encode(), 2) in {group[1:] for group in groups}
    for (_, substring, count), occurrences in groups.items():
        assert (
            occurrences == find_occurrences(substring) and count == len(occurrences) > 1
        )
        for offset in (-1, len(substring)):
            adjacent_bytes = [
                texts[doc_id][start + offset : start + offset + 1]
                for doc_id, start in occurrences
            ]
            assert b"" in adjacent_bytes or len({*adjacent_bytes}) > 1

    window_counts = Counter(
        data[start : start + 50]
        for data in texts.values()
        for start in range(len(data) - 49)
    )
    covered_windows = {
        (substring[start : start + 50], count)
        for _, substring, count in groups
        for start in range(len(substring) - 49)
    }
    assert {
        (window, count) for window, count in window_counts.items() if count > 1
    } <= covered_windows


@pytest.mark.parametrize("segments_per_array", [20_000, 2])
def test_finds_all_maximal_repeats_among_near_duplicates(spark, segments_per_array):
    rows = [
        (doc_id, replace_random_words(generate_text(7, 120), doc_id, 3))
        for doc_id in range(25)
    ] + [(25, "ab" * 150)] * 2
    texts = {doc_id: text.encode() for doc_id, text in rows}
    occurrences_by_window = defaultdict(list)
    expected = set()
    for doc_id, data in texts.items():
        for offset in range(len(data) - 49):
            occurrences_by_window[data[offset : offset + 50]].append((doc_id, offset))
    for occurrences in occurrences_by_window.values():
        for (left_id, offset), (right_id, start) in combinations(occurrences, 2):
            if (
                not offset
                or not start
                or texts[left_id][offset - 1] != texts[right_id][start - 1]
            ):
                expected.add(
                    os.path.commonprefix(
                        [texts[left_id][offset:], texts[right_id][start:]]
                    )
                )

    groups = defaultdict(list)
    for repeat_id, length, count, doc_id, start in collect_sorted_rows(
        repeat_groups(documents(spark, rows), 50, segments_per_array)
    ):
        groups[repeat_id, texts[doc_id][start : start + length], count].append(
            (doc_id, start)
        )
    assert (
        len(groups) == len(expected)
        and {substring for _, substring, _ in groups} == expected
    )
    for (_, substring, count), actual in groups.items():
        assert sorted(actual) == [
            (doc_id, offset)
            for doc_id, offset in occurrences_by_window[substring[:50]]
            if texts[doc_id].startswith(substring, offset)
        ]
        assert count == len(actual)


@pytest.mark.parametrize("job", [remove_repeats, repeat_groups])
def test_empty_input_returns_no_rows(spark, job):
    assert collect_sorted_rows(job(documents(spark, []))) == []
