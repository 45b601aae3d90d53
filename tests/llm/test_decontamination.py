"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from stationflow.llm.decontamination import drop_contaminated, find_overlap
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)

ITEM_SCHEMA = "item_id bigint, text string"


def reference_overlap(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[re.Match]:
        return list(
            re.finditer(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = [match[0] for match in tokenize(text)]
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(
                "" if item_id is None else str(item_id)
            )
    results = []
    for doc_id, text in rows:
        matches, hit_positions, matched_item_ids = tokenize(text), set(), set()
        words = tuple(match[0] for match in matches)
        for ngram_size in {*map(len, ngram_index)}:
            for start in range(len(words) - ngram_size + 1):
                if item_ids := ngram_index.get(words[start : start + ngram_size]):
                    hit_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids
        spans = [
            {"start": matches[i].start(), "end": matches[i].end()}
            for i in sorted(hit_positions)
        ]
        results.append((doc_id, len(words), spans, sorted(matched_item_ids)))
    return results


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 4000], ids=["one automaton", "several"]
)
def test_overlap_matches_brute_force_reference(spark, automaton_bytes):
    rng = random.Random(0)
    source_words = generate_text(1, 60).split() + generate_text(6, 60).split()
    items = [
        (item_id, " ".join(source_words[8 * item_id :][:25])) for item_id in range(12)
    ]
    items += [(2, "Short, ITEM"), (None, "観測"), (13, None), (14, "?!"), items[0]]

    def make_excerpt() -> str:
        words = source_words[rng.randrange(len(source_words)) :][: rng.randint(7, 14)]
        words += rng.choice([[], ["short", "item"], ["Short"]])
        separators = [" ", " ", ", ", "\n\n", "_"]
        return "".join(
            rng.choice([word, word.capitalize()]) + rng.choice(separators)
            for word in words
        )

    rows = [
        (
            doc_id,
            rng.choice(["", "x", "item ", "\U0001f600é "])
            + make_excerpt()
            + make_excerpt().rstrip(),
        )
        for doc_id in range(200)
    ]
    rows += edge_case_rows()
    overlap_df = find_overlap(
        documents(spark, rows),
        documents(spark, items, ITEM_SCHEMA),
        automaton_bytes=automaton_bytes,
    )
    assert_same_rows(
        collect_sorted_rows(overlap_df, "doc_id", "n_words", "hit_words", "item_ids"),
        reference_overlap(rows, items),
    )
    assert_passthrough_columns_preserved(overlap_df)


def test_drops_documents_matching_question_or_answer(spark):
    item = ("q1", "Which mast is tallest?", "The north mast")
    benchmark_df = documents(
        spark, [item], "item_id string, question string, answer string"
    )
    rows = [
        (1, "So: which MAST is tallest"),
        (2, "the north-mast."),
        (3, "the north masts"),
        (4, None),
    ]
    clean_df = drop_contaminated(
        documents(spark, rows), benchmark_df, fields=["question", "answer"]
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == rows[2:]
    assert_passthrough_columns_preserved(clean_df)


def test_handles_empty_corpus_or_benchmark(spark):
    empty_benchmark_df = documents(spark, [], ITEM_SCHEMA)
    assert collect_sorted_rows(
        find_overlap(documents(spark, [(1, "two words")]), empty_benchmark_df),
        "n_words",
        "hit_words",
    ) == [(2, [])]
    assert (
        collect_sorted_rows(
            find_overlap(
                documents(spark, []), documents(spark, [(1, "item")], ITEM_SCHEMA)
            )
        )
        == []
    )
