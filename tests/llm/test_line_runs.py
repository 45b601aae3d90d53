from __future__ import annotations

import random

import pytest

from corpus_pipeline import remove_repeated_lines
from stationflow.llm.line_runs import delete_repeated_runs
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)


def reference_line_run_removal(rows: list[tuple], min_lines: int) -> list[tuple]:
    first_end_by_run, results = {}, {}
    for rank, (doc_id, text) in enumerate(
        sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    ):
        lines = (text or "").split("\n")
        non_blank_lines = [
            (line_number, content)
            for line_number, line in enumerate(lines)
            if (content := line.strip(" \t\r"))
        ]
        removed_lines = set()
        windows = [
            non_blank_lines[start : start + min_lines]
            for start in range(len(non_blank_lines) - min_lines + 1)
        ] or [non_blank_lines]
        windows += [[line] for line in non_blank_lines if len(line[1]) >= 50]
        for window in filter(None, windows):
            line_numbers, run = zip(*window)
            if first_end_by_run.setdefault(run, (rank, line_numbers[-1])) < (
                rank,
                line_numbers[0],
            ):
                removed_lines.update(range(line_numbers[0], line_numbers[-1] + 1))
        deduplicated_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_lines
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text if removed_lines else text,
            sorted(removed_lines),
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(2, 1), (3, 2), (6, 2), (1, 1)])
def test_winnowing_matches_reference_implementation(spark, min_lines, gram_lines):
    rng = random.Random(0)
    lines = ["a", "b", "c", "d", " a\r", "", " "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(40))))
        for doc_id in rng.sample(range(900), 60)
    ]
    rows += [(901, "x\n" * 20), *edge_case_rows()]
    result_df = delete_repeated_runs(documents(spark, rows), min_lines, gram_lines)
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "text", "removed_lines"),
        reference_line_run_removal(rows, min_lines),
    )
    assert_passthrough_columns_preserved(result_df)


def test_keeps_first_occurrence_and_short_repeats(spark):
    rows = [(2, "x\na\nb\n\nc\nd\ny"), (1, "a\nb\nc\nd"), (3, "a\nb\nz"), (4, "a\nw")]
    actual = collect_sorted_rows(
        delete_repeated_runs(documents(spark, rows)), "doc_id", "text"
    )
    assert actual == [(1, "a\nb\nc\nd"), (2, "x\ny"), (3, "z"), (4, "a\nw")]


@pytest.mark.parametrize(
    ("first", "later", "left"),
    [
        ("x\nHome\nContact", "y\nHome\n\nContact", "y"),
        (
            f"a\n{generate_text(0, 60, 60)}\nb",
            f"c\n{generate_text(0, 60, 60)}\nd",
            "c\nd",
        ),
        (generate_text(0, 20, 20), generate_text(0, 20, 20), ""),
        ("Hello.", "Hello.", ""),
        (
            f"{'é' * 49}\na\n{'é' * 50}",
            f" {'é' * 49}\nb\n{'é' * 50}\r",
            f" {'é' * 49}\nb",
        ),
    ],
    ids=[
        "two-line footer",
        "one-line passage",
        "one-line copy",
        "short copy",
        "long from 50 characters",
    ],
)
def test_removes_one_and_two_line_repeats(spark, first, later, left):
    rows = [(1, first, len(first)), (2, later, len(later))]
    docs_df = documents(spark, rows, "doc_id bigint, text string, n_chars bigint")
    assert collect_sorted_rows(delete_repeated_runs(docs_df), "doc_id", "text") == [
        (1, first),
        (2, left),
    ]
    stage_output = collect_sorted_rows(
        remove_repeated_lines(spark, docs_df, ""), "doc_id", "text", "n_chars"
    )
    assert stage_output == ([rows[0], (2, left, len(left))] if left else [rows[0]])


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(delete_repeated_runs(documents(spark, []))) == []
