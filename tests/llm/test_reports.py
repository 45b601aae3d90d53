"""End-to-end tests for the built-in reports and the corpus pipeline."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stationflow.llm import queries
from stationflow.llm.tables import read_table, settle
from stationflow.specs import load_query_sql
from tests.comparing import assert_same_rows, collect_sorted_rows, sql_rows
from tests.feeds import make_arrow_table
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    documents,
    replace_random_words,
    generate_text,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.mark.parametrize(
    "query", [queries.line_dedup, queries.shingle_components, queries.benchmark_overlap]
)
def test_report_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    assert_same_rows(
        collect_sorted_rows(query(spark, str(data_dir))),
        sql_rows(load_query_sql(query), data_dir),
    )


@pytest.fixture
def corpus(tmp_path) -> str:
    pq.write_table(
        make_arrow_table([(1, generate_text(50, 30))], "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table([], DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_pipeline_stage_applies_only_expected_changes(spark, corpus):
    multiline_text = generate_text(1, 90)
    single_line_text = generate_text(2, 200, 200)
    unique_text = generate_text(3, 30)
    texts = {
        1: multiline_text,
        2: single_line_text,
        3: "12345 ?!",
        4: None,
        5: multiline_text,
        6: f"{unique_text}\n{multiline_text}",
        7: replace_random_words(single_line_text, 0, 1),
        8: f"{generate_text(4, 40)} {generate_text(50, 12)}",
        9: generate_text(5, 20_000),
        None: generate_text(6, 50),
    }
    rows = [
        (doc_id, text, None if doc_id == 2 else "xx", None, text and len(text))
        for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, [*rows, rows[1]], DOCUMENT_SCHEMA)
    input_columns = docs_df.columns
    doc_ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = settle(stage(spark, docs_df, corpus), name)
        doc_ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )

    assert doc_ids_per_stage == [
        [None, 1, 2, 2, 5, 6, 7, 8, 9],
        [None, 1, 2, 2, 6, 7, 8, 9],
        [None, 1, 2, 6, 8, 9],
        [None, 1, 2, 6, 9],
        [None, 1, 2, 6, 9],
    ]
    assert collect_sorted_rows(docs_df.filter("doc_id = 6"), "text", "n_chars") == [
        (unique_text, len(unique_text))
    ]
    assert collect_sorted_rows(docs_df.select("lang", "round_trips").distinct()) == [
        ("xx", True)
    ]
    assert_passthrough_columns_preserved(docs_df)


def test_pipeline_handles_empty_corpus(spark, corpus):
    result_df = corpus_pipeline.run(spark, corpus)
    assert result_df.columns == [
        *read_table(spark, corpus, "documents").columns,
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    assert result_df.isEmpty()
