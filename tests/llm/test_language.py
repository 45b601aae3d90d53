from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from stationflow.llm.language import (
    identify_languages,
    keep_identified,
    train_language_filters,
)
from stationflow.llm.queries import language_predictions
from stationflow.llm.tables import read_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import assert_passthrough_columns_preserved, documents

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
NUM_LANGUAGES = 11


def generate_language_text(language: int, seed: int, num_words: int = 40) -> str:
    """Generate text in a synthetic language. All languages share the same alphabet."""
    language_rng = random.Random(language)
    syllables = [
        "".join(language_rng.choices("abcdefghiklmnoprstu", k=3)) for _ in range(25)
    ]
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            doc_id,
            generate_language_text(doc_id % NUM_LANGUAGES, doc_id),
            f"l{doc_id % NUM_LANGUAGES}",
        )
        for doc_id in range(30 * NUM_LANGUAGES)
    ]
    return documents(
        spark,
        [*rows, *rows[:5], (None, None, "unwritten"), (None, "ωωω", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def filters(labelled):
    return train_language_filters(labelled)


def test_predicts_held_out_languages_despite_wrong_labels(spark, data_root, tmp_path):
    sample_df = read_table(spark, str(data_root / "sf0.01"), "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    mislabelled_df = sample_df.withColumn(
        "lang", when(is_held_out, "wrong").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = (
        language_predictions(spark, str(tmp_path))
        .filter("held_out")
        .join(sample_df, "doc_id")
    )
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in collect_sorted_rows(
                    predictions_df, "lang_pred", "lang"
                )
            ]
        )
        >= 0.98
    )


def test_identify_languages_handles_edge_case_texts(spark, filters):
    cases = [(None, "und"), ("", "und"), ("12 ?!\x00", "und")]
    cases += [
        (generate_language_text(9, 1).upper(), "l9"),
        (generate_language_text(10, 1, 200_000), "l10"),
    ]
    identified_df = identify_languages(
        documents(spark, [(None, *case) for case in cases * 2], LABELLED_SCHEMA),
        filters,
    )
    for expected, predicted, score in collect_sorted_rows(
        identified_df, "lang", "lang_pred", "score"
    ):
        assert predicted == expected and (
            score == 0 if expected == "und" else 0.7 < score <= 1
        )
    assert_passthrough_columns_preserved(identified_df)


def test_scores_correct_for_filter_false_positives(spark, labelled):
    undersized_filters = train_language_filters(labelled, slots=1 << 12)
    assert undersized_filters.false_positive_rates[:NUM_LANGUAGES].min() > 0.3
    unknown_text = "".join(
        random.Random(0).choices(
            [chr(0x4E00 + offset) for offset in range(3000)], k=5000
        )
    )
    rows = [
        (0, unknown_text, None),
        *(
            (1, generate_language_text(language, 999, 200), f"l{language}")
            for language in range(NUM_LANGUAGES)
        ),
    ]
    identified_df = identify_languages(
        documents(spark, rows, LABELLED_SCHEMA), undersized_filters
    )
    (*_, unknown_score), *known_rows = collect_sorted_rows(
        identified_df, "lang", "lang_pred", "score"
    )
    assert unknown_score < 0.1 and all(
        lang == predicted for lang, predicted, _ in known_rows
    )


def test_drops_unidentified_texts_and_fills_missing_labels(spark, filters):
    rows = [
        (1, generate_language_text(3, 999), None),
        (2, generate_language_text(3, 999), "given"),
        (3, "ωωω ψψψ", "l3"),
        (4, None, "l3"),
    ]
    identified_df = keep_identified(documents(spark, rows, LABELLED_SCHEMA), filters)
    assert_same_rows(
        collect_sorted_rows(identified_df, "doc_id", "lang"), [(1, "l3"), (2, "given")]
    )
    assert_passthrough_columns_preserved(identified_df)


def test_language_is_undetermined_without_training_data(spark):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    unlabelled_df = documents(
        spark, [(1, "word", None), (2, "?", None)], LABELLED_SCHEMA
    )
    untrained_filters = train_language_filters(empty_df)
    assert collect_sorted_rows(identify_languages(empty_df, untrained_filters)) == []
    assert (
        collect_sorted_rows(
            identify_languages(unlabelled_df, untrained_filters), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(
        keep_identified(unlabelled_df, untrained_filters), "doc_id"
    ) == [(1,)]
