from __future__ import annotations

import itertools
import random

import pytest
import regex

from stationflow.llm.spot_signatures import (
    SignatureExtractor,
    fingerprint_texts,
    match_signatures,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    components,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    smallest_id,
)
from tests.test_query_plans import get_plan_string


def reference_signatures(
    text: str | None, extractor: SignatureExtractor = SignatureExtractor()
) -> set:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    signatures = set()
    for i, word in enumerate(words):
        if word in extractor.anchors or not {
            *words[max(i - extractor.max_gap, 0) : i]
        } & {*extractor.anchors}:
            content_words = (
                words[j]
                for j in range(i + 1, len(words))
                if words[j] not in extractor.anchors
            )
            chain = itertools.islice(
                content_words,
                extractor.distance - 1,
                extractor.chain * extractor.distance,
                extractor.distance,
            )
            signatures.add((word, *chain))
    return signatures or {text or ""}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / (len(left) + len(right) - len(left & right))


def generate_text_with_stopwords(seed: int, num_words: int = 90) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice([word, word, "The", "of", "und"])
        for word in generate_text(seed, num_words).split()
    )


@pytest.mark.parametrize(
    "spotter",
    [SignatureExtractor(), SignatureExtractor(["the"], chain=3, distance=2, max_gap=4)],
)
def test_similarity_matches_size_pruned_jaccard_of_reference_signatures(spark, spotter):
    pairs = [
        (
            generate_text_with_stopwords(seed),
            replace_random_words(generate_text_with_stopwords(seed), seed, seed),
        )
        for seed in range(20)
    ]
    pairs += [
        (
            generate_text_with_stopwords(1, 400),
            generate_text_with_stopwords(1, 400)[:60],
        ),
        *itertools.pairwise(text for _, text in edge_case_rows()),
    ]
    pairs_df = documents(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "at int, text string, other string",
    )
    result_df = fingerprint_texts(pairs_df, "text", ["other"], 0.1, spotter)

    expected = []
    for i, pair in enumerate(pairs):
        left, right = (reference_signatures(text, spotter) for text in pair)
        passes_size_filter = (
            min(len(left), len(right)) / max(len(left), len(right)) >= 0.1
        )
        expected.append(
            (i, len(left), left == right, jaccard(left, right) * passes_size_filter)
        )
    actual = collect_sorted_rows(
        result_df, "at", "text_fingerprint", "other_fingerprint", "other_likeness"
    )
    assert_same_rows(
        [
            (i, len(left.split()), left == right, similarity)
            for i, left, right, similarity in actual
        ],
        expected,
    )
    assert_passthrough_columns_preserved(result_df)
    assert (
        "Python" not in get_plan_string(result_df)
        and get_plan_string(result_df).count("regexp_extract_all") == 2
    )


@pytest.mark.parametrize("threshold", [0.75, 0.4])
def test_groups_match_all_pairs_comparison(spark, threshold):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            replace_random_words(
                generate_text_with_stopwords(doc_id % 6), doc_id, rng.randrange(12)
            )[rng.choice([0, 0, 90]) :],
        )
        for doc_id in range(120)
    ]
    rows += edge_case_rows()
    signature_sets = [reference_signatures(text) for _, text in rows]
    pairs = itertools.combinations(range(len(rows)), 2)
    edges = (
        (left, right)
        for left, right in pairs
        if jaccard(signature_sets[left], signature_sets[right]) >= threshold
    )
    groups = components(len(rows), edges)
    min_doc_ids = [smallest_id(rows[node][0] for node in group) for group in groups]
    expected = [
        (doc_id, len(signature_sets[i]), min_doc_ids[i])
        for i, (doc_id, _) in enumerate(rows)
    ]
    assert_same_rows(
        collect_sorted_rows(match_signatures(documents(spark, rows), threshold)),
        expected,
    )


def test_empty_input_returns_no_fingerprints_or_groups(spark):
    assert (
        collect_sorted_rows(fingerprint_texts(documents(spark, [])))
        == collect_sorted_rows(match_signatures(documents(spark, [])))
        == []
    )
