from __future__ import annotations

import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest

from stationflow.llm import jaccard
from stationflow.llm.cliques import find_cliques
from stationflow.llm.components import connected_components
from stationflow.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.feeds import make_df
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    components,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    smallest_id,
)


def reference_jaccard_join(
    rows: list[tuple], threshold_percent: int = 75, shingle_size: int = 5
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
                if words
            }
        )

    def meets_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    edges = [
        pair
        for pair in itertools.combinations(range(len(rows)), 2)
        if meets_threshold(shingle_sets[pair[0]], shingle_sets[pair[1]])
    ]
    component_by_node = components(len(rows), edges)
    degrees = Counter(itertools.chain(*edges))
    component_ids = [
        smallest_id(rows[node][0] for node in component)
        for component in component_by_node
    ]
    return [
        (doc_id, len(shingle_sets[i]), component_ids[i], degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def similar_rows() -> list[tuple]:
    """Return near-duplicate clusters, a transitive chain, pairs at the threshold, short texts and shared boilerplate."""
    rng = random.Random(0)
    words = generate_text(9, 400).split()
    texts = [
        replace_random_words(generate_text(10 + i % 4, 100), i, rng.randrange(5))
        for i in range(160)
    ]
    texts += [" ".join(words[start : start + 60]) for start in range(0, 200, 7)]
    texts += [" ".join(words[300 : 304 + size]) for size in (40, 30, 22)]
    texts += ["One  two", "one\ttwo", "one two three", "É", "é"]
    texts += [
        f"{generate_text(20, 50)} {generate_text(30 + i, rng.randint(2, 25))}"
        for i in range(60)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("percent", "width", "block_rows", "rows"),
    [
        (75, 5, 1500, similar_rows() + edge_case_rows()),
        (75, 5, 7, similar_rows()),
        (50, 2, 30, similar_rows()),
    ],
    ids=["usual", "small blocks", "other parameters"],
)
def test_components_and_degrees_match_all_pairs_reference(
    spark, percent, width, block_rows, rows
):
    joined_df = jaccard_join(documents(spark, rows), percent / 100, width, block_rows)
    assert_same_rows(
        collect_sorted_rows(joined_df), reference_jaccard_join(rows, percent, width)
    )


def test_deduplication_keeps_smallest_id_per_component(spark):
    rows = similar_rows() + edge_case_rows()
    deduplicated_df = drop_near_duplicates(documents(spark, rows), block_rows=10)
    expected = {
        row
        for row, (doc_id, _, component_id, _) in zip(rows, reference_jaccard_join(rows))
        if doc_id == component_id
    }
    assert_same_rows(collect_sorted_rows(deduplicated_df, "doc_id", "text"), expected)
    assert_passthrough_columns_preserved(deduplicated_df)


def test_counts_near_identical_documents_without_tile_comparisons(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_link_tile", None)
    base_text = generate_text(0, 300)
    rows = [
        (doc_id, f"{replace_random_words(base_text, doc_id, 2)} copy{doc_id}")
        for doc_id in range(400)
    ]
    joined_df = jaccard_join(documents(spark, rows + rows[:5]), block_rows=20)
    assert collect_sorted_rows(joined_df, "component_id", "n_links") == [(0, 404)] * 405


def test_clique_excludes_nodes_not_guaranteed_to_meet_threshold(spark, tmp_path):
    # Two sets of size 7 sharing a core of 6 have a Jaccard similarity of exactly 0.75.
    # Node 4 is too large, and node 5 is missing too much of the core.
    rows = [
        (1, 7, 1, [10, 11]),
        (2, 7, 3, [10, 11]),
        (3, 6, 1, [10, 11]),
        (4, 8, 1, [10, 11]),
        (5, 3, 1, [10]),
    ]
    sets_df = spark.createDataFrame(
        rows, "node bigint, size bigint, copies bigint, column array<bigint>"
    )
    sets_df = sets_df.selectExpr(
        "*", "0 AS family", "array_repeat(3, size(column)) AS weight"
    )
    assert collect_sorted_rows(
        find_cliques(sets_df, Fraction(3, 4), 2, str(tmp_path))
    ) == [(1, 1, 4), (2, 1, 2), (3, 1, 4)]


def test_connected_components_maps_long_path_to_smallest_node(spark, tmp_path):
    path_nodes = random.Random(0).sample(range(-100, 100), 200)
    edges_df = make_df(
        spark,
        [*itertools.pairwise(path_nodes), (500, 501), (501, 500), (600, 600)],
        "a bigint, b bigint",
    )
    component_labels = collect_sorted_rows(
        connected_components(edges_df, str(tmp_path))
    )
    assert component_labels == [*((node, -100) for node in range(-99, 100)), (501, 500)]


@pytest.mark.parametrize("job", [jaccard_join, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, job):
    assert collect_sorted_rows(job(documents(spark, []))) == []
