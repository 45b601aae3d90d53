"""Build small synthetic corpora for the tests."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationflow.functions.columns import as_column
from tests.comparing import collect_sorted_rows
from tests.feeds import make_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "key",
    "Result",
    "node",
    "row",
    "runs",
    "repeated",
    "place",
    "size",
    "start",
    "count",
    "odd.name",
)


def generate_text(seed: int, num_words: int, words_per_line: int = 9) -> str:
    """Generate random words from ``seed``, with ``words_per_line`` words on each line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("bdfgklmnprstaeiouäé", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, and duplicate texts, rows and IDs."""
    short_text = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\n"),
        (-2, "?!"),
        (-1, "観測 \U0001d400\x00 É"),
        (1001, short_text),
        (1001, short_text),
        (1002, short_text),
        (None, short_text),
        (None, None),
        (1003, generate_text(3, 40)),
        (1003, generate_text(4, 40)),
        (1004, long_text),
        (2**62, f"{generate_text(5, 20)}\n{long_text}"),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a three-partition DataFrame with passthrough columns to expose name collisions."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit(name) for name in PASSTHROUGH_COLUMNS})
    )


def assert_passthrough_columns_preserved(df: DataFrame) -> None:
    assert collect_sorted_rows(
        df.select(*map(as_column, PASSTHROUGH_COLUMNS)).distinct()
    ) == [PASSTHROUGH_COLUMNS]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    component_by_node = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            for node in merged:
                component_by_node[node] = merged
    return component_by_node


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
