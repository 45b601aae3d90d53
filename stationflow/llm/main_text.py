"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks. A bidirectional LSTM reads their vectors and decides on each
block knowing all blocks before and after it, so a one-word line within an article stays while a
long reader comment after it goes. Pages are labelled where they are scanned, without a shuffle.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from stationflow.llm.arrays import counts_to_offsets
from stationflow.llm.block_vectors import VECTOR_SIZE, block_vectors
from stationflow.llm.html_blocks import REGION_WORDS, Page
from stationflow.llm.lstm import SequenceLabeller
from stationflow.llm.page_layouts import compose_page
from stationflow.llm.tables import text_of
from stationflow.llm.tasks import map_slices

LabelledPage = tuple[Page, Sequence[bool]]

_MAX_WORD_LENGTH = 30
_BOILERPLATE_TAGS = frozenset(
    {"aside", "button", "dialog", "footer", "form", "label", "menu", "nav", "select"}
)
_BOILERPLATE_REGIONS = frozenset(REGION_WORDS) - {"article", "header"}


def extract_main_text(
    pages: DataFrame, labellers: Sequence[SequenceLabeller]
) -> DataFrame:
    """Add ``text``: the blocks of each row's whole ``html`` that the labellers, on average, take for main text.

    Character references are decoded, white space is collapsed, and blocks are joined in page order by
    one space. Scripts, styles and comments never count. A null or empty page gives the empty text,
    broken markup is read as far as it makes sense, and equal pages give equal texts. No page is cut short,
    an empty table stays empty, and all columns but an earlier ``text`` pass through.
    """
    return pages.withColumn(
        "text",
        map_slices(text_of("html"), partial(_predict_main_texts, labellers), "string"),
    )


def train_labellers(
    pages: DataFrame,
    sample_pages: int = 300,
    sample_page_bytes: int = 100_000,
    composed_pages: int = 2500,
    count: int = 4,
) -> list[SequenceLabeller]:
    """Train ``count`` labellers, each in a task of its own, for a crawl that has no labels.

    At most ``sample_pages`` pages of at most ``sample_page_bytes`` are drawn by hash. Those that mark a
    single ``<article>`` label themselves. Their words also fill ``composed_pages`` made-up layouts for each
    labeller, from which it learns to do without such markup. With labelled pages at hand, use ``fit_labeller``.
    """
    sources = pages.select(text_of("html").alias("html")).filter(
        octet_length("html").between(1, sample_page_bytes)
    )
    drawn = sources.filter(
        pmod(xxhash64("html"), lit(max(pages.count(), 1))) < 2 * sample_pages
    ).distinct()
    sample = [
        source for (source,) in drawn.orderBy(xxhash64("html")).take(sample_pages)
    ]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (
            number for batch in batches for number in batch["id"].to_pylist()
        ):
            seeds = range(number * composed_pages, (number + 1) * composed_pages)
            labeller = fit_labeller(
                _generate_examples(sample[number::count], seeds), number
            )
            yield pa.record_batch(
                {"number": [number], "weights": [pickle.dumps(labeller.weights)]}
            )

    trained = pages.sparkSession.range(count, numPartitions=count).mapInArrow(
        train, "number long, weights binary"
    )
    return [
        SequenceLabeller(pickle.loads(weights))
        for _, weights in sorted(trained.collect())
    ]


def fit_labeller(examples: Iterable[LabelledPage], seed: int = 0) -> SequenceLabeller:
    """Train a labeller on pages with a label for each block, true for main text."""
    labeller = SequenceLabeller.untrained(VECTOR_SIZE, seed=seed)
    labeller.fit(
        [
            (block_vectors([page]), np.array(labels, np.float32))
            for page, labels in examples
            if page.blocks
        ]
    )
    return labeller


def _predict_main_texts(
    labellers: Sequence[SequenceLabeller], sources: pa.Array
) -> pa.Array:
    pages = [Page(source) for source in sources.to_pylist()]
    vectors = block_vectors(pages)
    lengths = np.array([len(page.blocks) for page in pages])
    probabilities = np.mean(
        [labeller.probabilities(vectors, lengths) for labeller in labellers], axis=0
    )
    chosen = np.split(probabilities >= 0.5, counts_to_offsets(lengths)[1:-1])
    kept = (compress(page.blocks, keep) for page, keep in zip(pages, chosen))
    return pa.array([" ".join(block.text for block in blocks) for blocks in kept])


def _generate_examples(sources: Sequence[str], seeds: range) -> Iterator[LabelledPage]:
    """The pages that label themselves, and a composed page for each seed."""
    sample = [Page(source) for source in sources]
    yield from (
        (page, labels) for page in sample if any(labels := _labels_from_markup(page))
    )
    words = [
        word for page in sample for block in page.blocks for word in block.text.split()
    ]
    # The names of regions serve as filler where the sample has too few words, and no word may bloat the pages.
    words = [word[:_MAX_WORD_LENGTH] for word in words] + " ".join(
        REGION_WORDS.values()
    ).split() * 2
    for source, main_text in (compose_page(words, seed) for seed in seeds):
        page = Page(source)
        yield page, [block.text in main_text for block in page.blocks]


def _labels_from_markup(page: Page) -> list[bool]:
    """Whether each block lies in the page's article and is no furniture.

    Nothing unless the page has a single ``<article>`` and that holds an ``<h1>``, as it may else be a teaser.
    """
    inside, furniture = [False], [False]
    for tag, parent, _, regions, *_ in page.elements[1:]:
        inside.append(tag == "article" or inside[parent])
        furniture.append(
            furniture[parent]
            or tag in _BOILERPLATE_TAGS
            or bool(regions & _BOILERPLATE_REGIONS)
        )
    tags = [element.tag for element in compress(page.elements, inside)]
    if tags.count("article") != 1 or "h1" not in tags:
        return []
    return [
        inside[block.element] and not furniture[block.element] for block in page.blocks
    ]
