"""Build a feature vector for each text block of a page: tag paths, layout features and hashed term frequencies."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationflow.llm.arrays import expand_counts, span_hashes, word_spans
from stationflow.llm.html_blocks import BLOCK_TAGS, REGION_WORDS, Block, Page
from stationflow.llm.tasks import text_bytes

# Semantically similar tags share a feature dimension.
_TAG_GROUPS = (
    "a, article, aside, b strong, blockquote, button label legend option select, code pre, dialog, figcaption figure, "
    "footer, fieldset form, h1, h2, h3 h4 h5 h6, header, dd dl dt li ol ul, main, menu nav, p, section, table td th"
).split(", ")
_TAG_BITS = {
    tag: 1 << bit for bit, group in enumerate(_TAG_GROUPS) for tag in group.split()
}
_REGION_BITS = {
    region: 1 << bit for bit, region in enumerate(REGION_WORDS, len(_TAG_GROUPS))
}
_PATH_BITS = len(_TAG_GROUPS) + len(_REGION_BITS)
_HEADING_RANKS = {"h1": 2, "h2": 1}
_PATHS, _MEASURES, _WORD_BUCKETS = 3, 31, 32

VECTOR_SIZE = _PATHS * _PATH_BITS + _MEASURES + _WORD_BUCKETS


def block_vectors(pages: Sequence[Page]) -> np.ndarray:
    """Return a feature matrix with one row per block, in page and block order."""
    layouts = [_ProseLayout(page) for page in pages if page.blocks]
    paths = np.array([paths for layout in layouts for paths in layout.paths()], "<u8")
    bits = np.unpackbits(
        paths.view(np.uint8).reshape(-1, 8), axis=1, count=_PATH_BITS, bitorder="little"
    )
    layout_features = np.array(
        [features for layout in layouts for features in layout.measures()], np.float32
    )
    term_frequencies = _hashed_term_frequencies(
        [block.text for page in pages for block in page.blocks]
    )
    parts = [
        bits.reshape(-1, _PATHS * _PATH_BITS),
        layout_features.reshape(-1, _MEASURES),
        term_frequencies,
    ]
    return np.concatenate(parts, axis=1, dtype=np.float32)


class _RelativeView:
    """DOM paths and distances relative to an ``origin`` element. Paths exclude the origin and its ancestors."""

    def __init__(self, page: Page, element_bits: list[int], origin: int):
        self._elements = page.elements
        self._origin = page.elements[origin]
        ancestors = {0}
        while origin:
            ancestors.add(origin)
            origin = page.elements[origin].parent
        # For each element: its path below its lowest common ancestor with the origin, and that ancestor's depth.
        self.paths, self._forks = [], []
        for i, element in enumerate(page.elements):
            self.paths.append(
                0 if i in ancestors else self.paths[element.parent] | element_bits[i]
            )
            self._forks.append(
                element.depth if i in ancestors else self._forks[element.parent]
            )

    def measures(self, group: int) -> tuple[float, ...]:
        """Return features for an element's tree distance from the origin (up, then down) and whether classes match."""
        up = self._origin.depth - self._forks[group]
        down = self._elements[group].depth - self._forks[group]
        has_same_style = (
            self._origin.classes != ""
            and self._elements[group].style == self._origin.style
        )
        return up == 0, _scale_steps(up), _scale_steps(down), has_same_style


class _ProseLayout:
    """Distribution of non-link text in a page. A block's group is its nearest enclosing element with multiple blocks."""

    def __init__(self, page: Page):
        self._page = page
        elements = page.elements
        blocks = page.blocks
        self._amounts = [len(block.text) * (1 - block.link_share) for block in blocks]
        self._prose = [0.0] * len(elements)
        self._block_counts = [0] * len(elements)
        for block, prose_length in zip(blocks, self._amounts):
            self._prose[block.element] += prose_length
            self._block_counts[block.element] += 1
        for i in range(len(elements) - 1, 0, -1):
            self._prose[elements[i].parent] += self._prose[i]
            self._block_counts[elements[i].parent] += self._block_counts[i]

        element_bits = [0]
        self._boxes = [elements[0]]
        groups = [0]
        for i, element in enumerate(elements[1:], 1):
            element_bits.append(
                _TAG_BITS.get(element.tag, 0)
                + sum(map(_REGION_BITS.get, element.regions))
            )
            self._boxes.append(
                element if element.tag in BLOCK_TAGS else self._boxes[element.parent]
            )
            groups.append(i if self._block_counts[i] > 1 else groups[element.parent])
        self._groups = [groups[block.element] for block in blocks]
        self._has_article = any(
            element.tag in ("article", "main") for element in elements
        )

        prose_by_group = Counter()
        self._prose_by_style = Counter()
        for block, group, prose_length in zip(blocks, self._groups, self._amounts):
            prose_by_group[group] += prose_length
            self._prose_by_style[self._boxes[block.element].style] += prose_length
        self._claims = [self._claim_to_headline(block) for block in blocks]
        main_group = max(prose_by_group, key=prose_by_group.get)
        self._headline = (
            self._claims.index(max(self._claims))
            if max(self._claims) > 0
            else self._groups.index(main_group)
        )
        self._views = [
            _RelativeView(page, element_bits, origin)
            for origin in (0, self._groups[self._headline], main_group)
        ]

    def paths(self) -> Iterator[list[int]]:
        """Yield each block's tag paths relative to the root, the likely headline and the group with the most prose."""
        return (
            [view.paths[block.element] for view in self._views]
            for block in self._page.blocks
        )

    def measures(self) -> Iterator[tuple[float, ...]]:
        """Yield features for each block's content, its relation to the previous block and the surrounding prose."""
        blocks = self._page.blocks
        total = self._prose[0] + 1
        prev_depth = 0
        for i, (block, group) in enumerate(zip(blocks, self._groups)):
            container = self._boxes[block.element]
            yield (
                min(math.log(len(block.text)), 8) / 3,
                block.link_share,
                block.link_share > 0,
                block.text[-1] in ".!?",
                "©" in block.text,
                container.classes != "",
                self._claims[i] / 2,
                self._claims[self._headline] / 2,
                self._has_article,
                i == self._headline,
                i > self._headline,
                i == 0,
                i == len(blocks) - 1,
                _scale_steps(prev_depth - block.shared_depth),
                _scale_steps(container.depth - block.shared_depth),
                i > 0 and group == self._groups[i - 1],
                i > 0 and container.style == self._boxes[blocks[i - 1].element].style,
                self._amounts[i] / total,
                self._prose[group] / total,
                self._prose[self._page.elements[group].parent] / total,
                self._prose_by_style[container.style] / total,
                _scale_steps(math.log(self._block_counts[group])),
                self._block_counts[group] == len(blocks),
                *self._views[1].measures(group),
                *self._views[2].measures(group),
            )
            prev_depth = container.depth

    def _claim_to_headline(self, block: Block) -> float:
        title = self._page.title
        is_title = 3 * len(block.text) > len(title) and block.text in title
        return max(
            2 * is_title
            + _HEADING_RANKS.get(self._boxes[block.element].tag, 0)
            - block.link_share,
            0,
        )


def _scale_steps(steps: float) -> float:
    return min(max(steps, 0), 4) / 2


def _hashed_term_frequencies(texts: list[str]) -> np.ndarray:
    """Return the fraction of each text's words that falls in each hash bucket."""
    data, offsets = text_bytes(pc.ascii_lower(pa.array(texts, pa.large_string())))
    starts, ends = word_spans(data != ord(" "), offsets)
    counts = np.diff(np.searchsorted(starts, offsets))
    flat_idx = expand_counts(counts)[0] * _WORD_BUCKETS + (
        span_hashes(data, starts, ends) % _WORD_BUCKETS
    ).view(np.int64)
    return (
        np.bincount(flat_idx, minlength=len(texts) * _WORD_BUCKETS).reshape(
            -1, _WORD_BUCKETS
        )
        / counts[:, None]
    )
