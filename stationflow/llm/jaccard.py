"""Exact Jaccard similarity self-join on word shingle sets, using blocked sparse matrix multiplication.

Given the set-by-shingle incidence matrix A, the product of A and its transpose holds all pairwise
intersection sizes. Bounds derived from the set sizes prune nearly all of that product:

- Rows with too few shingles in common with other rows are dropped.
- Prefix filtering: with columns ordered rarest first, two linked rows must share a column in their
  prefixes. A row's prefix is the columns at which its remaining weight still meets the threshold,
  so frequent shingles rarely generate candidate pairs.
- Size filtering: a row is sent only to the tiles of blocks that share a prefix column with it and
  have a compatible size range.
- Rows close enough to a common core that they must all be linked form a clique and skip pairwise comparison.

Similar rows are assigned to the same block, and block size is bounded. Each tile (a pair of blocks)
returns a spanning forest of its links and a link count per row, never the pairs themselves.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stationflow.functions.columns import as_column
from stationflow.llm.arrays import expand_counts, counts_to_offsets
from stationflow.llm.cliques import find_cliques
from stationflow.llm.components import (
    components_by_pivots,
    connected_components,
    min_per_component,
)
from stationflow.llm.incidence import profile_documents, build_incidence_rows
from stationflow.llm.tables import document_key, settle, unused_column_name
from stationflow.storage import temporary_folder

# Per-row overhead when sizing blocks, in matrix entries, since a tile stores a count for each pair of rows.
_ROW_LOAD = 400
_SPARSE_HOLDERS, _PANEL_COLUMNS = 4, 1024


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.75,
    words: int = 5,
    block_rows: int = 1500,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Each document is represented by its
    set of ``words``-word shingles, compared by hash; a shorter document forms a single shingle. Two
    rows are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is the
    smallest id in the row's connected component, including its own, with null ids sorted last. Text
    that is null or has no words has an empty set and no links. Duplicate rows are linked like any other
    copies. Text is never truncated, other columns are ignored, and empty input returns no rows.

    Identical sets are processed once, and close copies of a common text take linear time. Only for n
    less similar copies does counting links require (n / ``block_rows``)^2 tiles of bounded size.
    ``drop_near_duplicates`` avoids that cost because it does not need the counts.
    """
    with temporary_folder(documents.sparkSession, "jaccard") as temp_dir:
        matrix = _IncidenceMatrix(documents, threshold, words, block_rows, temp_dir)
        links = settle(
            matrix.multiply(matrix.prefixes.withColumn("pivot", lit(True))),
            "links",
            temp_dir,
        )
        sets = min_per_component(
            matrix.sets,
            connected_components(links.select("node", "root"), temp_dir),
            temp_dir,
        )
        sets = sets.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        joined = matrix.profiles.join(
            settle(sets.drop("size"), "components", temp_dir), "node", "left"
        ).select(
            "key.doc_id",
            col("size").alias("n_shingles"),
            coalesce("first", "key")["doc_id"].alias("component_id"),
            (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
        )
        return settle(joined, "jaccard-join")


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.75,
    words: int = 5,
    block_rows: int = 1500,
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, as defined by ``jaccard_join``.

    Rows with the same id and text are deduplicated. Texts without words belong to no component and are kept.
    All columns pass through unchanged, regardless of their names, and empty input returns no rows.
    """
    with temporary_folder(documents.sparkSession, "jaccard") as temp_dir:
        matrix = _IncidenceMatrix(documents, threshold, words, block_rows, temp_dir)
        star_edges = components_by_pivots(
            matrix.prefixes, lambda df: matrix.multiply(df).drop("links"), temp_dir
        )
        min_keys = (
            min_per_component(matrix.sets, star_edges, temp_dir)
            .join(star_edges, "node", "left_anti")
            .select("first")
        )
        empty_doc_keys = (
            matrix.profiles.filter(col("size") == 0).select("key").distinct()
        )
        keys_to_keep = settle(min_keys.union(empty_doc_keys), "kept-documents")

    key_col = unused_column_name(documents, "key")
    rank_col = unused_column_name(documents, "place")
    keyed = documents.withColumn(key_col, document_key())
    tiebreaker = to_json(
        struct(
            key_col, *(as_column(name) for name in documents.columns if name != "text")
        )
    )
    ranked = keyed.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    )
    return (
        ranked.filter(col(rank_col) == 1)
        .join(keys_to_keep.toDF(key_col), key_col, "left_semi")
        .drop(key_col, rank_col)
    )


class _IncidenceMatrix:
    """Materialized tables for one join: document ``profiles``, their distinct non-empty ``sets``, and the blocks."""

    def __init__(
        self,
        documents: DataFrame,
        threshold: float,
        words: int,
        block_rows: int,
        temp_dir: str,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._folder = temp_dir
        self.profiles = settle(
            profile_documents(documents, words), "profiles", temp_dir
        )
        sets = self.profiles.filter(col("size") > 0).groupBy("node", "size")
        self.sets = settle(
            sets.agg(F.min("key").alias("first"), F.count("*").alias("copies")),
            "sets",
            temp_dir,
        )

        rows = build_incidence_rows(documents, self.profiles, words).join(
            self.sets, "node"
        )
        rows = rows.filter(self._reaches(col("shared"), col("size"))).withColumn(
            "prefix", self._prefix_length()
        )
        # Block on the ``lead`` of the most frequent prefix column, which near-duplicates usually share.
        blocking_key = element_at("entries", col("prefix"))["lead"].alias("home")
        # If a majority of a row's columns share a ``lead``, the median is that value.
        median_lead = get(
            sort_array("entries.lead"), shiftright(F.size("entries"), 1)
        ).alias("family")
        rows = rows.select(
            "node",
            "size",
            "copies",
            "prefix",
            blocking_key,
            median_lead,
            "entries.column",
            "entries.weight",
        )
        rows = settle(rows, "rows", temp_dir)

        self._cliques = find_cliques(rows, self._threshold, block_rows, temp_dir)
        in_clique = col("root").isNotNull()
        rows = rows.join(self._cliques.select("node", "root"), "node", "left")
        rows = rows.withColumn(
            "home", when(in_clique, xxhash64("root")).otherwise(col("home"))
        )

        load = F.sum(F.size("column") + _ROW_LOAD) / (block_rows * _ROW_LOAD)
        part_counts = settle(
            rows.groupBy("home")
            .agg(ceil(load).alias("parts"))
            .filter(col("parts") > 1),
            "parts",
            temp_dir,
        )
        rows = rows.join(part_counts, "home", "left").fillna(1, ["parts"])
        self._rows = rows.withColumn("block", xxhash64("home", pmod("node", "parts")))
        # Index each clique as one block, regardless of its ``parts``, so its own rows can skip it in a single check.
        prefixes = self._rows.select(
            "node",
            "size",
            when(in_clique, col("home")).otherwise(col("block")).alias("block"),
            when(in_clique, col("parts")).alias("parts"),
            F.slice("column", 1, col("prefix")).alias("column"),
        )
        self.prefixes = settle(prefixes, "prefixes", temp_dir).withColumn(
            "column", explode("column")
        )

    def multiply(self, prefixes: DataFrame) -> DataFrame:
        """Compute the tiles that compare each column's ``pivot`` rows with all rows in that column.

        For each row with links in a tile or clique, return its ``node``, the ``root`` of its local
        component, and ``links``, the number of documents it is linked to in that tile or clique.
        """
        block_stats = prefixes.groupBy("column", "block", "parts").agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.max("pivot").alias("has_pivot"),
        )
        pivot_flags = explode(
            when(col("has_pivot"), lit([True, False])).otherwise(lit([True]))
        )
        block_index = block_stats.withColumn("pivot", pivot_flags).groupBy(
            "column", "pivot"
        )
        block_index = block_index.agg(
            collect_list(struct("block", "parts", "smallest", "largest")).alias(
                "blocks"
            )
        )

        def is_candidate(block: Column) -> Column:
            size = col("size")
            is_own_clique = block["parts"].isNotNull() & (
                block["block"] == col("block")
            )
            return (
                self._reaches(block["largest"], size)
                & self._reaches(size, block["smallest"])
                & ~is_own_clique
            )

        candidates = prefixes.join(
            settle(block_index, "blocks", self._folder), ["column", "pivot"]
        ).groupBy("node")
        candidate_blocks = flatten(
            transform(F.filter("blocks", is_candidate), _expand_block_parts)
        )
        candidates = candidates.agg(
            array_distinct(flatten(collect_set(candidate_blocks))).alias("others")
        )
        replicated_rows = self._rows.join(candidates, "node").withColumn(
            "other", explode("others")
        )
        tiles = replicated_rows.select(
            least("block", "other").alias("left"),
            greatest("block", "other").alias("right"),
            *("block", "node", "size", "copies", "column", "weight"),
        )
        threshold = self._threshold
        links = tiles.groupBy("left", "right").applyInArrow(
            lambda tile: _link_tile(tile, threshold), "node long, root long, links long"
        )
        return links.union(self._cliques)

    def _reaches(self, value: Column, total: Column) -> Column:
        return value * self._threshold.denominator >= total * self._threshold.numerator

    def _prefix_length(self) -> Column:
        def accumulate(acc: Column, weight: Column) -> Column:
            length = acc["length"] + self._reaches(acc["left"], col("size")).cast("int")
            return struct((acc["left"] - weight).alias("left"), length.alias("length"))

        initial = struct(col("shared").alias("left"), lit(0).alias("length"))
        return aggregate("entries.weight", initial, accumulate)["length"]


def _expand_block_parts(listed: Column) -> Column:
    """Expand a block index entry into block ids: one per part for a clique, otherwise the block's own id."""
    part_ids = transform(
        sequence(lit(0), listed["parts"] - 1),
        lambda part: xxhash64(listed["block"], part),
    )
    return coalesce(part_ids, array(listed["block"]))


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("node").combine_chunks()
    block, node, size, copies = (
        tile[name].to_numpy() for name in ("block", "node", "size", "copies")
    )
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("left", "right")
    )
    overlap = _compute_overlaps(
        tile["column"].chunk(0), tile["weight"].chunk(0), left, right
    )
    # Test overlap / (left size + right size - overlap) >= threshold, cross-multiplied to keep values integral.
    overlap *= threshold.numerator + threshold.denominator
    overlap -= threshold.numerator * size[right]
    adjacency = (overlap >= threshold.numerator * size[left, None]) & (
        left[:, None] != right
    )

    link_counts = np.zeros(len(node), np.int64)
    link_counts[left], link_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )
    roots = node[_local_roots(adjacency, left, right, len(node))]
    return pa.table({"node": node, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _local_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray, count: int
) -> np.ndarray:
    """Return the smallest row index in each row's connected component within a tile.

    Repeatedly hook each root onto its smallest neighbour and compress paths until convergence.
    """
    roots = np.arange(count, dtype=np.int32)
    prev_roots = None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        for src, dst, matrix in ((left, right, adjacency), (right, left, adjacency.T)):
            np.minimum.at(
                roots,
                prev_roots[src],
                np.where(matrix, prev_roots[dst], count).min(axis=1, initial=count),
            )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _compute_overlaps(
    columns: pa.ListArray, weights: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes by multiplying the ``left`` rows by the transpose of the ``right`` rows.

    Each sparse column adds its weight to every pair of rows that contain it. The remaining columns
    are multiplied as dense panels.
    """
    row, _ = expand_counts(columns.value_lengths().to_numpy())
    order = np.argsort(columns.flatten().to_numpy())
    row = row[order]
    weight = weights.flatten().to_numpy()[order]
    column_ids, column = np.unique(
        columns.flatten().to_numpy()[order], return_inverse=True
    )
    local_idx = np.zeros(len(columns), np.int64)
    local_idx[left], local_idx[right] = np.arange(len(left)), np.arange(len(right))
    left_entries = np.flatnonzero(np.isin(row, left))
    right_entries = np.flatnonzero(np.isin(row, right))
    left_nnz, right_nnz = (
        np.bincount(column[side], minlength=len(column_ids))
        for side in (left_entries, right_entries)
    )
    is_dense = np.minimum(left_nnz, right_nnz) > _SPARSE_HOLDERS

    sparse_entries = left_entries[~is_dense[column[left_entries]]]
    entry, offset = expand_counts(right_nnz[column[sparse_entries]])
    src = sparse_entries[entry]
    dst = right_entries[
        counts_to_offsets(right_nnz)[column[sparse_entries]][entry] + offset
    ]
    overlap = np.zeros((len(left), len(right)))
    np.add.at(
        overlap.ravel(),
        local_idx[row[src]] * len(right) + local_idx[row[dst]],
        weight[src].astype(float),
    )

    dense_idx = (np.cumsum(is_dense) - 1)[column]
    sides = [
        (len(left), left_entries[is_dense[column[left_entries]]]),
        (len(right), right_entries[is_dense[column[right_entries]]]),
    ]
    for start in range(0, is_dense.sum(), _PANEL_COLUMNS):
        panels = [
            np.zeros((num_rows, min(_PANEL_COLUMNS, is_dense.sum() - start)))
            for num_rows, _ in sides
        ]
        for panel, (_, entries) in zip(panels, sides):
            panel_entries = entries[
                slice(
                    *np.searchsorted(
                        dense_idx[entries], [start, start + _PANEL_COLUMNS]
                    )
                )
            ]
            panel[local_idx[row[panel_entries]], dense_idx[panel_entries] - start] = (
                weight[panel_entries]
            )
        overlap += panels[0] @ np.sign(panels[1]).T
    return overlap
