"""Fingerprint documents by spot signatures. Only built-in functions are used.

A signature is a common word, the anchor, with the chain of content words that follows it. Running
prose is full of anchors, while menus and banners have few, so the signatures describe what a page
says rather than its frame. Sets are partitioned by length, since sets of very different lengths
cannot be alike, and only those in the same or adjacent partitions are compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from stationflow.functions.columns import bind
from stationflow.llm.components import components_by_pivots, min_per_component
from stationflow.llm.tables import settle, unused_column_name, text_of
from stationflow.storage import temporary_folder

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish, a line each.
COMMON_WORDS = tuple("""
    a an the this that it is are was were be have has had will can and of to in for with as on by at from
    der die das den dem des ein eine ist sind war hat wird und nicht sich zu von mit auf für im
    le la les un une du est sont et que qui de en dans pour sur par avec au pas
    el los las una del es son y no se por con para al
    """.split())

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SignatureExtractor:
    """How signatures are made: from each anchor, ``chain`` content words in steps of ``distance`` content words.

    Tables, lists and other languages may have no anchors at all. So that they get signatures too, a
    content word acts as an anchor if none of the ``max_gap`` words before it is one.
    """

    anchors: Sequence[str] = COMMON_WORDS
    chain: int = 2
    distance: int = 1
    max_gap: int = 12

    def signatures(self, text: Column) -> Column:
        """The sorted distinct 64-bit signatures of a whole text. That of a text without words is its hash."""

        def with_spots(words: Column, spots: Column, content: Column) -> Column:
            return bind(content, lambda content: self._chains(words, spots, content))

        def of_words(words: Column) -> Column:
            positions = sequence(lit(0), size(words) - 1)
            spots = F.filter(positions, lambda at: words[at].isin(*self.anchors))
            found = bind(
                spots,
                lambda spots: with_spots(words, spots, array_except(positions, spots)),
            )
            return when(size(words) > 0, sort_array(array_distinct(found))).otherwise(
                array(xxhash64(text))
            )

        return bind(
            regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0), of_words
        )

    def _chains(self, words: Column, spots: Column, content: Column) -> Column:
        """The signatures, given the positions of the anchors and of the content words."""

        def signature(anchor: Column, content_before: Column) -> Column:
            links = (
                get(content, content_before + (step + 1) * self.distance - 1)
                for step in range(self.chain)
            )
            return xxhash64(words[anchor], *(get(words, at) for at in links))

        def if_unanchored(at: Column, rank: Column) -> Column:
            far_back = coalesce(get(content, rank - self.max_gap), rank - self.max_gap)
            return when(at - far_back == self.max_gap, signature(at, rank + 1))

        anchored = transform(spots, lambda at, rank: signature(at, at - rank))
        return concat(anchored, array_compact(transform(content, if_unanchored)))


def length_partition(length: Column, threshold: float) -> Column:
    """The partition of a set of this length. Sets at least ``threshold`` alike lie in the same or adjacent ones."""
    return F.floor(log(length) / (_TOLERANCE - math.log(threshold)))


def pruned_jaccard(one: Column, other: Column, threshold: float) -> Column:
    """The Jaccard similarity of two signature sets; 0, uncompared, if their lengths rule out ``threshold``."""
    shorter = least(size(one), size(other))
    longer = greatest(size(one), size(other))
    adjacent = (
        length_partition(longer, threshold) - length_partition(shorter, threshold) <= 1
    )
    similarity = bind(
        size(array_intersect(one, other)),
        lambda shared: shared / (shorter + longer - shared),
    )
    return when(adjacent & (shorter / longer >= threshold), similarity).otherwise(0.0)


def fingerprint_texts(
    rows: DataFrame,
    text: str = "text",
    others: Sequence[str] = (),
    floor: float = 0.1,
    spotter: SignatureExtractor = SignatureExtractor(),
) -> DataFrame:
    """Fingerprint the column ``text``, and compare it with the text columns ``others`` of the same row.

    Each of these columns gets ``<name>_fingerprint``, its signatures in hexadecimal. Each of ``others`` also
    gets ``<name>_likeness``, the Jaccard similarity pruned at ``floor``. A null text is the empty text,
    and equal texts have equal fingerprints and a likeness of 1. Texts of any length count whole, an empty
    table stays empty, and only columns named like the new ones are replaced.
    """
    sets = {
        name: unused_column_name(rows, f"signatures_{number}")
        for number, name in enumerate([text, *others])
    }
    signed = rows.withColumns(
        {column: spotter.signatures(text_of(name)) for name, column in sets.items()}
    )
    fingerprints = {
        f"{name}_fingerprint": array_join(transform(sets[name], F.hex), " ")
        for name in sets
    }
    likenesses = {
        f"{name}_likeness": pruned_jaccard(col(sets[text]), col(sets[name]), floor)
        for name in others
    }
    return signed.withColumns(fingerprints | likenesses).drop(*sets.values())


def match_signatures(
    documents: DataFrame,
    threshold: float = 0.75,
    spotter: SignatureExtractor = SignatureExtractor(),
) -> DataFrame:
    """Per row: ``doc_id``, ``n_signatures`` and ``group_id``, the smallest id reached through sets ``threshold`` alike.

    Equal sets are matched as one. The others meet through an inverted index per length partition, which
    holds only each set's rarest signatures: enough of them that no match is missed. Null and empty texts
    match each other, and so do repeated rows. Null ids are never a group's id unless all its ids are null.
    """
    with temporary_folder(documents.sparkSession, "spot-signatures") as folder:
        signed = settle(
            documents.select(
                "doc_id", spotter.signatures(text_of()).alias("signatures")
            ),
            "signed",
            folder,
        )
        signed = signed.select(
            "*",
            xxhash64("signatures").alias("node"),
            size("signatures").alias("length"),
        )
        sets = signed.groupBy("node", "length", "signatures").agg(
            F.min("doc_id").alias("first")
        )
        sets = settle(sets, "sets", folder)

        def find_links(postings: DataFrame) -> DataFrame:
            pivots = postings.filter("pivot").select(
                "column", col("node").alias("other")
            )
            pairs = postings.join(pivots, "column").filter(
                ~col("pivot") | (col("node") > col("other"))
            )
            pairs = pairs.select("node", "other").distinct().join(sets, "node")
            pairs = pairs.join(
                sets.select(
                    col("node").alias("other"), col("signatures").alias("theirs")
                ),
                "other",
            )
            alike = (
                pruned_jaccard(col("signatures"), col("theirs"), threshold) >= threshold
            )
            return pairs.filter(alike).select("node", "other")

        index = settle(_build_inverted_index(sets, threshold, folder), "index", folder)
        stars = components_by_pivots(index, find_links, folder)
        groups = settle(
            min_per_component(sets.select("node", "first"), stars, folder),
            "groups",
            folder,
        )
        matched = signed.join(groups, "node").select(
            "doc_id", col("length").cast("long"), "first"
        )
        return settle(
            matched.toDF("doc_id", "n_signatures", "group_id"), "signature-groups"
        )


def _build_inverted_index(sets: DataFrame, threshold: float, folder: str) -> DataFrame:
    """``(node, column)``, where a column is a shared rare signature in the set's partition or the next."""
    postings = sets.select("node", "length", explode("signatures").alias("signature"))
    shared = settle(
        postings.groupBy("signature").count().filter(col("count") > 1), "shared", folder
    )
    # If a signature is the rarest that two sets share, they share at most it and the more frequent ones.
    reach = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "signature")
    )
    ranked = postings.join(shared, "signature").withColumn("reach", reach)
    rare = ranked.filter(col("reach") / col("length") >= threshold)
    partition = length_partition(col("length"), threshold)
    columns = array(
        xxhash64("signature", partition), xxhash64("signature", partition + 1)
    )
    return rare.select("node", explode(columns).alias("column"))
