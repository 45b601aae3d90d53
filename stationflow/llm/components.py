"""Connected components of similarity graphs, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    struct,
)

from stationflow.llm.tables import settle


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``(node, root)`` for every node but the smallest of its component, which is the root. ``edges`` has two columns.

    Large-star and small-star steps alternate until only stars are left. Their number grows with the
    logarithm of a path's length, and none gathers the neighbours of a node. Each is stored in ``folder``.
    """
    edges = edges.toDF("one", "other").filter("one != other")
    edges = edges.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    while not _is_star_forest(edges := settle(edges.distinct(), "edges", folder)):
        edges = _small_star(_large_star(edges))
    return edges


def components_by_pivots(
    postings: DataFrame, find_links: Callable[[DataFrame], DataFrame], folder: str
) -> DataFrame:
    """The components of a graph whose links all join two ``node`` values that share a ``column`` in ``postings``.

    ``find_links`` gets the postings with a flag ``pivot`` and must test each column's pivots against all its
    nodes. First, one node per column is a pivot, which connects a large group of near copies in linear
    time. Then all nodes outside the column's largest component are. Only pairs already connected stay untested.
    """
    leads = settle(
        postings.groupBy("column").agg(F.min("node").alias("lead")), "leads", folder
    )
    first_links = find_links(
        postings.join(leads, "column").withColumn("pivot", col("node") == col("lead"))
    )
    stars = connected_components(first_links, folder)

    placed = postings.join(stars, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    sizes = placed.groupBy("column", "root").count().groupBy("column")
    divided = sizes.agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        count("*").alias("components"),
    )
    divided = settle(divided.filter(col("components") > 1), "divided", folder)
    if divided.isEmpty():
        return stars
    other_links = find_links(
        placed.join(divided, "column").withColumn(
            "pivot", col("root") != col("largest")
        )
    )
    return connected_components(stars.union(other_links), folder)


def min_per_component(nodes: DataFrame, stars: DataFrame, folder: str) -> DataFrame:
    """``nodes`` with the column ``first`` replaced by its smallest value within the component of ``node``."""
    placed = nodes.join(stars, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    firsts = settle(
        stars.join(nodes, "node").groupBy("root").agg(F.min("first").alias("below")),
        "firsts",
        folder,
    )
    firsts = firsts.join(nodes.select(col("node").alias("root"), "first"), "root")
    firsts = settle(
        firsts.select("root", least("first", "below").alias("overall")),
        "firsts",
        folder,
    )
    return (
        placed.join(firsts, "root", "left")
        .withColumn("first", coalesce("overall", "first"))
        .select(nodes.columns)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each edge past its root, at the root's smallest neighbour."""
    smallest = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return edges.join(smallest, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node, and all that it points at, at the smallest of those."""
    smallest = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    pointed = edges.join(smallest, "node").select(
        explode(array("node", "root")), "smallest"
    )
    return pointed.toDF("node", "root").filter("node != root")


def _is_star_forest(edges: DataFrame) -> bool:
    roles = edges.selectExpr("node", "1 AS points", "0 AS is_root").union(
        edges.selectExpr("root", "0", "1")
    )
    per_node = roles.groupBy("node").agg(
        (F.sum("points") + F.max("is_root")).alias("roles")
    )
    return per_node.filter("roles > 1").count() == 0
