"""Traverse chains of linked nodes by pointer jumping.

Each iteration joins every unresolved path to the path that starts at its end, doubling its length.
A chain of a million nodes therefore takes twenty iterations and is never held in a single task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    struct,
    zeroifnull,
)

from stationflow.operators.joins import join_lookup
from stationflow.session import run_concurrently
from stationflow.storage import materialize, create_work_folder


def walk_chains(nodes: DataFrame, heads: DataFrame) -> DataFrame:
    """Traverse from each ``node`` in ``heads`` until the chain ends or revisits a node.

    ``nodes`` has ``node``, ``next`` (another node, or null) and ``weight``, and is scanned several times.
    Adds ``last`` (the last node visited), ``length``, ``total_weight`` and ``loops`` to ``heads``.
    """
    work_folder = create_work_folder(nodes.sparkSession, "chains")
    edges = nodes.filter(col("next").isNotNull())
    paths, unresolved_count = _resolve_chain_ends(edges, work_folder)
    terminals = nodes.filter(col("next").isNull()).select(
        col("node").alias("end"),
        col("node").alias("last"),
        lit(1).cast("bigint").alias("end_length"),
        col("weight").alias("end_weight"),
        lit(False).alias("loops"),
    )
    if unresolved_count:
        # A cycle is traversed exactly once, so every node on a cycle is also treated as a terminal.
        unresolved = paths.filter("open")
        cycle_nodes = unresolved.join(
            unresolved.select(col("end").alias("node")).distinct(), "node", "left_semi"
        )
        pre_cycle_edges = edges.join(unresolved, "node", "left_semi").join(
            cycle_nodes, "node", "left_anti"
        )
        paths = paths.filter("not open").unionByName(
            _resolve_chain_ends(pre_cycle_edges, work_folder)[0]
        )
        terminals = terminals.unionByName(
            _summarize_cycles(edges.join(cycle_nodes.select("node", "lowest"), "node"))
        )

    head_paths = heads.join(paths, "node", "left").withColumn(
        "end", coalesce("end", "node")
    )
    return join_lookup(head_paths, terminals, "end").select(
        *heads.columns,
        "last",
        (zeroifnull("steps") + col("end_length")).alias("length"),
        (zeroifnull("carried") + col("end_weight")).alias("total_weight"),
        "loops",
    )


def find_reachable_nodes(heads: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` reachable from ``heads``, with its shortest path length as ``steps``.

    ``edges`` has ``node``, ``next`` and ``weight``. Each output row includes its head's other columns and
    ``carried``, the cumulative weight of the preceding nodes. Cycles and merging chains need no special
    handling, since iteration stops once no new nodes are reached.
    """
    spark = heads.sparkSession
    work_folder = create_work_folder(spark, "chains")
    extra_cols = [name for name in heads.columns if name != "node"]
    candidates = heads.withColumns(
        dict.fromkeys(("steps", "carried"), lit(0).cast("bigint"))
    )
    jump_length, previous_count = 1, None
    while True:
        shortest_paths = candidates.groupBy("node").agg(
            F.min(struct("steps", "carried", *extra_cols)).alias("way")
        )
        tables = {"reached": shortest_paths.select("node", "way.*"), "links": edges}
        reached, edges = run_concurrently(
            spark,
            *(partial(materialize, tables[name], name, work_folder) for name in tables),
        )
        if (count := reached.count()) == previous_count:
            return reached
        updates = {
            "node": col("next"),
            "steps": col("steps") + jump_length,
            "carried": col("carried") + col("weight"),
        }
        candidates = reached.unionByName(
            reached.join(edges, "node").withColumns(updates).drop("next", "weight")
        )
        next_edges = edges.select(
            col("node").alias("next"), struct("next", "weight").alias("onward")
        )
        edges = edges.join(next_edges, "next").select(
            "node", "onward.next", expr("weight + onward.weight AS weight")
        )
        jump_length = 2 * jump_length
        previous_count = count


def _resolve_chain_ends(edges: DataFrame, work_folder: str) -> tuple[DataFrame, int]:
    """Extend each edge to a node with no outgoing edge; return the paths and the number left unresolved.

    A path covers ``steps`` nodes from ``node`` up to but excluding ``end``; ``carried`` is their total
    weight and ``lowest`` their minimum id. Paths still ``open`` on return end on a cycle and have
    traversed all of it.
    """
    paths = edges.select(
        "node",
        col("next").alias("end"),
        lit(1).cast("bigint").alias("steps"),
        col("weight").alias("carried"),
        col("node").alias("lowest"),
        lit(True).alias("open"),
    )
    jump_length, previous_count = 1, None
    while True:
        next_paths = paths.select(col("node").alias("end"), struct("*").alias("onward"))
        extended = paths.filter("open").join(next_paths, "end", "left")
        extended = extended.select(
            "node",
            coalesce("onward.end", "end").alias("end"),
            (col("steps") + zeroifnull("onward.steps")).alias("steps"),
            (col("carried") + zeroifnull("onward.carried")).alias("carried"),
            least("lowest", "onward.lowest").alias("lowest"),
            coalesce("onward.open", lit(False)).alias("open"),
        )
        metrics = Observation()
        paths = extended.unionByName(paths.filter("not open"))
        paths = materialize(
            paths.observe(metrics, count_if("open").alias("open")),
            "stretches",
            work_folder,
        )
        jump_length = 2 * jump_length
        unresolved_count = metrics.get["open"]
        # If an iteration resolves no paths, all remaining paths lead into cycles.
        if unresolved_count == 0 or (
            unresolved_count == previous_count and jump_length >= unresolved_count
        ):
            return paths, unresolved_count
        previous_count = unresolved_count


def _summarize_cycles(cycle_edges: DataFrame) -> DataFrame:
    """Return the last node, length and total weight for each cycle entry point. ``lowest`` is the cycle id."""
    totals = cycle_edges.groupBy("lowest").agg(
        F.count("*").alias("end_length"), F.sum("weight").alias("end_weight")
    )
    return join_lookup(cycle_edges, totals, "lowest").select(
        col("next").alias("end"),
        col("node").alias("last"),
        "end_length",
        "end_weight",
        lit(True).alias("loops"),
    )
