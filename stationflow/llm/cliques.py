"""Find large cliques of similar shingle sets without pairwise comparisons.

A family's core consists of the shingles present in most of its sets. Two sets that contain a and b of the
c core shingles share at least a + b - c. Sets whose half of that bound meets the Jaccard threshold for
their own size therefore form a clique, so a million near-duplicates of a page need only one pass each.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline

from stationflow.llm.tables import settle


def find_cliques(
    rows: DataFrame, threshold: Fraction, min_rows: int, checkpoint_dir: str
) -> DataFrame:
    """Return each clique member's ``node``, clique ``root`` and ``links`` (documents in the clique's other nodes).

    ``rows`` must have ``node``, ``family``, ``size``, a ``copies`` count and the arrays ``column`` and
    ``weight``. Only families with more than ``min_rows`` rows are considered. The assignment of sets to
    families affects clique size but never produces false links.
    """
    families = (
        rows.groupBy("family")
        .agg(count("*").alias("sets"))
        .filter(col("sets") > min_rows)
    )
    families = settle(families, "families", checkpoint_dir)
    if families.isEmpty():
        return rows.selectExpr("node", "node AS root", "copies AS links").limit(0)

    entries = rows.join(families, "family").select(
        "family",
        "sets",
        "node",
        "size",
        "copies",
        inline(arrays_zip("column", "weight")),
    )
    core = (
        entries.groupBy("family", "sets", "column", "weight")
        .count()
        .filter(2 * col("count") > col("sets"))
    )
    core = settle(core, "cores", checkpoint_dir)
    core_sizes = settle(
        core.groupBy("family").agg(F.sum("weight").alias("core")),
        "core-sizes",
        checkpoint_dir,
    )
    core_by_node = entries.join(core, ["family", "column"], "left_semi").groupBy(
        "family", "node", "size", "copies"
    )
    coverage = core_by_node.agg(F.sum("weight").alias("held")).join(
        core_sizes, "family"
    )

    min_overlap = 2 * col("held") - col("core")
    meets_threshold = (
        min_overlap * threshold.denominator
        >= (2 * col("size") - min_overlap) * threshold.numerator
    )
    members = settle(
        coverage.filter(meets_threshold).select("family", "node", "copies"),
        "members",
        checkpoint_dir,
    )
    totals = members.groupBy("family").agg(
        F.min("node").alias("root"), F.sum("copies").alias("documents")
    )
    with_totals = members.join(settle(totals, "totals", checkpoint_dir), "family")
    return settle(
        with_totals.selectExpr("node", "root", "documents - copies AS links"),
        "cliques",
        checkpoint_dir,
    )
