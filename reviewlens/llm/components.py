"""Connected components of a link table, by alternating star contraction.

Every round replaces links by links to the smallest neighbour, so a component
of n nodes becomes a star around its smallest node in about log(n) rounds.
All work is joins and minimum aggregations; no component is gathered in one
task.  The minima are written before they are joined, so that Spark may split
the links of a node that has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node next to it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = staged(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least_neighbours")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = staged(down.groupBy("a").agg(F.min("b").alias("m")), "least_neighbours")
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node that is not its component's smallest.

    ``links`` has two columns of one ordered type, ``a`` and ``b``; direction,
    repeats and loops do not matter.  No links give no rows.
    """
    links = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        links = staged(_small_star(_large_star(links)), "links")
