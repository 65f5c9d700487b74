"""Connected components of a link table too large for one machine.

Alternates two steps that pull every node towards the smallest node it can
reach: first each node hands its larger neighbours to its smallest one, then
its smaller neighbours. Links end as one star for each component after a few
rounds, growing with the logarithm of the longest chain. Minimums are combined
before the shuffle, so a node with very many links is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.workspace import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) from links ``a``, ``b``.

    Only nodes with a link to another node appear, component representatives
    left out. Repeated, reversed and self links and links with a null end are
    harmless; an empty table gives an empty one.
    """
    work_root(links.sparkSession)
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    links = links.distinct().checkpoint()
    seen = None
    while seen != (now := _state(links)):
        seen = now
        links = _small_star(_large_star(links)).checkpoint()
    return links.withColumnRenamed("to", "component")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, to))")).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours now point to its smallest neighbour (or itself)."""
    both = links.union(links.select("to", "node")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("to"))
    moved = both.join(least, "node").filter("near > node").select(F.col("near").alias("node"), "to")
    return moved.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each node's smaller neighbours, and itself, now point to its smallest neighbour."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    moved = links.join(least, "node").filter("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.union(least.toDF("node", "to")).distinct()
