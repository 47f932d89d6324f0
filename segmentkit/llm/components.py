"""Connected components of a link table, by alternating stars.

Each round rewires links towards the smallest neighbour; the number of links
never grows and the graph becomes one star per component after about
log2(longest path) rounds. All steps are grouped minima and equi-joins, so a
vertex with very many links is combined before the shuffle and a skewed join
can be split. Every round is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.session import durable


def _star(links: DataFrame, towards: str) -> DataFrame:
    """Link each vertex's larger (or smaller) neighbours to its smallest neighbour, itself included."""
    if towards == "large":
        pairs = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    else:
        pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = pairs.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("m"))
    least = least.select("v", F.least("v", "m").alias("m"))
    moved = pairs.join(least, pairs["a"] == least["v"])
    if towards == "large":
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("v", "m"))
    return moved.where("a <> b").distinct()


def component_of(links: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of ``links`` (a, b: long); the component is its smallest vertex.

    Repeated links, loops and both directions are allowed; no links give no rows.
    """
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links = durable(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = links.select(state).first()
    while before[0][0]:
        links = durable(_star(_star(links, "large"), "small"))
        now = links.select(state).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component")).distinct()
