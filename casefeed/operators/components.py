"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casefeed.session import settle


#: Most links that are kept in one partition, where no step moves them: 16 MB of numbers.
SMALL = 1_000_000


def _with_least(links: DataFrame, small: bool) -> DataFrame:
    """Links (u, v) with m, the least v of each u. Large graphs are joined, so that the links of one node can be split."""
    if small:
        return links.withColumn("m", F.min("v").over(Window.partitionBy("u")))
    return links.join(links.groupBy("u").agg(F.min("v").alias("m")), "u")


def _both(u: Column, v: Column, other_u: Column, other_v: Column) -> Column:
    """Two links for each row."""
    return F.inline(F.array(F.struct(u.alias("u"), v.alias("v")), F.struct(other_u.alias("u"), other_v.alias("v"))))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link; root is the smallest node reachable.

    ``links`` has two long columns. Neighbours are hooked to the smallest node around
    in alternating steps over larger and smaller neighbours, so the number of rounds
    grows with the logarithm of a component's size and the rows never exceed the links.
    """
    edges = links.toDF("u", "v").where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    edges = settle(edges.distinct())
    # Hundreds of partitions with a few links each would take longer to start than to read.
    small = edges.count() <= SMALL
    u, v, m = F.col("u"), F.col("v"), F.col("m")
    state = None
    while True:
        edges = edges.coalesce(1) if small else edges
        around = _with_least(edges.select(_both(u, v, v, u)), small)
        larger = around.where("v > u").select(v.alias("u"), F.least(u, m).alias("v")).distinct()
        # Each node is linked to the least one around it, and so are its other smaller neighbours.
        hooked = _with_least(larger, small).select(_both(u, m, v, m))
        edges = settle(hooked.where("u <> v").distinct())
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if summary == state:
            break
        state = summary
    roots = edges.toDF("node", "root")
    return roots.unionAll(roots.select("root", "root").distinct())
