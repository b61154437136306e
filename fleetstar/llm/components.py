"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstar.llm.tables import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has one row per undirected link; the result has ``node`` and
    ``component`` for each node that has a link to another.  Null ends and
    links of a node to itself are ignored.

    Alternates two steps until nothing changes: hang every larger neighbour of
    a node below the smallest of its neighbours, then every smaller one.  Both
    keep the components and shorten the paths, so chains shrink to stars in
    logarithmically many rounds.  A node's neighbours are only ever reduced to
    a minimum, never gathered, so a hub with most of the links is no problem.
    """
    x, y = F.col(a), F.col(b)
    edges = links.select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).where(x.isNotNull() & y.isNotNull() & (x != y))
    edges = stored(edges.distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        edges = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = edges.groupBy("u").agg(F.min("v").alias("low"))
        edges = edges.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        edges = stored(edges.select("e.*").where("u != v").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now
