"""Trees given as parent pointers: closure tables and cycle detection.

``closure`` doubles path lengths: after round k it holds every pair
(node, ancestor) joined by a path of at most 2^k steps, with the smallest
such length.  A round joins the paths with themselves on the middle node and
keeps the smallest depth per pair, so ``max_depth`` steps take about
log2(max_depth) rounds.  Each node has one parent, so it has at most
``max_depth`` + 1 ancestors in reach and a round's join emits at most that
many rows squared per node, however wide or skewed the tree is.  Each
round's result is checkpointed when a shared checkpoint folder is set.

``cycles`` finds nodes that lie on a cycle by pointer doubling: after k rounds
each node knows its 2^k-th successor and the smallest id on the path to it,
so about log2(n) self-joins suffice whatever the cycle length; walks that end
(the tree parts) die out after log2(depth) rounds, after which only the few
nodes on or leading into cycles bound the remaining rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstar.operators.lineage import cut_lineage


def edges_to_existing(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Edges ``(node, parent)`` whose parent exists among the nodes."""
    ids = nodes.select(F.col(node).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    e = nodes.select(F.col(node).alias("child"), F.col(parent).alias("parent")).where(
        F.col("child").isNotNull() & F.col("parent").isNotNull()
    )
    return e.join(ids, e["parent"] == ids["_id"], "left_semi").distinct()


def closure(nodes: DataFrame, node: str, parent: str, *, max_depth: int = 10) -> DataFrame:
    """Rows ``(node, ancestor, depth)`` for every ancestor reachable in 0..max_depth steps.

    ``depth`` is the smallest number of steps; a node is its own ancestor
    only at depth 0, also when it lies on a cycle.
    """
    edges = cut_lineage(edges_to_existing(nodes, node, parent))
    base = nodes.select(F.col(node).alias("node")).where(F.col("node").isNotNull()).distinct()
    paths = cut_lineage(
        edges.select(F.col("child").alias("node"), F.col("parent").alias("ancestor"), F.lit(1).alias("depth"))
    )
    size, reach = paths.count(), 1
    while reach < max_depth and size > 0:
        tail = paths.select(F.col("node").alias("_mid"), F.col("ancestor").alias("_anc"), F.col("depth").alias("_d"))
        longer = (
            paths.join(tail, paths["ancestor"] == tail["_mid"])
            .where(F.col("depth") + F.col("_d") <= max_depth)
            .select("node", F.col("_anc").alias("ancestor"), (F.col("depth") + F.col("_d")).alias("depth"))
        )
        paths = cut_lineage(
            paths.unionByName(longer).groupBy("node", "ancestor").agg(F.min("depth").alias("depth"))
        )
        reach *= 2
        grown = paths.count()
        # No pair at a new distance means no longer walk exists either: each
        # node has one parent, so a farther ancestor passes every nearer one.
        if grown == size:
            break
        size = grown
    self_rows = base.select("node", F.col("node").alias("ancestor"), F.lit(0).alias("depth"))
    return self_rows.unionByName(paths.where(F.col("node") != F.col("ancestor")))


def cycles(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Rows ``(node, cycle_id, cycle_length)`` for nodes on a cycle.

    ``cycle_id`` is the smallest id on the cycle.  Nodes that only lead into
    a cycle are not reported; a node that is its own parent is a cycle of 1.
    """
    edges = edges_to_existing(nodes, node, parent)
    n = edges.count()
    if n == 0:
        spark = nodes.sparkSession
        return spark.createDataFrame([], "node bigint, cycle_id bigint, cycle_length int")
    # jump = successor 2^k steps ahead; low = smallest id among the 2^k nodes from node on.
    ptr = edges.select(F.col("child").alias("node"), F.col("parent").alias("jump"), F.col("child").alias("low"))
    steps, bound, previous = 1, n, n
    while steps < 2 * bound:
        nxt = ptr.select(F.col("node").alias("_mid"), F.col("jump").alias("_jump"), F.col("low").alias("_low"))
        ptr = ptr.join(nxt, ptr["jump"] == nxt["_mid"], "inner").select(
            "node", F.col("_jump").alias("jump"), F.least("low", "_low").alias("low")
        )
        ptr = cut_lineage(ptr)
        steps *= 2
        alive = ptr.count()
        if alive == 0:
            break
        # Walks that end die out round by round; once the survivors stop shrinking they
        # all lie on or lead into cycles, and only their number bounds the steps still needed.
        if alive == previous:
            bound = min(bound, alive)
        previous = alive
    # After at least n steps every surviving walk sits on a cycle; its end points are the cycle nodes.
    on_cycle = ptr.select(F.col("jump").alias("node")).distinct()
    labelled = on_cycle.join(ptr, "node").select("node", F.col("low").alias("cycle_id"))
    sizes = labelled.groupBy("cycle_id").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return labelled.join(sizes, "cycle_id").select("node", "cycle_id", "cycle_length")
