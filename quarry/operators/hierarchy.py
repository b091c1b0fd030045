"""Parent-child trees stored as (id, parent_id) rows.

The ancestor closure is built by repeated equi-joins of a frontier against the parent edges, one
join per tree level. Every step is a shuffle (or a broadcast when Spark measures the edge table as
small), and the number of steps is the tree depth, not the row count. A parent id that matches no
row ends the chain, as a NULL parent does.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


class CycleError(RuntimeError):
    """The parent links form a circle."""


def parent_edges(nodes: DataFrame, id_col: str = "project_id", parent_col: str = "parent_id") -> DataFrame:
    """(child, parent) pairs whose parent exists among the nodes."""
    ids = nodes.select(F.col(id_col).alias("parent")).where(F.col("parent").isNotNull()).distinct()
    edges = nodes.select(F.col(id_col).alias("child"), F.col(parent_col).alias("parent")) \
        .where(F.col("child").isNotNull() & F.col("parent").isNotNull())
    return edges.join(ids, "parent", "left_semi").dropDuplicates(["child"])


def ancestors(nodes: DataFrame, id_col: str = "project_id", parent_col: str = "parent_id",
              max_steps: int | None = None) -> DataFrame:
    """(node, ancestor, distance) for every node and each ancestor at distance 1, 2, ...

    With ``max_steps`` the walk stops after that many steps. Without it, the walk runs until
    every chain has ended; a node that comes to itself again is on a circle and raises.
    """
    edges = parent_edges(nodes, id_col, parent_col).cache()
    frontier = edges.select(F.col("child").alias("node"), F.col("parent").alias("ancestor"),
                            F.lit(1).alias("distance"))
    parts = [frontier]
    if max_steps is None:
        checkpoint_root(nodes.sparkSession)
    for step in count(2) if max_steps is None else range(2, max_steps + 1):
        frontier = (frontier.join(edges, frontier.ancestor == edges.child)
                    .select("node", F.col("parent").alias("ancestor"), F.lit(step).alias("distance")))
        if max_steps is None:
            frontier = frontier.checkpoint()
            if frontier.isEmpty():
                break
            if not frontier.where("node = ancestor").isEmpty():
                raise CycleError("parent links form a circle")
        parts.append(frontier)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_descendants(nodes: DataFrame, id_col: str = "project_id", parent_col: str = "parent_id") -> DataFrame:
    """(node, member): each node with itself and all nodes below it, each once, also where parents form a circle.

    Every step walks one level up from the pairs found last and keeps those not seen before.
    """
    edges = parent_edges(nodes, id_col, parent_col)
    checkpoint_root(nodes.sparkSession)
    found = fresh = nodes.select(F.col(id_col).alias("node"), F.col(id_col).alias("member")).distinct()
    while not fresh.isEmpty():
        above = fresh.join(edges, fresh.node == edges.child).select(F.col("parent").alias("node"), "member").distinct()
        fresh = above.join(found, ["node", "member"], "left_anti").checkpoint()
        found = found.unionByName(fresh)
    return found


def flatten_levels(nodes: DataFrame, levels: int = 4, max_steps: int = 6,
                   id_col: str = "project_id", parent_col: str = "parent_id") -> DataFrame:
    """Depth and ``levels`` level columns per node, padded with the nearest ancestor.

    ``depth`` is the number of ancestors found within ``max_steps``. ``level_k_id`` is ancestor
    number ``max(min(depth, levels) - k + 1, 1)``, or the node itself at depth 0: the top level
    column names the farthest ancestor kept and the lower ones repeat the parent when the chain
    is short.
    """
    anc = ancestors(nodes, id_col, parent_col, max_steps=max_steps)
    wide = (anc.groupBy("node")
            .agg(F.max("distance").alias("depth"),
                 F.map_from_entries(F.collect_list(F.struct("distance", "ancestor"))).alias("chain")))
    base = nodes.select(F.col(id_col).alias("node")).where(F.col("node").isNotNull())
    joined = base.join(wide, "node", "left")
    depth = F.coalesce(F.col("depth"), F.lit(0)).cast("int")
    cols = [F.col("node").alias(id_col), depth.alias("depth")]
    for k in range(1, levels + 1):
        pick = F.greatest(F.least(depth, F.lit(levels)) - F.lit(k - 1), F.lit(1))
        cols.append(F.when(depth == 0, F.col("node"))
                    .otherwise(F.element_at(F.col("chain"), pick)).alias(f"level_{k}_id"))
    return joined.select(*cols)
