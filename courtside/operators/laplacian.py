"""Solve L x = b for a weighted graph Laplacian, as DataFrame passes.

L x (t) = d_t x_t - sum_u w_tu x_u, with d_t = sum_u w_tu. The system is
solved by conjugate gradients preconditioned with the degrees (Jacobi).
The edge list is hash-partitioned by node once and checkpointed with that
partitioning; node vectors keep the same partitioning. An iteration then
joins the edges with the search direction (broadcast when adaptive
execution measures it small enough, shuffled otherwise) and sums per node
without moving the edges again, plus two small reductions to the driver
(scalars only). The node vectors are checkpointed every iteration, so the
lineage stays one iteration long and an executor loss repeats at most one
step.

L is singular: its null space holds the indicator vectors of connected
components, and b must sum to zero over every component. The iterates then
stay a valid solution up to a constant per component, which callers remove
by centring.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import checkpoint_root

log = logging.getLogger("courtside.laplacian")

RELATIVE_TOLERANCE = 1e-12


def solve_laplacian(edges: DataFrame, rhs: DataFrame,
                    tolerance: float = RELATIVE_TOLERANCE) -> DataFrame:
    """``edges``: (a, b, w) undirected, each pair once; ``rhs``: (node, b).

    Returns (node, x) for every node with an edge. Iterates until the residual
    meets the tolerance. Exact arithmetic needs an iteration per node at most;
    if ten times as many do not suffice, it raises.
    """
    checkpoint_root(edges.sparkSession)
    both = (edges.select(F.col("a").alias("node"), F.col("b").alias("nbr"), "w")
            .unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("nbr"), "w"))
            .repartition("node").checkpoint(eager=True))
    degree = both.groupBy("node").agg(F.sum("w").alias("d"))
    state = (degree.join(rhs, "node", "left")
             .select("node", "d", F.coalesce("b", F.lit(0.0)).alias("b"))
             .withColumn("x", F.lit(0.0))
             .withColumn("r", F.col("b"))
             .withColumn("p", F.col("b") / F.col("d"))
             .checkpoint(eager=True))
    sums = state.agg(F.sum(F.col("r") * F.col("r") / F.col("d")).alias("rz"),
                     F.sum(F.col("b") * F.col("b")).alias("bb"),
                     F.count(F.lit(1)).alias("nodes")).first()
    rz, bb = sums["rz"] or 0.0, sums["bb"] or 0.0
    if bb == 0.0:
        return state.select("node", "x")
    for _iteration in range(10 * sums["nodes"] + 100):
        neighbours = (both.join(state.select(F.col("node").alias("nbr"), "p"), "nbr")
                      .groupBy("node").agg(F.sum(F.col("w") * F.col("p")).alias("wp")))
        with_ap = (state.join(neighbours, "node", "left")
                   .withColumn("ap", F.col("d") * F.col("p") - F.coalesce("wp", F.lit(0.0)))
                   .drop("wp").cache())
        pap = with_ap.agg(F.sum(F.col("p") * F.col("ap")).alias("v")).first()["v"]
        if not pap:
            with_ap.unpersist()
            break
        alpha = rz / pap
        moved = (with_ap.select("node", "d", "b",
                                (F.col("x") + F.lit(alpha) * F.col("p")).alias("x"),
                                (F.col("r") - F.lit(alpha) * F.col("ap")).alias("r"), "p")
                 .checkpoint(eager=True))
        with_ap.unpersist()
        sums = moved.agg(F.sum(F.col("r") * F.col("r") / F.col("d")).alias("rz"),
                         F.sum(F.col("r") * F.col("r")).alias("rr")).first()
        rz_next, rr = sums["rz"], sums["rr"]
        state = moved
        log.debug("iteration %d: relative residual %.3g", _iteration,
                  math.sqrt(rr) / math.sqrt(bb))
        if math.sqrt(rr) <= tolerance * math.sqrt(bb):
            break
        beta = rz_next / rz
        rz = rz_next
        state = moved.withColumn("p", F.col("r") / F.col("d") + F.lit(beta) * F.col("p"))
    else:
        raise RuntimeError("the solver did not reach its tolerance")
    return state.select("node", "x")
