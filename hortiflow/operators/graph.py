"""Graph walks over DataFrames: connected components and successor chains.

Both run as a short driver loop of joins and aggregates; the number of rounds
grows with the logarithm (chains) or the diameter (components) of the graph,
never with its size. Each round's state is checkpointed to the session's
checkpoint folder, so lineage stays short and a lost executor recomputes only
the current round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a round's state in the checkpoint folder, cutting its lineage."""
    return df.checkpoint(eager=True)


def _eq(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def min_label_components(nodes: DataFrame, edges: DataFrame, group: Sequence[str], ident: str) -> DataFrame:
    """Label every node with the smallest ``ident`` reachable from it (itself included).

    ``nodes`` holds ``group`` columns and ``ident``; ``edges`` holds ``group``
    columns, ``src`` and ``dst`` (undirected). Nodes only link within their
    group. Each round takes the smallest label among a node's neighbours, then
    jumps to the label's own label, which shortens long chains quickly.
    """
    group = list(group)
    labels = _cut(nodes.select(*group, ident).distinct().withColumn("group_id", F.col(ident)))
    both = edges.select(*group, "src", "dst").unionByName(
        edges.select(*group, F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = _cut(both.select(*[F.col(g).alias(f"e_{g}") for g in group], "src", "dst"))
    while True:
        lab = labels.select(*[F.col(g).alias(f"l_{g}") for g in group], F.col(ident).alias("l_id"),
                            F.col("group_id").alias("l_label"))
        reach = (both.join(lab, _eq(group, "e_", "l_") & (F.col("src") == F.col("l_id")))
                     .groupBy(*[F.col(f"e_{g}").alias(f"n_{g}") for g in group], F.col("dst").alias("n_id"))
                     .agg(F.min("l_label").alias("n_label")))
        stepped = (labels.join(reach, _eq(group, "", "n_") & (F.col(ident) == F.col("n_id")), "left")
                         .select(*group, ident, F.least("group_id", F.coalesce("n_label", "group_id"))
                                 .alias("group_id")))
        jump = stepped.select(*[F.col(g).alias(f"j_{g}") for g in group], F.col(ident).alias("j_id"),
                              F.col("group_id").alias("j_label"))
        jumped = (stepped.join(jump, _eq(group, "", "j_") & (F.col("group_id") == F.col("j_id")), "left")
                         .select(*group, ident, F.least("group_id", F.coalesce("j_label", "group_id"))
                                 .alias("group_id")))
        jumped = _cut(jumped)
        old = labels.select(*[F.col(g).alias(f"o_{g}") for g in group], F.col(ident).alias("o_id"),
                            F.col("group_id").alias("o_label"))
        changed = jumped.join(old, _eq(group, "", "o_") & (F.col(ident) == F.col("o_id"))).filter(
            F.col("group_id") != F.col("o_label"))
        labels = jumped
        if changed.isEmpty():
            break
    return labels


def resolve_chains(nodes: DataFrame, successor: DataFrame) -> DataFrame:
    """Follow each node's successor to the end of its chain by pointer doubling.

    ``nodes`` has ``code``; ``successor`` has ``code`` and ``next`` (at most one
    row per code, ``next`` itself a node). Returns ``code``, ``final_code``,
    ``hops`` and ``in_cycle``: a chain that enters a cycle has no final code.
    After round k every unfinished node has walked 2**k steps, so once 2**k
    exceeds the node count an unfinished node must be caught in a cycle.
    """
    n = nodes.count()
    state = (nodes.join(successor, "code", "left")
                  .select("code", F.coalesce("next", "code").alias("ptr"),
                          F.when(F.col("next").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("hops"),
                          F.col("next").isNull().alias("done")))
    state = _cut(state)
    steps = 1
    while steps <= n:
        nxt = state.select(F.col("code").alias("p_code"), F.col("ptr").alias("p_ptr"),
                           F.col("hops").alias("p_hops"), F.col("done").alias("p_done"))
        state = (state.join(nxt, F.col("ptr") == F.col("p_code"), "left")
                      .select("code",
                              F.when(F.col("done"), F.col("ptr")).otherwise(F.col("p_ptr")).alias("ptr"),
                              F.when(F.col("done"), F.col("hops")).otherwise(F.col("hops") + F.col("p_hops"))
                               .alias("hops"),
                              (F.col("done") | F.col("p_done")).alias("done")))
        state = _cut(state)
        steps *= 2
        if state.filter(~F.col("done")).isEmpty():
            break
    return state.select("code", F.when(F.col("done"), F.col("ptr")).alias("final_code"),
                        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
                        (~F.col("done")).alias("in_cycle"))
