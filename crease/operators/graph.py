"""Graph analyses over the who-dismissed-whom network.

The stationary score is found by power iteration expressed as DataFrame joins and aggregations,
so both the edge list and the score vector stay distributed: each step joins the scores to the
edges on the source player, sums the contributions per target player and adds the teleport and
dangling-node shares. Every step the score vector is checkpointed to the cluster's shared
checkpoint folder, which cuts the growing lineage and lets a lost executor recompute from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.bowling import credited_dismissals
from crease.sources.sinks import checkpointed
from crease.sources.tables import Tables


def dismissal_edges(t: Tables) -> DataFrame:
    """Weighted edges from the dismissed batter to the bowler credited with the wicket: rows
    naming a player, of kinds a bowler earns."""
    return (
        credited_dismissals(t, named_only=True, bowler_kinds_only=True)
        .groupBy(F.col("player_out").alias("src"), F.col("bowler").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def stationary_scores(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-13, max_iterations: int = 1000, check_every: int = 5
) -> DataFrame:
    """PageRank of the weighted graph ``edges`` (src, dst, w): the unique score vector summing
    to 1 with score(v) = (1 - d)/N + d * (sum over u->v of score(u) w(u,v)/out(u) + dangling/N).

    The teleport and dangling-node shares are the same for every node, so the fixed point is
    proportional to y = (I - d P^T)^-1 1, with P the out-weight-normalised transitions (rows of
    nodes without out-edges left empty). The loop iterates y <- d P^T y + 1, which reads the
    previous vector once per step, and normalises y to sum 1 at the end. It stops when the
    largest relative change over ``check_every`` steps is below ``tolerance``, and fails if ``max_iterations`` steps do not get there.
    """
    edges = checkpointed(edges)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    # Transitions and nodes are hash-partitioned on the player they are joined on; checkpointed
    # DataFrames keep that partitioning, so each step shuffles only the per-target sums.
    transitions = checkpointed(
        edges.join(out_weight, "src")
        .select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out_w")).alias("p"))
        .repartition("src")
    )
    nodes = checkpointed(
        edges.select(F.col("src").alias("player_id"))
        .union(edges.select(F.col("dst").alias("player_id")))
        .distinct()
        .repartition("player_id")
    )
    y = nodes.withColumn("y", F.lit(1.0))
    previous = y
    for step in range(1, max_iterations + 1):
        last = y
        inflow = (
            y.join(transitions, F.col("player_id") == F.col("src"))
            .groupBy(F.col("dst").alias("player_id"))
            .agg(F.sum(F.col("y") * F.col("p")).alias("inflow"))
        )
        y = nodes.join(inflow, "player_id", "left").select(
            "player_id", (F.lit(1.0) + F.coalesce("inflow", F.lit(0.0))).alias("y")
        )
        if step == check_every:
            # The slowest error mode shrinks by exactly d per step (a closed group of players
            # with no exit), so one extrapolation removes it; the loop then keeps iterating
            # until the change test passes, whatever modes remain.
            y = y.alias("a").join(last.alias("b"), "player_id").select(
                "player_id", (F.col("a.y") + F.lit(damping / (1.0 - damping)) * (F.col("a.y") - F.col("b.y"))).alias("y")
            )
        # Materialising every step keeps each plan one step deep; a deeper chain costs more to
        # re-plan after each stage than the step itself costs to run.
        y = checkpointed(y)
        if step % check_every == 0:
            change = (
                y.alias("a").join(previous.alias("b"), "player_id")
                .agg(F.max(F.abs(F.col("a.y") - F.col("b.y")) / F.col("a.y")))
                .first()[0]
            )
            previous = y
            if change is None or change < tolerance:
                break
    else:
        raise RuntimeError(f"scores still change by more than {tolerance} after {max_iterations} steps")
    total = y.agg(F.sum("y")).scalar()
    return y.select("player_id", (F.col("y") / total).alias("score"))


def dismissal_network_rank(t: Tables, damping: float = 0.85) -> DataFrame:
    """Bowlers and batters ranked by their stationary score in the who-dismissed-whom graph."""
    return stationary_scores(dismissal_edges(t), damping).orderBy(F.desc("score"), "player_id")
