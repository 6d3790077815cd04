"""Auction analyses: player roles and scores, value for money, costly inconsistency and a squad
budget by role.

``prices`` is a (player_id, price) DataFrame the caller supplies. Rankings that could gather a
whole role into one window partition are computed on bounded inputs instead: ranks are taken over
distinct scores (bounded by the range of scores, not the number of players), and the best players
of a role are picked with ``orderBy().limit()``, which Spark runs as per-partition top-k merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.batting import batting_consistency
from crease.operators.bowling import bowler_named_wickets
from crease.operators.players import career_runs
from crease.sources.sinks import checkpointed
from crease.sources.tables import Tables

ROLES = ["batter", "bowler", "all-rounder"]

# Picks per role when the caller gives no quotas.
DEFAULT_QUOTAS = {"batter": 6, "bowler": 6, "all-rounder": 4}


def role_scores(t: Tables, min_runs: int = 200, min_wickets: int = 15, weight: float = 20) -> DataFrame:
    """Per player row: career runs and wickets naming a player (0 when none), the role their
    thresholds give (NULL for neither) and ``score = runs + weight x wickets``."""
    runs = F.col("total_runs")
    wickets = F.col("total_wickets")
    bats, bowls = runs >= min_runs, wickets >= min_wickets
    return (
        t.player.select("player_id", "player_name")
        .join(career_runs(t), "player_id", "left")
        .join(bowler_named_wickets(t), "player_id", "left")
        .select(
            "player_id", "player_name",
            F.coalesce(runs, F.lit(0)).cast("long").alias("total_runs"),
            F.coalesce(wickets, F.lit(0)).cast("long").alias("total_wickets"),
        )
        .withColumn(
            "role",
            F.when(bats & bowls, "all-rounder").when(bats, "batter").when(bowls, "bowler"),
        )
        .withColumn("score", (runs + F.lit(float(weight)) * wickets).cast("double"))
    )


def top_players_by_role(
    t: Tables, k: int = 10, min_runs: int = 200, min_wickets: int = 15, weight: float = 20
) -> DataFrame:
    """Players with a role whose score is among the ``k`` highest distinct scores of that role
    (dense rank), so ties may return more than ``k`` rows per role."""
    scored = role_scores(t, min_runs, min_wickets, weight).where(F.col("role").isNotNull())
    by_score = Window.partitionBy("role").orderBy(F.desc("score"))
    top_scores = (
        scored.select("role", "score")
        .distinct()
        .withColumn("role_rank", F.dense_rank().over(by_score).cast("int"))
        .where(F.col("role_rank") <= k)
    )
    return (
        scored.join(top_scores, ["role", "score"])
        .select("role", "player_id", "player_name", "total_runs", "total_wickets", "score", "role_rank")
        .orderBy("role", "role_rank", "player_id")
    )


TOP_PLAYERS_BY_ROLE_SQL = """
WITH d AS (SELECT DISTINCT * FROM ball_by_ball), w AS (SELECT DISTINCT * FROM wicket_taken),
r AS (SELECT striker AS player_id, sum(runs_scored) AS runs FROM d GROUP BY striker),
wk AS (SELECT d.bowler AS player_id, count(*) AS wickets FROM w JOIN d USING (match_id, innings_no, over_id, ball_id)
       WHERE w.player_out IS NOT NULL GROUP BY d.bowler),
s AS (SELECT p.player_id, p.player_name, coalesce(r.runs, 0) AS total_runs, coalesce(wk.wickets, 0) AS total_wickets
      FROM player p LEFT JOIN r ON r.player_id = p.player_id LEFT JOIN wk ON wk.player_id = p.player_id),
rl AS (SELECT *, CASE WHEN total_runs >= 200 AND total_wickets >= 15 THEN 'all-rounder'
                      WHEN total_runs >= 200 THEN 'batter' WHEN total_wickets >= 15 THEN 'bowler' END AS role,
              CAST(total_runs + 20 * total_wickets AS DOUBLE) AS score FROM s),
rk AS (SELECT role, player_id, player_name, total_runs, total_wickets, score,
              CAST(dense_rank() OVER (PARTITION BY role ORDER BY score DESC) AS INTEGER) AS role_rank
       FROM rl WHERE role IS NOT NULL)
SELECT * FROM rk WHERE role_rank <= 10
"""


def value_for_money(
    t: Tables, prices: DataFrame, k: int = 10, min_runs: int = 200, min_wickets: int = 15, weight: float = 20
) -> DataFrame:
    """The ``k`` players with a role and the highest score per unit of price; ties go to the
    smaller player id."""
    return (
        role_scores(t, min_runs, min_wickets, weight)
        .where(F.col("role").isNotNull())
        .join(prices.select("player_id", F.col("price").cast("double")), "player_id")
        .withColumn("value", F.col("score") / F.col("price"))
        .select("player_id", "player_name", "role", "score", "price", "value")
        .orderBy(F.desc("value"), "player_id")
        .limit(k)
    )


def costly_inconsistent_players(t: Tables, prices: DataFrame) -> DataFrame:
    """Among players with both a price and a run-spread index, those whose price and index are
    both strictly above the means of that set."""
    both = batting_consistency(t).join(prices.select("player_id", F.col("price").cast("double")), "player_id")
    means = both.agg(F.avg("price").alias("p"), F.avg("consistency_index").alias("c"))
    return (
        both.where(
            (F.col("price") > means.select("p").scalar())
            & (F.col("consistency_index") > means.select("c").scalar())
        )
        .join(t.player.select("player_id", "player_name"), "player_id")
        .select("player_id", "player_name", "price", "consistency_index")
    )


def squad_budget_by_role(
    t: Tables,
    prices: DataFrame,
    quotas: dict[str, int] | None = None,
    min_runs: int = 200,
    min_wickets: int = 15,
    weight: float = 20,
) -> DataFrame:
    """Fill each role's quota with its best-value players (ties to the smaller player id) and
    report how many were picked and what they cost, one row per role in the quotas."""
    quotas = DEFAULT_QUOTAS if quotas is None else quotas
    valued = (
        role_scores(t, min_runs, min_wickets, weight)
        .where(F.col("role").isNotNull())
        .join(prices.select("player_id", F.col("price").cast("double")), "player_id")
        .withColumn("value", F.col("score") / F.col("price"))
        .select("role", "player_id", "price", "value")
    )
    # Each role's pick reads the valued players; checkpointing them (one row per player) to the
    # shared folder computes the scores once instead of once per role.
    valued = checkpointed(valued)
    picks = None
    for role, quota in quotas.items():
        best = valued.where(F.col("role") == role).orderBy(F.desc("value"), "player_id").limit(quota)
        picks = best if picks is None else picks.unionByName(best)
    spark = t.spark
    roles = spark.createDataFrame([(r,) for r in quotas], "role string")
    spent = picks.groupBy("role").agg(F.count(F.lit(1)).alias("picked"), F.sum("price").alias("spend"))
    return roles.join(spent, "role", "left").select(
        "role",
        F.coalesce("picked", F.lit(0)).cast("long").alias("picked"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
    )
