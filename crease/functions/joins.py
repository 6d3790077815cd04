"""Joins shared by the analyses.

The logs meet on the delivery key K. Extras and dismissals are first reduced to at most one row per
K (or per K and dismissed player), so attaching them to deliveries is a one-to-one left join: no
fan-out, no double counting, and the delivery side keeps the K hash partitioning its own
deduplication produced, so only the small side is shuffled.

These logs compress to a fraction of a percent of the memory their rows take, so the size of their
files would let Spark broadcast millions of rows. They are hashed per partition instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.measures import ILLEGAL_EXTRAS, NOT_BOWLER_WICKETS, norm_label
from crease.sources.tables import DELIVERY_KEY, Tables


def extras_per_delivery(t: Tables) -> DataFrame:
    """One row per K that has extras: all extra runs, those charged to the bowler, and flags."""
    e = t.extras.select(*DELIVERY_KEY, norm_label("extra_type").alias("etype"), "extra_runs")
    illegal = F.col("etype").isin(ILLEGAL_EXTRAS)
    return e.groupBy(*DELIVERY_KEY).agg(
        F.sum("extra_runs").cast("long").alias("extra_total"),
        F.sum(F.when(illegal, F.col("extra_runs")).otherwise(0)).cast("long").alias("bowler_extras"),
        F.bool_or(F.col("etype") == "wides").alias("is_wide"),
        F.bool_or(illegal).alias("is_illegal"),
    )


def dismissals_per_delivery(t: Tables) -> DataFrame:
    """One row per K that has dismissal rows: all rows, rows naming a player, bowler's wickets."""
    w = t.dismissals.select(*DELIVERY_KEY, "player_out", norm_label("kind_out").alias("kind"))
    bowler_credit = ~F.col("kind").isin(NOT_BOWLER_WICKETS)
    return w.groupBy(*DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("dismissal_rows"),
        F.count("player_out").alias("named_outs"),
        F.count(F.when(bowler_credit, F.lit(1))).alias("bowler_wickets"),
    )


def own_dismissals(t: Tables, bowler_credited_only: bool = False) -> DataFrame:
    """Dismissal rows per (K, player_out), to attach to the striker they name."""
    w = t.dismissals.where(F.col("player_out").isNotNull())
    if bowler_credited_only:
        w = w.where(~norm_label("kind_out").isin(NOT_BOWLER_WICKETS))
    return w.groupBy(*DELIVERY_KEY, "player_out").agg(F.count(F.lit(1)).alias("own_outs"))


def on_their_deliveries(rows: DataFrame, t: Tables, *cols: str) -> DataFrame:
    """``rows`` of a log without repeats, with columns of the delivery they belong to (inner join on K).

    Few deliveries have such rows, so copies of deliveries are dropped after the join, not before.
    """
    balls = t.raw["ball_by_ball"].select(*DELIVERY_KEY, *cols)
    found = rows.hint("shuffle_hash").join(balls, DELIVERY_KEY)
    return found if t.clean else found.dropDuplicates(rows.columns)


def with_own_dismissals(deliveries: DataFrame, t: Tables, bowler_credited_only: bool = False) -> DataFrame:
    """Attach ``own_outs``: dismissal rows on the delivery whose player_out is its striker."""
    outs = own_dismissals(t, bowler_credited_only).withColumnRenamed("player_out", "striker")
    return deliveries.join(outs, [*DELIVERY_KEY, "striker"], "left").withColumn(
        "own_outs", F.coalesce(F.col("own_outs"), F.lit(0)).cast("long")
    )


def with_extras(deliveries: DataFrame, t: Tables) -> DataFrame:
    """Attach per-delivery extras with zeros and false flags where a delivery has none."""
    return (
        deliveries.join(extras_per_delivery(t).hint("shuffle_hash"), DELIVERY_KEY, "left")
        .withColumn("extra_total", F.coalesce("extra_total", F.lit(0)).cast("long"))
        .withColumn("bowler_extras", F.coalesce("bowler_extras", F.lit(0)).cast("long"))
        .withColumn("is_wide", F.coalesce("is_wide", F.lit(False)))
        .withColumn("is_illegal", F.coalesce("is_illegal", F.lit(False)))
    )


def with_dismissals(deliveries: DataFrame, t: Tables) -> DataFrame:
    """Attach per-delivery dismissal counts with zeros where a delivery has none."""
    joined = deliveries.join(dismissals_per_delivery(t).hint("shuffle_hash"), DELIVERY_KEY, "left")
    for c in ("dismissal_rows", "named_outs", "bowler_wickets"):
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return joined


def with_match(df: DataFrame, t: Tables, *cols: str, how: str = "inner") -> DataFrame:
    """Attach columns of each row's current match sheet."""
    return df.join(t.matches.select("match_id", *cols), "match_id", how)


def with_season_year(df: DataFrame, t: Tables, how: str = "inner") -> DataFrame:
    """Attach ``season_year`` through the match sheet's ``season_id``."""
    seasons = t.season.select("season_id", "season_year")
    with_id = df if "season_id" in df.columns else with_match(df, t, "season_id", how=how)
    return with_id.join(seasons, "season_id", how)


def either_side(df: DataFrame, first: str, second: str, name: str) -> DataFrame:
    """One row per distinct value of two columns, as an equi-joinable ``name`` column.

    Replaces ``ON x = a OR x = b``, which Spark can only plan as a nested-loop join, by a hash
    join on the exploded value; ``array_distinct`` keeps a row with equal values from counting
    twice.
    """
    return df.withColumn(name, F.explode(F.array_distinct(F.array(F.col(first), F.col(second)))))


def names(t: Tables, id_col: str = "player_id", name_col: str = "player_name") -> DataFrame:
    """Player names keyed for joining onto per-player aggregates."""
    return t.player.select(F.col("player_id").alias(id_col), F.col("player_name").alias(name_col))


NAME_COPIES = 32
"""Into how many tasks the rows of one player are dealt when names are joined to rows per match."""


def with_names_per_match(df: DataFrame, t: Tables, id_col: str) -> DataFrame:
    """``df``, which has rows per match, with the ``player_name`` of ``id_col``.

    One batter may have a large share of all rows. Each name is therefore repeated for NAME_COPIES
    groups of matches, and a player's rows meet it in as many tasks.
    """
    copies = names(t, id_col).withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(NAME_COPIES - 1))))
    shared = df.withColumn("_share", F.pmod("match_id", F.lit(NAME_COPIES)).cast("int"))
    return shared.join(copies, [id_col, "_share"]).drop("_share")


def innings_key() -> list[Column]:
    return [F.col("match_id"), F.col("innings_no")]
