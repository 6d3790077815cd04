"""Totals over deliveries that count each one once, however often the log repeats it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.tables import Tables


def innings_totals(t: Tables, player: str) -> DataFrame:
    """Per (match_id, innings_no, ``player``), who is the striker or the bowler: ``balls``, those
    ``scored`` (with recorded runs) and their ``runs``, NULL if there are none."""
    return _totals(t, [player], ["match_id", "innings_no", player])


def meeting_totals(t: Tables) -> DataFrame:
    """As ``innings_totals``, but per (striker, bowler) over all matches."""
    return _totals(t, ["striker", "bowler"], ["striker", "bowler"])


def _totals(t: Tables, players: list[str], keys: list[str]) -> DataFrame:
    """``balls``, ``scored`` and ``runs`` per ``keys``, which are among the match, innings and ``players``.

    Copies are told without remembering every delivery: four overs of the players are one entry, with
    a bit per delivery, and one more for each of the last three binary digits of its runs. A copy sets
    the same bits again.
    """
    bit = "shiftleft(1L, coalesce(over_id & 3, 0) * 16 + coalesce(ball_id & 15, 0))"
    digits = {f"runs_{value}": value for value in (1, 2, 4)}
    entries = t.raw["ball_by_ball"].groupBy(
        "match_id", "innings_no", *players, F.expr("shiftright(over_id, 2)").alias("overs"),
        F.expr("shiftright(ball_id, 4)").alias("later_balls"), F.expr("shiftright(runs_scored, 3)").alias("eights"),
    ).agg(
        F.expr(f"bit_or({bit})").alias("balls"),
        *[F.expr(f"bit_or(if(runs_scored & {value} != 0, {bit}, 0L))").alias(name) for name, value in digits.items()],
    )
    balls = F.bit_count("balls").cast("long")
    runs = F.col("eights").cast("long") * 8 * balls
    for name, value in digits.items():
        runs += F.bit_count(name) * value
    return entries.groupBy(*keys).agg(
        F.sum(balls).alias("balls"),
        F.sum(F.when(F.col("eights").isNotNull(), balls).otherwise(0)).alias("scored"),
        F.sum(runs).alias("runs"),
    )
