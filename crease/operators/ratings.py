"""Ratings that correct raw figures for circumstances: the opponents met, the match situation, and
the strength of the sides beaten."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.deliveries import meeting_totals
from crease.functions.joins import with_dismissals, with_extras, with_season_year
from crease.functions.least_squares import two_way_effects
from crease.functions.measures import safe_ratio
from crease.operators.sql_common import CLEAN_VIEWS_SQL
from crease.sources.sinks import checkpointed
from crease.sources.tables import DELIVERY_KEY, Tables

# --------------------------------------------------------------------------------------------
# Runs per ball against an average opponent


def opposition_adjusted_ratings(t: Tables, penalty: float = 50) -> DataFrame:
    """Runs per ball of every batter and bowler against an average opponent.

    Each delivery's runs are the league mean plus an effect of its striker and one of its bowler,
    fitted together; ``penalty`` draws the effects of players with few deliveries towards 0.
    Deliveries without recorded runs don't count, nor do players with only such deliveries.
    """
    met = checkpointed(
        meeting_totals(t).where(F.col("scored") > 0)
        .select(F.col("striker").alias("row"), F.col("bowler").alias("col"), F.col("scored").alias("n"), "runs")
    )
    mean = met.agg(F.sum("runs") / F.sum("n")).first()[0] or 0.0
    cells = met.select("row", "col", "n", (F.col("runs") - F.lit(mean) * F.col("n")).alias("total"))
    batters, bowlers = two_way_effects(cells, penalty)

    def rated(effects: DataFrame, role: str) -> DataFrame:
        return effects.select(
            F.col("key").alias("player_id"), F.lit(role).alias("role"), F.col("n").alias("balls"),
            (F.lit(mean) + F.col("effect")).alias("adjusted_runs_per_ball"),
        )

    return rated(batters, "batter").union(rated(bowlers, "bowler"))


# --------------------------------------------------------------------------------------------
# Runs beyond expectation


def valued_deliveries(t: Tables) -> DataFrame:
    """Deliveries of the first two innings with ``value``: the runs they brought, plus the runs to be
    expected from the innings' next delivery on, less those expected before.

    What is expected depends on the innings, the over and the dismissals so far. The states number
    at most innings x overs x dismissals of one innings, however many matches there are, which is
    why their means may be broadcast.
    """
    balls = with_dismissals(
        with_extras(t.deliveries.where(F.col("innings_no").isin(1, 2)).select(*DELIVERY_KEY, "striker", "bowler", "runs_scored"), t), t
    )
    in_order = Window.partitionBy("match_id", "innings_no").orderBy("over_id", "ball_id")
    runs = (F.coalesce("runs_scored", F.lit(0)) + F.col("extra_total")).cast("long")
    before = F.coalesce(F.sum("dismissal_rows").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = balls.select(
        "striker", "bowler", "innings_no", "over_id", runs.alias("runs"), before.alias("outs"),
        F.sum(runs).over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("to_come"),
        F.lead("over_id").over(in_order).alias("next_over"),
        F.when(F.lead("over_id").over(in_order).isNotNull(), before + F.col("dismissal_rows")).alias("next_outs"),
    )
    expected = placed.groupBy("innings_no", "over_id", "outs").agg((F.sum("to_come") / F.count(F.lit(1))).alias("expected"))
    after = expected.select("innings_no", F.col("over_id").alias("next_over"), F.col("outs").alias("next_outs"), F.col("expected").alias("then"))
    return (
        placed.join(F.broadcast(expected), ["innings_no", "over_id", "outs"])
        .join(F.broadcast(after), ["innings_no", "next_over", "next_outs"], "left")
        .select("striker", "bowler", (F.col("runs") + F.coalesce("then", F.lit(0.0)) - F.col("expected")).alias("value"))
    )


def player_run_value(t: Tables) -> DataFrame:
    """Per player: deliveries faced and bowled, and the runs each was worth with bat and with ball
    beyond what the match situation led one to expect. What a batter gains, the bowler loses."""
    values = valued_deliveries(t)
    # Summed per pair of players first, so the rows are split once per pair, not per delivery.
    pairs = values.groupBy("striker", "bowler").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value"))
    none, zero = F.lit(0).cast("long"), F.lit(0.0)
    sides = F.array(
        F.struct(F.col("striker").alias("player_id"), F.col("n").alias("faced"), F.col("value").alias("bat"), none.alias("bowled"), zero.alias("ball")),
        F.struct(F.col("bowler").alias("player_id"), none.alias("faced"), zero.alias("bat"), F.col("n").alias("bowled"), (-F.col("value")).alias("ball")),
    )
    return pairs.select(F.inline(sides)).groupBy("player_id").agg(
        F.sum("faced").alias("balls_faced"), F.sum("bat").alias("batting_value"),
        F.sum("bowled").alias("balls_bowled"), F.sum("ball").alias("bowling_value"),
    )


PLAYER_RUN_VALUE_SQL = CLEAN_VIEWS_SQL + """,
b AS (SELECT d.*, coalesce(d.runs_scored, 0)
          + coalesce((SELECT sum(e.extra_runs) FROM e WHERE e.match_id = d.match_id AND e.innings_no = d.innings_no
                      AND e.over_id = d.over_id AND e.ball_id = d.ball_id), 0) AS runs,
          (SELECT count(*) FROM w WHERE w.match_id = d.match_id AND w.innings_no = d.innings_no
           AND w.over_id = d.over_id AND w.ball_id = d.ball_id) AS outs_here
      FROM d WHERE d.innings_no IN (1, 2)),
s AS (SELECT *, sum(runs) OVER (i ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS to_come,
             sum(outs_here) OVER (i ROWS UNBOUNDED PRECEDING) - outs_here AS outs
      FROM b WINDOW i AS (PARTITION BY match_id, innings_no ORDER BY over_id, ball_id)),
x AS (SELECT innings_no, over_id, outs, avg(to_come) AS expected FROM s GROUP BY ALL),
v AS (SELECT s.*, x.expected, lead(x.expected, 1, 0) OVER (PARTITION BY match_id, innings_no ORDER BY s.over_id, ball_id) AS next
      FROM s JOIN x USING (innings_no, over_id, outs)),
r AS (SELECT striker AS player_id, 1 AS faced, runs + next - expected AS bat, 0 AS bowled, 0.0 AS ball FROM v
      UNION ALL SELECT bowler, 0, 0.0, 1, -(runs + next - expected) FROM v)
SELECT player_id, CAST(sum(faced) AS BIGINT) AS balls_faced, sum(bat) AS batting_value,
       CAST(sum(bowled) AS BIGINT) AS balls_bowled, sum(ball) AS bowling_value
FROM r GROUP BY player_id
"""


# --------------------------------------------------------------------------------------------
# Elo ratings, season by season

START_RATING = 1500.0
MOST_PER_MATCH = 20.0
"""What a certain loser gains by winning."""


def _replayed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ratings after each season's last match; seasons follow each other, their matches in order."""
    season, ratings = None, {}

    def finished() -> pd.DataFrame:
        rows = [(season, team, rating, matches) for team, (rating, matches) in ratings.items()]
        return pd.DataFrame(rows, columns=["season_id", "team_id", "rating", "matches"])

    for batch in batches:
        for of, winner, loser in zip(batch["season_id"], batch["winner"], batch["loser"]):
            if of != season:
                if ratings:
                    yield finished()
                season, ratings = of, {}
            (a, won), (b, lost) = ratings.get(winner, (START_RATING, 0)), ratings.get(loser, (START_RATING, 0))
            gain = MOST_PER_MATCH * (1 - 1 / (1 + 10 ** ((b - a) / 400)))
            ratings[winner], ratings[loser] = (a + gain, won + 1), (b - gain, lost + 1)
    if ratings:
        yield finished()


def team_elo_ratings_by_season(t: Tables) -> DataFrame:
    """Rating of every team after its last decided match of each season, all teams starting equal.

    Matches of a season depend on each other and are replayed in order of date, then match id;
    seasons don't, and run side by side. A task reads its sorted matches as a stream and holds only
    one season's ratings, however many matches there are.
    """
    first_won = F.col("match_winner") == F.col("team_1")
    decided = t.matches.where((first_won | (F.col("match_winner") == F.col("team_2"))) & (F.col("team_1") != F.col("team_2")))
    return (
        decided.select(
            "season_id", "match_date", "match_id", F.col("match_winner").alias("winner"),
            F.when(first_won, F.col("team_2")).otherwise(F.col("team_1")).alias("loser"),
        )
        .repartition("season_id")
        .sortWithinPartitions("season_id", "match_date", "match_id")
        .mapInPandas(_replayed, "season_id long, team_id long, rating double, matches long")
    )


# --------------------------------------------------------------------------------------------
# What lasts from one season to the next


def season_form_carryover(t: Tables, min_deliveries: int = 50) -> DataFrame:
    """How strongly each measure of a season correlates with the same player's next one.

    Batting measures are runs per match and strike rate, bowling measures wickets per match and runs
    per ball. A measure counts in seasons with at least ``min_deliveries`` deliveries faced or
    bowled; a season pairs with the next calendar year's only.
    """
    balls = with_dismissals(t.deliveries.select(*DELIVERY_KEY, "striker", "bowler", "runs_scored"), t)

    def seasons(player: str, wickets: F.Column) -> DataFrame:
        per_match = balls.groupBy(F.col(player).alias("player_id"), "match_id").agg(
            F.sum("runs_scored").alias("runs"), F.count(F.lit(1)).alias("balls"), F.sum(wickets).alias("wickets")
        )
        return with_season_year(per_match, t).groupBy("player_id", "season_year").agg(
            F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"), F.sum("balls").alias("balls"),
            F.sum("wickets").alias("wickets"), F.count(F.lit(1)).alias("matches"),
        ).where(F.col("balls") >= min_deliveries)

    def measured(df: DataFrame, **measures: F.Column) -> DataFrame:
        named = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])
        return df.select("player_id", "season_year", F.inline(named))

    runs, matches = F.col("runs"), F.col("matches")
    values = measured(
        seasons("striker", F.lit(0)), runs_per_match=safe_ratio(runs, matches), strike_rate=safe_ratio(runs, "balls", 100.0)
    ).union(measured(
        seasons("bowler", F.col("named_outs")), wickets_per_match=safe_ratio("wickets", matches), runs_per_ball=safe_ratio(runs, "balls")
    ))
    year = Window.partitionBy("player_id", "measure").orderBy("season_year")
    pairs = values.select(
        "measure", "value",
        F.when(F.lead("season_year").over(year) == F.col("season_year") + 1, F.lead("value").over(year)).alias("later"),
    ).where(F.col("later").isNotNull())
    varies = (F.min("value") < F.max("value")) & (F.min("later") < F.max("later"))
    found = pairs.groupBy("measure").agg(F.count(F.lit(1)).alias("pairs"), F.when(varies, F.corr("value", "later")).alias("carryover"))
    names = [(m,) for m in ("runs_per_match", "strike_rate", "wickets_per_match", "runs_per_ball")]
    return t.spark.createDataFrame(names, "measure string").join(found, "measure", "left").select(
        "measure", F.coalesce("pairs", F.lit(0)).alias("pairs"), "carryover"
    )


SEASON_FORM_CARRYOVER_SQL = CLEAN_VIEWS_SQL + """,
b AS (SELECT d.striker, d.bowler, d.match_id, d.runs_scored, s.season_year,
             (SELECT count(player_out) FROM w WHERE w.match_id = d.match_id AND w.innings_no = d.innings_no
              AND w.over_id = d.over_id AND w.ball_id = d.ball_id) AS outs
      FROM d JOIN m USING (match_id) JOIN season s USING (season_id)),
f AS (SELECT striker AS player_id, season_year, coalesce(sum(runs_scored), 0) AS runs, count(*) AS balls,
             count(DISTINCT match_id) AS matches FROM b GROUP BY ALL HAVING count(*) >= 50),
o AS (SELECT bowler AS player_id, season_year, coalesce(sum(runs_scored), 0) AS runs, count(*) AS balls,
             count(DISTINCT match_id) AS matches, sum(outs) AS wickets FROM b GROUP BY ALL HAVING count(*) >= 50),
v AS (SELECT 'runs_per_match' AS measure, player_id, season_year, runs / matches AS value FROM f
      UNION ALL SELECT 'strike_rate', player_id, season_year, 100.0 * runs / balls FROM f
      UNION ALL SELECT 'wickets_per_match', player_id, season_year, wickets / matches FROM o
      UNION ALL SELECT 'runs_per_ball', player_id, season_year, runs / balls FROM o),
p AS (SELECT a.measure, a.value AS x, b.value AS y FROM v a JOIN v b
      ON b.measure = a.measure AND b.player_id = a.player_id AND b.season_year = a.season_year + 1),
n AS (SELECT unnest(['runs_per_match', 'strike_rate', 'wickets_per_match', 'runs_per_ball']) AS measure)
SELECT n.measure, count(p.x) AS pairs, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS carryover
FROM n LEFT JOIN p USING (measure) GROUP BY n.measure
"""
