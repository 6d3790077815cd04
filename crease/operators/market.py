"""Auction analyses over the lots a league's auctions called: what was known of a player before a
lot, what players should cost, how prices moved, and what the money bought.

``lots`` holds one row per auction lot (see ``tables.read_lots``). Records before an auction come from
running totals per player and match day, looked up for the day before the lot, so no lot is compared
with every earlier match of its player.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.deliveries import innings_totals
from crease.functions.joins import names, with_match
from crease.functions.measures import exact_ratio, safe_ratio
from crease.operators.bowling import credited_dismissals
from crease.operators.sql_common import CLEAN_VIEWS_SQL
from crease.sources.sinks import checkpointed
from crease.sources.tables import Tables

LOTS_SQL = CLEAN_VIEWS_SQL.rstrip() + """,
l AS (SELECT DISTINCT * FROM auction_lot)
"""

# --------------------------------------------------------------------------------------------
# A player's record


def player_matches(t: Tables) -> DataFrame:
    """Per (player, match) in which they faced or bowled a delivery: ``faced``, ``scored`` (deliveries
    faced with recorded runs), ``runs``, ``bowled`` and ``wickets`` (rows naming a player)."""
    none = F.lit(0).cast("long")
    # Both sides are summed per innings before they meet, so a hot player is one row per innings.
    batting = innings_totals(t, "striker").select(
        "match_id", F.col("striker").alias("player_id"), F.col("balls").alias("faced"), "scored",
        F.coalesce("runs", none).alias("runs"), none.alias("bowled"), none.alias("wickets"),
    )
    bowling = innings_totals(t, "bowler").select("match_id", "bowler", none, none, none, "balls", none)
    wickets = credited_dismissals(t, named_only=True).select("match_id", "bowler", none, none, none, none, F.lit(1).cast("long"))
    return batting.union(bowling).union(wickets).groupBy("match_id", "player_id").agg(
        *[F.sum(c).alias(c) for c in ("faced", "scored", "runs", "bowled", "wickets")]
    )


_TOTALS = ["matches", "runs", "faced", "bowled", "wickets", "innings_scored", "squares"]


def records_before(t: Tables, days: DataFrame) -> DataFrame:
    """For each distinct (player_id, day) of ``days``: the player's totals over matches dated before
    that day, all 0 for players without one. ``innings_scored`` counts matches with recorded runs
    and ``squares`` sums the squares of their runs."""
    counted = F.col("scored") > 0
    played = with_match(player_matches(t), t, "match_date").groupBy("player_id", F.col("match_date").alias("day")).agg(
        F.count(F.lit(1)).alias("matches"), *[F.sum(c).alias(c) for c in ("runs", "faced", "bowled", "wickets")],
        F.sum(counted.cast("long")).alias("innings_scored"),
        F.sum(F.when(counted, F.col("runs") * F.col("runs")).otherwise(0)).alias("squares"),
    )
    asked = days.select("player_id", "day").distinct().select(
        "player_id", "day", *[F.lit(0).cast("long").alias(c) for c in _TOTALS], F.lit(True).alias("asked")
    )
    # One row per player and calendar day at most on either side, so no window outgrows the calendar.
    earlier = Window.partitionBy("player_id").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    return (
        asked.unionByName(played.withColumn("asked", F.lit(False)))
        .select("player_id", "day", "asked", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in _TOTALS])
        .where("asked").drop("asked")
    )


def with_record(t: Tables, lots: DataFrame) -> DataFrame:
    """``lots`` with their player's totals before the UTC day on which the lot was called."""
    called = lots.withColumn("day", F.to_date(F.to_utc_timestamp("auctioned_at", F.current_timezone())))
    return called.join(records_before(t, called), ["player_id", "day"])


def _spread() -> F.Column:
    """Population standard deviation of runs per match, from exact integer sums."""
    n = F.col("innings_scored")
    return F.when(n > 0, F.sqrt((n * F.col("squares") - F.col("runs") * F.col("runs")).cast("double")) / n)


def earlier_prices(lots: DataFrame, same_day: bool = True) -> DataFrame:
    """Per (player_id, auctioned_at): ``last_price``, the price of the player's latest lot sold at an
    earlier time, ties by greater lot_id. Without ``same_day`` only auctions of earlier UTC years count.
    """
    utc = F.to_utc_timestamp("auctioned_at", F.current_timezone())
    time = F.unix_micros("auctioned_at") if same_day else F.year(utc).cast("long")
    sold = F.when(F.col("sold_price").isNotNull(), F.struct("auctioned_at", "lot_id", "sold_price"))
    moments = lots.groupBy("player_id", time.alias("time")).agg(
        F.max(sold).alias("sold"), F.collect_set("auctioned_at").alias("moments")
    )
    before = Window.partitionBy("player_id").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    return moments.select(
        "player_id", F.last("sold", ignorenulls=True).over(before)["sold_price"].alias("last_price"), "moments"
    ).select("player_id", F.explode("moments").alias("auctioned_at"), "last_price")


def auction_dossier(t: Tables, lots: DataFrame) -> DataFrame:
    """One row per lot with the player's record before that auction day and their last price."""
    return (
        with_record(t, lots)
        .join(earlier_prices(lots), ["player_id", "auctioned_at"])
        .join(names(t), "player_id", "left")
        .select(
            "lot_id", "season_id", "player_id", "player_name", "base_price", "matches", "runs",
            exact_ratio("runs", "faced", 2, scale=100).alias("strike_rate"), _spread().alias("consistency_index"),
            "wickets", "last_price",
        )
    )


_RECORD_SQL = """,
o AS (SELECT match_id, innings_no, over_id, ball_id, count(player_out) AS outs FROM w GROUP BY ALL),
b AS (SELECT d.*, m.match_date, coalesce(o.outs, 0) AS outs
      FROM d JOIN m USING (match_id) LEFT JOIN o USING (match_id, innings_no, over_id, ball_id))
"""

AUCTION_DOSSIER_SQL = LOTS_SQL.rstrip() + _RECORD_SQL.rstrip() + """,
r AS (SELECT l.lot_id, count(DISTINCT b.match_id) AS matches,
             coalesce(sum(b.runs_scored) FILTER (b.striker = l.player_id), 0) AS runs,
             count(b.match_id) FILTER (b.striker = l.player_id) AS faced,
             coalesce(sum(b.outs) FILTER (b.bowler = l.player_id), 0) AS wickets
      FROM l LEFT JOIN b ON l.player_id IN (b.striker, b.bowler) AND b.match_date < CAST(l.auctioned_at AS DATE)
      GROUP BY l.lot_id),
c AS (SELECT lot_id, stddev_pop(match_runs) AS consistency_index FROM (
        SELECT l.lot_id, b.match_id, sum(b.runs_scored) AS match_runs
        FROM l JOIN b ON b.striker = l.player_id AND b.match_date < CAST(l.auctioned_at AS DATE) GROUP BY ALL)
      WHERE match_runs IS NOT NULL GROUP BY lot_id)
SELECT l.lot_id, l.season_id, l.player_id, p.player_name, l.base_price, r.matches, CAST(r.runs AS BIGINT) AS runs,
       CASE WHEN r.faced > 0 THEN CAST((2 * 10000 * r.runs + r.faced) // (2 * r.faced) AS DOUBLE) / 100 END AS strike_rate,
       c.consistency_index, CAST(r.wickets AS BIGINT) AS wickets,
       (SELECT e.sold_price FROM l e WHERE e.player_id = l.player_id AND e.sold_price IS NOT NULL
        AND e.auctioned_at < l.auctioned_at ORDER BY e.auctioned_at DESC, e.lot_id DESC LIMIT 1) AS last_price
FROM l JOIN r USING (lot_id) LEFT JOIN c USING (lot_id) LEFT JOIN player p ON p.player_id = l.player_id
"""


# --------------------------------------------------------------------------------------------
# What a player should cost


def _price_features(t: Tables, lots: DataFrame) -> DataFrame:
    """Lots with everything known when they were called: base price, age, record, and the last price
    of earlier years, each with a flag where it is missing."""
    utc = F.to_utc_timestamp("auctioned_at", F.current_timezone())
    known = (
        with_record(t, lots)
        .join(earlier_prices(lots, same_day=False), ["player_id", "auctioned_at"])
        .join(t.player.select("player_id", "dob", "bowling_skill"), "player_id", "left")
    )
    matches = F.greatest("matches", F.lit(1))
    base = F.log1p(F.greatest("base_price", F.lit(0)).cast("double"))
    last = F.coalesce(F.log1p("last_price"), base)
    age = F.coalesce(F.datediff("day", "dob") / 365.25, F.lit(27.0))
    features = {
        "base": base, "base_squared": base * base, "above_base": last - base, "never_sold": F.col("last_price").isNull(),
        "experience": F.log1p("matches"), "runs_per_match": F.col("runs") / matches, "wickets_per_match": F.col("wickets") / matches,
        "scoring_rate": F.coalesce(safe_ratio("runs", "faced"), F.lit(0.0)), "age": age, "age_squared": age * age,
        "bowls": F.col("bowling_skill").isNotNull(),
    }
    return known.select(
        "lot_id", "player_id", "base_price", "sold_price", F.year(utc).alias("year"),
        *[value.cast("double").alias(f"f_{name}") for name, value in features.items()],
    )


def auction_price_model(t: Tables, lots: DataFrame, regularisation: float = 0.001) -> DataFrame:
    """What every lot of the latest auction year should have cost, and how much its buyer saved.

    The logarithm of the price is regressed on what was known when a lot was called, over the sold
    lots of earlier years. The latest prices and buyers have no part in ``expected_price``. Without
    earlier sold lots it is null.
    """
    rows = checkpointed(_price_features(t, lots))
    latest = rows.agg(F.max("year")).first()[0]
    learning = rows.where((F.col("year") < F.lit(latest)) & F.col("sold_price").isNotNull())
    asked = rows.where(F.col("year") == F.lit(latest))
    if latest is None or learning.isEmpty():
        expected = asked.withColumn("expected_price", F.lit(None).cast("double"))
    else:
        assembler = VectorAssembler(inputCols=[c for c in rows.columns if c.startswith("f_")], outputCol="features")
        model = LinearRegression(labelCol="log_price", predictionCol="log_expected", regParam=regularisation, solver="l-bfgs")
        fitted = model.fit(assembler.transform(learning.withColumn("log_price", F.log1p(F.col("sold_price").cast("double")))))
        expected = fitted.transform(assembler.transform(asked)).withColumn("expected_price", F.greatest(F.expm1("log_expected"), F.lit(0.0)))
    return expected.select(
        "lot_id", "player_id", "base_price", "sold_price", "expected_price", (F.col("expected_price") - F.col("sold_price")).alias("saving")
    )


# --------------------------------------------------------------------------------------------
# What the money bought


def auction_return_on_spend(t: Tables, lots: DataFrame, min_runs: int = 200, min_wickets: int = 15) -> DataFrame:
    """Per season, team and playing role: players bought, money spent, its share of the team's spend,
    and the bought players' runs and wickets of that season, for whichever side they played.

    A role follows from career totals: batters have ``min_runs``, bowlers ``min_wickets``,
    all-rounders both; it is null for players with neither.
    """
    played = player_matches(t)
    career = played.groupBy("player_id").agg(F.sum("runs").alias("r"), F.sum("wickets").alias("w"))
    bats, bowls = F.col("r") >= min_runs, F.col("w") >= min_wickets
    roles = career.select("player_id", F.when(bats & bowls, "all-rounder").when(bats, "batter").when(bowls, "bowler").alias("role"))
    seasons = with_match(played, t, "season_id").groupBy("season_id", "player_id").agg(F.sum("runs").alias("runs"), F.sum("wickets").alias("wickets"))
    bought = lots.where(F.col("sold_price").isNotNull() & F.col("team_id").isNotNull()).groupBy("season_id", "team_id", "player_id").agg(
        F.sum("sold_price").alias("spend")
    )
    per_role = bought.join(roles, "player_id", "left").join(seasons, ["season_id", "player_id"], "left").groupBy("season_id", "team_id", "role").agg(
        F.count(F.lit(1)).alias("players"), F.sum("spend").alias("spend"),
        F.coalesce(F.sum("runs"), F.lit(0)).alias("season_runs"), F.coalesce(F.sum("wickets"), F.lit(0)).alias("season_wickets"),
    )
    team = Window.partitionBy("season_id", "team_id")
    return per_role.select(
        "season_id", "team_id", "role", "players", "spend", safe_ratio("spend", F.sum("spend").over(team)).alias("spend_share"),
        "season_runs", "season_wickets",
    )


AUCTION_RETURN_ON_SPEND_SQL = LOTS_SQL.rstrip() + """,
o AS (SELECT d.bowler AS player_id, w.match_id FROM w JOIN d USING (match_id, innings_no, over_id, ball_id) WHERE w.player_out IS NOT NULL),
c AS (SELECT p.player_id, coalesce((SELECT sum(runs_scored) FROM d WHERE striker = p.player_id), 0) >= 200 AS bats,
             (SELECT count(*) FROM o WHERE o.player_id = p.player_id) >= 15 AS bowls
      FROM (SELECT DISTINCT player_id FROM l) p),
sr AS (SELECT m.season_id, d.striker AS player_id, sum(d.runs_scored) AS runs FROM d JOIN m USING (match_id) GROUP BY ALL),
sw AS (SELECT m.season_id, o.player_id, count(*) AS wickets FROM o JOIN m USING (match_id) GROUP BY ALL),
b AS (SELECT season_id, team_id, player_id, sum(sold_price) AS spend FROM l
      WHERE sold_price IS NOT NULL AND team_id IS NOT NULL GROUP BY ALL),
g AS (SELECT b.season_id, b.team_id, CASE WHEN bats AND bowls THEN 'all-rounder' WHEN bats THEN 'batter' WHEN bowls THEN 'bowler' END AS role,
             count(*) AS players, CAST(sum(b.spend) AS BIGINT) AS spend,
             CAST(coalesce(sum(sr.runs), 0) AS BIGINT) AS season_runs, CAST(coalesce(sum(sw.wickets), 0) AS BIGINT) AS season_wickets
      FROM b JOIN c USING (player_id) LEFT JOIN sr USING (season_id, player_id) LEFT JOIN sw USING (season_id, player_id) GROUP BY ALL)
SELECT season_id, team_id, role, players, spend, spend / nullif(sum(spend) OVER (PARTITION BY season_id, team_id), 0) AS spend_share,
       season_runs, season_wickets
FROM g
"""


# --------------------------------------------------------------------------------------------
# The price level


def auction_price_index(lots: DataFrame) -> DataFrame:
    """Price level of every auction season relative to the first, comparing players with themselves.

    The logarithm of a price is explained by one effect per player and one per season, by least
    squares. Given the seasons' effects, a player's own follows from their lots, which leaves one
    equation per season: Spark sums its terms over all players, and only a table of seasons by
    seasons (one auction a year) reaches the driver to be solved. Seasons that no chain of players
    sold in both links to the first have no index.
    """
    sold = lots.where(F.col("sold_price") > 0)
    seasons = sold.groupBy("season_id").agg(
        F.count(F.lit(1)).alias("lots"), F.avg("sold_price").alias("mean_price"), F.min("auctioned_at").alias("began")
    )
    order = [r.season_id for r in seasons.orderBy("began", "season_id").select("season_id").collect()]
    at = {season: i for i, season in enumerate(order)}
    cells = sold.groupBy("player_id", "season_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.log("sold_price")).alias("total"))
    # A player has one entry per season, so pairing their seasons stays within seasons squared.
    own = cells.groupBy("player_id").agg(
        F.sum("n").alias("all_n"), F.sum("total").alias("all_total"), F.collect_list(F.struct("season_id", "n", "total")).alias("own")
    ).where(F.size("own") > 1)
    terms = own.select("all_n", "all_total", "own", F.explode("own").alias("a")).select(
        F.col("a.season_id").alias("season_id"), (F.col("a.total") - F.col("a.n") * F.col("all_total") / F.col("all_n")).alias("right"),
        F.col("a.n").alias("n"), "all_n", F.explode("own").alias("b"),
    ).groupBy("season_id", F.col("b.season_id").alias("other")).agg(
        F.sum("right").alias("right"), F.sum(F.col("n") * F.col("b.n") / F.col("all_n")).alias("shared"), F.sum("n").alias("n")
    )
    left, right = np.zeros((len(order), len(order))), np.zeros(len(order))
    for row in terms.collect():
        i, j = at[row.season_id], at[row.other]
        left[i, j] -= row.shared
        if i == j:
            left[i, i] += row.n
            right[i] = row.right
    linked, grown = np.zeros(len(order), dtype=bool), bool(order)
    linked[:1] = True
    while grown:
        reached = linked | (left[linked] != 0).any(axis=0)
        linked, grown = reached, reached.sum() > linked.sum()
    free = np.flatnonzero(linked)[1:]
    effects = np.zeros(len(order))
    effects[free] = np.linalg.solve(left[np.ix_(free, free)], right[free]) if len(free) else 0.0
    index = [(season, float(np.exp(effects[i])) if linked[i] else None) for season, i in at.items()]
    found = lots.sparkSession.createDataFrame(index, "season_id long, price_index double")
    return seasons.join(found, "season_id").select("season_id", "lots", "mean_price", "price_index")
