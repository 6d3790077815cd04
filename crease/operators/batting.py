"""Batting analyses: per-batter careers, seasons, venues, innings and form.

Every analysis aggregates by ids first and joins names last, so the join sees one row per player
instead of one per delivery. Distinct innings are counted with an explicit two-level rollup
(delivery -> batter innings -> batter): both levels aggregate map-side before their shuffle, which
also keeps a batter who faces a large share of all deliveries from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.deliveries import innings_totals
from crease.functions.joins import (
    names,
    with_extras,
    with_match,
    with_own_dismissals,
    with_season_year,
)
from crease.functions.measures import exact_ratio, safe_ratio
from crease.operators.sql_common import CLEAN_VIEWS_SQL
from crease.sources.tables import Tables


def batter_innings(t: Tables) -> DataFrame:
    """One row per (match_id, innings_no, striker): runs (NULL only if all were NULL) and balls."""
    return innings_totals(t, "striker").select("match_id", "innings_no", "striker", "runs", "balls")


# --------------------------------------------------------------------------------------------
# Career runs per innings


def batter_innings_totals(t: Tables) -> DataFrame:
    """Per striker: career runs and distinct innings batted."""
    return batter_innings(t).groupBy("striker").agg(
        F.sum("runs").cast("long").alias("total_runs"),
        F.count(F.lit(1)).alias("total_innings"),
    )


BATTER_INNINGS_TOTALS_SQL = CLEAN_VIEWS_SQL + """
SELECT striker, sum(runs_scored) AS total_runs, count(DISTINCT (match_id, innings_no)) AS total_innings
FROM d GROUP BY striker
"""


def runs_per_innings(t: Tables) -> DataFrame:
    """Each batter's career runs divided by the innings in which they faced a ball (not by
    dismissals), rounded to 2 decimals; namesakes stay separate rows."""
    totals = batter_innings_totals(t).withColumnRenamed("striker", "player_id")
    return (
        totals.join(names(t, name_col="batsmen"), "player_id")
        .select(
            "player_id", "batsmen", "total_runs", "total_innings",
            exact_ratio("total_runs", "total_innings", 2).alias("average_runs"),
        )
        .orderBy(F.desc("average_runs"), "player_id")
    )


RUNS_PER_INNINGS_SQL = CLEAN_VIEWS_SQL + """
SELECT p.player_id, p.player_name AS batsmen, sum(d.runs_scored) AS total_runs,
       count(DISTINCT (d.match_id, d.innings_no)) AS total_innings,
       (2 * 100 * sum(d.runs_scored) + count(DISTINCT (d.match_id, d.innings_no)))
         // (2 * count(DISTINCT (d.match_id, d.innings_no))) / 100.0 AS average_runs
FROM d JOIN player p ON p.player_id = d.striker
GROUP BY p.player_id, p.player_name
"""


# --------------------------------------------------------------------------------------------
# Strike rates over the latest seasons


def latest_seasons(t: Tables, last_seasons: int) -> DataFrame:
    """The ``last_seasons`` season rows with the greatest year, played or not."""
    return t.season.orderBy(F.desc("season_year"), "season_id").limit(last_seasons).select("season_id")


def top_strike_rates(t: Tables, last_seasons: int = 4, k: int = 10) -> DataFrame:
    """The k fastest scorers (100 x runs / deliveries faced, wides included, no minimum of balls)
    over the latest seasons; ties go to the smaller player id."""
    recent_matches = t.matches.join(
        latest_seasons(t, last_seasons), "season_id", "left_semi"
    ).select("match_id")
    per_batter = (
        t.deliveries.join(recent_matches, "match_id", "left_semi")
        .groupBy("striker")
        .agg(
            F.sum("runs_scored").cast("long").alias("runs_scored"),
            F.count(F.lit(1)).alias("balls_faced"),
        )
        .withColumnRenamed("striker", "player_id")
    )
    return (
        per_batter.join(names(t), "player_id")
        .select(
            "player_id", "player_name", "runs_scored", "balls_faced",
            exact_ratio("runs_scored", "balls_faced", 2, scale=100).alias("strike_rate"),
        )
        .orderBy(F.desc_nulls_last("strike_rate"), "player_id")
        .limit(k)
    )


TOP_STRIKE_RATES_SQL = CLEAN_VIEWS_SQL + """,
s AS (SELECT season_id FROM season ORDER BY season_year DESC, season_id LIMIT 4),
agg AS (
  SELECT d.striker, sum(d.runs_scored) AS runs_scored, count(*) AS balls_faced
  FROM d JOIN m ON m.match_id = d.match_id JOIN s ON s.season_id = m.season_id
  GROUP BY d.striker)
SELECT p.player_id, p.player_name, a.runs_scored, a.balls_faced,
       (2 * 10000 * a.runs_scored + a.balls_faced) // (2 * a.balls_faced) / 100.0 AS strike_rate
FROM agg a JOIN player p ON p.player_id = a.striker
ORDER BY strike_rate DESC NULLS LAST, p.player_id
LIMIT 10
"""


# --------------------------------------------------------------------------------------------
# Consistency


def batter_match_runs(t: Tables) -> DataFrame:
    """Per (striker, match): runs off the bat; matches whose runs are all NULL are left out."""
    return (
        batter_innings(t)
        .groupBy("striker", "match_id")
        .agg(F.sum("runs").cast("long").alias("match_runs"))
        .where(F.col("match_runs").isNotNull())
    )


BATTER_MATCH_RUNS_SQL = CLEAN_VIEWS_SQL + """
SELECT striker, match_id, sum(runs_scored) AS match_runs
FROM d GROUP BY striker, match_id HAVING sum(runs_scored) IS NOT NULL
"""


def batting_consistency(t: Tables) -> DataFrame:
    """Population standard deviation of each batter's runs per match (one match gives 0)."""
    return (
        batter_match_runs(t)
        .groupBy(F.col("striker").alias("player_id"))
        .agg(F.stddev_pop("match_runs").alias("consistency_index"))
        .orderBy("consistency_index", "player_id")
    )


BATTING_CONSISTENCY_SQL = CLEAN_VIEWS_SQL + """,
mr AS (SELECT striker, match_id, sum(runs_scored) AS match_runs FROM d GROUP BY ALL)
SELECT striker AS player_id, stddev_pop(match_runs) AS consistency_index
FROM mr WHERE match_runs IS NOT NULL GROUP BY striker
"""


# --------------------------------------------------------------------------------------------
# Seasons


def batter_season_stats(t: Tables) -> DataFrame:
    """Per batter and season year: runs, innings, own dismissals while on strike and average."""
    faced = with_own_dismissals(
        t.deliveries.select("match_id", "innings_no", "over_id", "ball_id", "striker", "runs_scored"), t
    )
    per_innings = faced.groupBy("match_id", "innings_no", "striker").agg(
        F.sum("runs_scored").cast("long").alias("runs"),
        F.sum("own_outs").cast("long").alias("outs"),
    )
    per_season = (
        with_season_year(per_innings, t)
        .groupBy(F.col("striker").alias("player_id"), "season_year")
        .agg(
            F.sum("runs").cast("long").alias("runs_in_season"),
            F.count(F.lit(1)).alias("innings_played"),
            F.sum("outs").cast("long").alias("dismissals"),
        )
    )
    return per_season.join(names(t), "player_id").select(
        "player_id", "player_name", "season_year", "runs_in_season", "innings_played", "dismissals",
        exact_ratio("runs_in_season", "dismissals", 2).alias("batting_average_in_season"),
    )


BATTER_SEASON_STATS_SQL = CLEAN_VIEWS_SQL + """,
dd AS (
  SELECT d.*, (SELECT count(*) FROM w WHERE w.match_id = d.match_id AND w.innings_no = d.innings_no
               AND w.over_id = d.over_id AND w.ball_id = d.ball_id AND w.player_out = d.striker) AS outs
  FROM d),
agg AS (
  SELECT dd.striker, s.season_year, sum(dd.runs_scored) AS runs_in_season,
         count(DISTINCT (dd.match_id, dd.innings_no)) AS innings_played, sum(outs) AS dismissals
  FROM dd JOIN m ON m.match_id = dd.match_id JOIN season s ON s.season_id = m.season_id
  GROUP BY ALL)
SELECT p.player_id, p.player_name, a.season_year, a.runs_in_season, a.innings_played, a.dismissals,
       CASE WHEN a.dismissals > 0 THEN (2 * 100 * a.runs_in_season + a.dismissals) // (2 * a.dismissals) / 100.0 END
         AS batting_average_in_season
FROM agg a JOIN player p ON p.player_id = a.striker
"""


def batter_season_runs(t: Tables) -> DataFrame:
    """Per (player found in player, season_year): runs off the bat that season."""
    per_innings = batter_innings(t).withColumnRenamed("striker", "player_id")
    return (
        with_season_year(per_innings, t)
        .join(t.player.select("player_id"), "player_id", "left_semi")
        .groupBy("player_id", "season_year")
        .agg(F.sum("runs").cast("long").alias("runs_in_season"))
    )


def batter_season_spread(t: Tables) -> DataFrame:
    """Per player: seasons batted, mean season total (2 decimals) and its population spread."""
    return batter_season_runs(t).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("seasons_played"),
        exact_ratio(F.sum("runs_in_season"), F.count("runs_in_season"), 2).alias("avg_runs_per_season"),
        F.round(F.stddev_pop("runs_in_season"), 2).alias("runs_stddev"),
        # The mean in whole hundredths, so the league comparison below stays exact.
        F.round(exact_ratio(F.sum("runs_in_season"), F.count("runs_in_season"), 2) * 100).cast("long").alias("_avg_cents"),
    )


BATTER_SEASON_SPREAD_SQL = CLEAN_VIEWS_SQL + """,
sr AS (
  SELECT d.striker AS player_id, s.season_year, sum(d.runs_scored) AS runs_in_season
  FROM d JOIN m ON m.match_id = d.match_id JOIN season s ON s.season_id = m.season_id
  WHERE d.striker IN (SELECT player_id FROM player)
  GROUP BY ALL)
SELECT player_id, count(*) AS seasons_played,
       (2 * 100 * sum(runs_in_season) + count(runs_in_season)) // (2 * count(runs_in_season)) / 100.0
         AS avg_runs_per_season,
       round(stddev_pop(runs_in_season), 2) AS runs_stddev
FROM sr GROUP BY player_id
"""


def consistent_batters(t: Tables, min_seasons: int = 3, max_stddev: float = 100) -> DataFrame:
    """Batters with at least ``min_seasons`` seasons, a season-total spread below ``max_stddev``
    and a mean season total strictly above the league mean of those means (short careers
    included in the league mean)."""
    spread = batter_season_spread(t)
    league = spread.agg(F.sum("_avg_cents").alias("s"), F.count("_avg_cents").alias("n"))
    above = (F.col("_avg_cents") * league.select("n").scalar()) > league.select("s").scalar()
    return (
        spread.where((F.col("seasons_played") >= min_seasons) & (F.col("runs_stddev") < max_stddev) & above)
        .join(names(t), "player_id")
        .select("player_id", "player_name", "seasons_played", "avg_runs_per_season", "runs_stddev")
        .orderBy(F.desc("avg_runs_per_season"), "player_id")
    )


CONSISTENT_BATTERS_SQL = CLEAN_VIEWS_SQL + """,
sr AS (
  SELECT d.striker AS player_id, s.season_year, sum(d.runs_scored) AS runs_in_season
  FROM d JOIN m ON m.match_id = d.match_id JOIN season s ON s.season_id = m.season_id
  WHERE d.striker IN (SELECT player_id FROM player)
  GROUP BY ALL),
sp AS (
  SELECT player_id, count(*) AS seasons_played,
         (2 * 100 * sum(runs_in_season) + count(runs_in_season)) // (2 * count(runs_in_season)) AS avg_cents,
         round(stddev_pop(runs_in_season), 2) AS runs_stddev
  FROM sr GROUP BY player_id)
SELECT sp.player_id, p.player_name, sp.seasons_played, sp.avg_cents / 100.0 AS avg_runs_per_season, sp.runs_stddev
FROM sp JOIN player p ON p.player_id = sp.player_id
WHERE sp.seasons_played >= 3 AND sp.runs_stddev < 100
  AND sp.avg_cents * (SELECT count(avg_cents) FROM sp) > (SELECT sum(avg_cents) FROM sp)
"""


# --------------------------------------------------------------------------------------------
# Venues


def batter_venue_performance(t: Tables, min_innings: int = 5) -> DataFrame:
    """Runs per innings for each (batter, venue id) pair with at least ``min_innings`` innings."""
    per_innings = with_match(batter_innings(t), t, "venue_id")
    pairs = (
        per_innings.groupBy(F.col("striker").alias("player_id"), "venue_id")
        .agg(F.sum("runs").cast("long").alias("total_runs"), F.count(F.lit(1)).alias("innings_played"))
        .where(F.col("innings_played") >= min_innings)
    )
    venues = t.venue.select("venue_id", "venue_name")
    return (
        pairs.join(names(t), "player_id")
        .join(venues, "venue_id")
        .select(
            "player_id", "player_name", "venue_id", "venue_name", "total_runs", "innings_played",
            exact_ratio("total_runs", "innings_played", 2).alias("avg_runs_per_inning"),
        )
        .orderBy("player_name", "venue_name", "player_id", "venue_id")
    )


BATTER_VENUE_PERFORMANCE_SQL = CLEAN_VIEWS_SQL + """,
agg AS (
  SELECT d.striker AS player_id, m.venue_id, sum(d.runs_scored) AS total_runs,
         count(DISTINCT (d.match_id, d.innings_no)) AS innings_played
  FROM d JOIN m ON m.match_id = d.match_id GROUP BY ALL)
SELECT a.player_id, p.player_name, a.venue_id, v.venue_name, a.total_runs, a.innings_played,
       (2 * 100 * a.total_runs + a.innings_played) // (2 * a.innings_played) / 100.0 AS avg_runs_per_inning
FROM agg a JOIN player p ON p.player_id = a.player_id JOIN venue v ON v.venue_id = a.venue_id
WHERE a.innings_played >= 5
"""


# --------------------------------------------------------------------------------------------
# Shortlist


def batting_shortlist(
    t: Tables, min_matches: int = 20, min_average: float = 30, min_strike_rate: float = 130
) -> DataFrame:
    """Experienced batters who score heavily and fast. The average divides by dismissals while
    on strike (out at the non-striker's end does not count); without one the player drops out.
    Thresholds apply to the rounded values and are inclusive."""
    faced = with_own_dismissals(
        t.deliveries.select("match_id", "innings_no", "over_id", "ball_id", "striker", "runs_scored"), t
    )
    per_innings = faced.groupBy("match_id", "innings_no", "striker").agg(
        F.sum("runs_scored").cast("long").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
        F.sum("own_outs").cast("long").alias("outs"),
    )
    per_match = per_innings.groupBy("match_id", "striker").agg(
        F.sum("runs").cast("long").alias("runs"), F.sum("balls").alias("balls"), F.sum("outs").alias("outs")
    )
    career = per_match.groupBy(F.col("striker").alias("player_id")).agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum("runs").cast("long").alias("total_runs"),
        F.sum("balls").cast("long").alias("balls"),
        F.sum("outs").cast("long").alias("dismissals"),
    )
    scored = career.select(
        "player_id", "matches_played", "total_runs",
        exact_ratio("total_runs", "balls", 2, scale=100).alias("strike_rate"),
        exact_ratio("total_runs", "dismissals", 2).alias("batting_average"),
    )
    return (
        scored.where(
            (F.col("matches_played") >= min_matches)
            & (F.col("batting_average") >= min_average)
            & (F.col("strike_rate") >= min_strike_rate)
        )
        .join(names(t), "player_id")
        .select("player_id", "player_name", "matches_played", "total_runs", "strike_rate", "batting_average")
        .orderBy(F.desc("batting_average"), F.desc("strike_rate"), "player_id")
    )


BATTING_SHORTLIST_SQL = CLEAN_VIEWS_SQL + """,
dd AS (
  SELECT d.*, (SELECT count(*) FROM w WHERE w.match_id = d.match_id AND w.innings_no = d.innings_no
               AND w.over_id = d.over_id AND w.ball_id = d.ball_id AND w.player_out = d.striker) AS outs
  FROM d),
agg AS (
  SELECT striker AS player_id, count(DISTINCT match_id) AS matches_played, sum(runs_scored) AS total_runs,
         count(*) AS balls, sum(outs) AS dismissals
  FROM dd GROUP BY striker),
sc AS (
  SELECT player_id, matches_played, total_runs,
         (2 * 10000 * total_runs + balls) // (2 * balls) / 100.0 AS strike_rate,
         CASE WHEN dismissals > 0 THEN (2 * 100 * total_runs + dismissals) // (2 * dismissals) / 100.0 END AS batting_average
  FROM agg)
SELECT sc.player_id, p.player_name, matches_played, total_runs, strike_rate, batting_average
FROM sc JOIN player p ON p.player_id = sc.player_id
WHERE matches_played >= 20 AND batting_average >= 30 AND strike_rate >= 130
"""


# --------------------------------------------------------------------------------------------
# Innings-level batting


def batting_scorecard(t: Tables) -> DataFrame:
    """Per innings and batter: runs, balls faced (wides excluded), fours, sixes and how out.

    ``how_out`` comes from a dismissal in the innings naming the batter, wherever they stood; if
    several, the one on the latest (over_id, ball_id).
    """
    faced = with_extras(
        t.deliveries.select("match_id", "innings_no", "over_id", "ball_id", "striker", "runs_scored"), t
    )
    card = faced.groupBy("match_id", "innings_no", F.col("striker").alias("player_id")).agg(
        F.sum("runs_scored").cast("long").alias("runs"),
        F.count(F.when(~F.col("is_wide"), F.lit(1))).alias("balls"),
        F.count(F.when(F.col("runs_scored") == 4, F.lit(1))).alias("fours"),
        F.count(F.when(F.col("runs_scored") == 6, F.lit(1))).alias("sixes"),
    )
    outs = (
        t.dismissals.where(F.col("player_out").isNotNull())
        .groupBy("match_id", "innings_no", F.col("player_out").alias("player_id"))
        .agg(F.max(F.struct("over_id", "ball_id", F.lower(F.trim("kind_out")).alias("kind"))).alias("last"))
        .select("match_id", "innings_no", "player_id", F.col("last.kind").alias("how_out"))
    )
    return card.join(outs, ["match_id", "innings_no", "player_id"], "left").select(
        "match_id", "innings_no", "player_id", "runs", "balls", "fours", "sixes", "how_out"
    )


BATTING_SCORECARD_SQL = CLEAN_VIEWS_SQL + """,
wd AS (SELECT DISTINCT match_id, innings_no, over_id, ball_id FROM e WHERE lower(trim(extra_type)) = 'wides'),
card AS (
  SELECT d.match_id, d.innings_no, d.striker AS player_id, sum(d.runs_scored) AS runs,
         count(*) FILTER (WHERE wd.match_id IS NULL) AS balls,
         count(*) FILTER (WHERE d.runs_scored = 4) AS fours,
         count(*) FILTER (WHERE d.runs_scored = 6) AS sixes
  FROM d LEFT JOIN wd USING (match_id, innings_no, over_id, ball_id)
  GROUP BY ALL),
outs AS (
  SELECT match_id, innings_no, player_out AS player_id,
         arg_max(lower(trim(kind_out)), (over_id, ball_id, lower(trim(kind_out)))) AS how_out
  FROM w WHERE player_out IS NOT NULL GROUP BY ALL)
SELECT card.*, outs.how_out FROM card LEFT JOIN outs USING (match_id, innings_no, player_id)
"""


def milestone_innings(t: Tables) -> DataFrame:
    """Every batter innings of 50 or more runs, labelled fifty or hundred."""
    big = batter_innings(t).where(F.col("runs") >= 50)
    return with_match(big, t, "match_date", how="left").select(
        "match_id", "innings_no", F.col("striker").alias("player_id"), "match_date", "runs", "balls",
        F.when(F.col("runs") >= 100, "hundred").otherwise("fifty").alias("milestone"),
    )


MILESTONE_INNINGS_SQL = CLEAN_VIEWS_SQL + """,
bi AS (SELECT match_id, innings_no, striker, sum(runs_scored) AS runs, count(*) AS balls FROM d GROUP BY ALL)
SELECT bi.match_id, bi.innings_no, bi.striker AS player_id, m.match_date, bi.runs, bi.balls,
       CASE WHEN bi.runs >= 100 THEN 'hundred' ELSE 'fifty' END AS milestone
FROM bi LEFT JOIN m ON m.match_id = bi.match_id WHERE bi.runs >= 50
"""


def rolling_batting_form(t: Tables, window_innings: int = 5) -> DataFrame:
    """Each batter's mean runs over the current and up to four previous innings, at every
    innings, ordered by match date, match id and innings number.

    A batter who bats in a large share of all matches must not become one window partition, so
    no step groups by batter alone over innings:

    1. each innings gets its position in the batter's career from per-day counts: a running sum
       over the batter's match days (a group no longer than the calendar, whatever the data size)
       plus the innings' place within its day;
    2. each innings adds its runs to the windows of itself and the next ``window_innings - 1``
       innings (an explode of five keys), and a plain aggregation per (batter, position) gives
       each window's mean and size; every group holds at most five rows.
    """
    innings = with_match(batter_innings(t), t, "match_date", how="left")
    day_order = Window.partitionBy("striker").orderBy("match_date").rowsBetween(Window.unboundedPreceding, 0)
    days = (
        innings.groupBy("striker", "match_date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(
            F.col("striker").alias("_day_striker"),
            F.col("match_date").alias("_day"),
            (F.sum("_n").over(day_order) - F.col("_n")).alias("_before"),
        )
    )
    within_day = Window.partitionBy("striker", "match_date").orderBy("match_id", "innings_no")
    same_day = (F.col("striker") == F.col("_day_striker")) & F.col("match_date").eqNullSafe(F.col("_day"))
    placed = (
        innings.join(days, same_day)
        .drop("_day_striker", "_day")
        .withColumn("_pos", F.col("_before") + F.row_number().over(within_day))
    )
    windows = (
        placed.select(
            "striker", "runs",
            F.explode(F.sequence(F.col("_pos"), F.col("_pos") + (window_innings - 1))).alias("_pos"),
        )
        .groupBy("striker", "_pos")
        .agg(F.avg("runs").alias("form_runs"), F.count(F.lit(1)).cast("int").alias("innings_in_window"))
    )
    return placed.join(windows, ["striker", "_pos"]).select(
        F.col("striker").alias("player_id"), "match_id", "innings_no", "match_date", "runs",
        "form_runs", "innings_in_window",
    )


ROLLING_BATTING_FORM_SQL = CLEAN_VIEWS_SQL + """,
bi AS (SELECT match_id, innings_no, striker, sum(runs_scored) AS runs FROM d GROUP BY ALL)
SELECT bi.striker AS player_id, bi.match_id, bi.innings_no, m.match_date, bi.runs,
       avg(bi.runs) OVER h AS form_runs, CAST(count(*) OVER h AS INTEGER) AS innings_in_window
FROM bi LEFT JOIN m ON m.match_id = bi.match_id
WINDOW h AS (PARTITION BY bi.striker ORDER BY m.match_date NULLS FIRST, bi.match_id, bi.innings_no
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def season_top_run_scorers(t: Tables) -> DataFrame:
    """Each season's leading run scorer; tied leaders all kept."""
    per_season = (
        with_season_year(batter_innings(t), t)
        .groupBy("season_year", F.col("striker").alias("player_id"))
        .agg(F.sum("runs").cast("long").alias("runs"))
    )
    best = per_season.groupBy("season_year").agg(F.max("runs").alias("runs"))
    return (
        per_season.join(best, ["season_year", "runs"])
        .join(names(t), "player_id", "left")
        .select("season_year", "player_id", "player_name", "runs")
    )


SEASON_TOP_RUN_SCORERS_SQL = CLEAN_VIEWS_SQL + """,
ps AS (
  SELECT s.season_year, d.striker AS player_id, sum(d.runs_scored) AS runs
  FROM d JOIN m ON m.match_id = d.match_id JOIN season s ON s.season_id = m.season_id GROUP BY ALL)
SELECT ps.season_year, ps.player_id, p.player_name, ps.runs
FROM ps LEFT JOIN player p ON p.player_id = ps.player_id
WHERE ps.runs = (SELECT max(runs) FROM ps x WHERE x.season_year = ps.season_year)
"""


def batting_position_summary(t: Tables) -> DataFrame:
    """Runs, balls and strike rate by batting position and season."""
    per_match = t.deliveries.groupBy("match_id", "striker_batting_position").agg(
        F.sum("runs_scored").cast("long").alias("runs"), F.count(F.lit(1)).alias("balls")
    )
    return (
        with_season_year(per_match, t)
        .groupBy("season_year", F.col("striker_batting_position").alias("batting_position"))
        .agg(F.sum("runs").cast("long").alias("runs"), F.sum("balls").cast("long").alias("balls"))
        .withColumn("strike_rate", safe_ratio("runs", "balls", 100.0))
    )


BATTING_POSITION_SUMMARY_SQL = CLEAN_VIEWS_SQL + """
SELECT s.season_year, d.striker_batting_position AS batting_position, sum(d.runs_scored) AS runs,
       count(*) AS balls, CAST(sum(d.runs_scored) AS DOUBLE) * 100 / count(*) AS strike_rate
FROM d JOIN m ON m.match_id = d.match_id JOIN season s ON s.season_id = m.season_id
GROUP BY ALL
"""


def batting_partnerships(t: Tables) -> DataFrame:
    """Runs (bat plus all extras) and balls (no wides or no-balls) per batting pair per innings."""
    d = with_extras(
        t.deliveries.select("match_id", "innings_no", "over_id", "ball_id", "striker", "non_striker", "runs_scored"),
        t,
    )
    return d.groupBy(
        "match_id", "innings_no",
        F.least("striker", "non_striker").alias("batter_a"),
        F.greatest("striker", "non_striker").alias("batter_b"),
    ).agg(
        (F.coalesce(F.sum("runs_scored"), F.lit(0)) + F.sum("extra_total")).cast("long").alias("runs"),
        F.count(F.when(~F.col("is_illegal"), F.lit(1))).alias("balls"),
    )


BATTING_PARTNERSHIPS_SQL = CLEAN_VIEWS_SQL + """,
ex AS (SELECT match_id, innings_no, over_id, ball_id, sum(extra_runs) AS extra_total,
              bool_or(lower(trim(extra_type)) IN ('wides', 'noballs')) AS illegal
       FROM e GROUP BY ALL)
SELECT d.match_id, d.innings_no, least(d.striker, d.non_striker) AS batter_a,
       greatest(d.striker, d.non_striker) AS batter_b,
       coalesce(sum(d.runs_scored), 0) + coalesce(sum(ex.extra_total), 0) AS runs,
       count(*) FILTER (WHERE NOT coalesce(ex.illegal, false)) AS balls
FROM d LEFT JOIN ex USING (match_id, innings_no, over_id, ball_id)
GROUP BY ALL
"""
