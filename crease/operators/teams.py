"""Team and match analyses: season runs and wins, venue records, year-over-year comparison,
win shares, toss effects, head-to-head, points tables, match summaries and result checks.

Match-level analyses read the current match sheets only (one row per match). Where a match counts
for both of its sides, the two sides are exploded into rows and joined on equality, which Spark
plans as a hash join; the literal ``team_1 = x OR team_2 = x`` would plan a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.joins import (
    either_side,
    with_dismissals,
    with_extras,
    with_match,
    with_season_year,
)
from crease.functions.measures import count_when, exact_ratio, safe_ratio
from crease.operators.sql_common import CLEAN_VIEWS_SQL
from crease.sources.sinks import save_new_table
from crease.sources.tables import DELIVERY_KEY, Tables


def team_ids(t: Tables, team_name: str) -> DataFrame:
    """Every team id whose stored name equals ``team_name`` exactly."""
    return t.team.where(F.col("team_name") == F.lit(team_name)).select("team_id")


# --------------------------------------------------------------------------------------------
# One team, one season


def team_season_runs(t: Tables, team_name: str, season_id: int = 6) -> DataFrame:
    """A team's runs in one season while it bats: bat runs plus every extras row on those
    deliveries. One row; NULL when the team has no such deliveries."""
    matches = t.matches.where(F.col("season_id") == F.lit(season_id)).select("match_id")
    batting = (
        t.deliveries.select(*DELIVERY_KEY, "team_batting", "runs_scored")
        .join(matches, "match_id", "left_semi")
        .join(team_ids(t, team_name), F.col("team_batting") == F.col("team_id"), "left_semi")
    )
    return with_extras(batting, t).agg(
        F.when(
            F.count(F.lit(1)) > 0,
            F.coalesce(F.sum("runs_scored"), F.lit(0)) + F.sum("extra_total"),
        ).cast("long").alias("total_runs")
    )


TEAM_SEASON_RUNS_SQL = CLEAN_VIEWS_SQL + """,
dd AS (SELECT d.* FROM d JOIN m ON m.match_id = d.match_id
       WHERE m.season_id = 6 AND d.team_batting IN (SELECT team_id FROM team WHERE team_name = (SELECT team_name FROM team WHERE team_id = 2)))
SELECT CASE WHEN (SELECT count(*) FROM dd) > 0 THEN
  coalesce((SELECT sum(runs_scored) FROM dd), 0)
  + coalesce((SELECT sum(e.extra_runs) FROM e JOIN dd USING (match_id, innings_no, over_id, ball_id)), 0)
  END AS total_runs
"""


def team_season_wins(t: Tables, team_name: str, season_year: int = 2013) -> DataFrame:
    """Matches of one season year won by any team id carrying ``team_name``; 0 when none."""
    seasons = t.season.where(F.col("season_year") == F.lit(season_year)).select("season_id")
    won = (
        t.matches.join(seasons, "season_id", "left_semi")
        .join(team_ids(t, team_name), F.col("match_winner") == F.col("team_id"), "left_semi")
    )
    return won.agg(F.count(F.lit(1)).alias("wins"))


TEAM_SEASON_WINS_SQL = CLEAN_VIEWS_SQL + """
SELECT count(*) AS wins FROM m JOIN season s ON s.season_id = m.season_id
WHERE s.season_year = 2013 AND m.match_winner IN (SELECT team_id FROM team WHERE team_name = (SELECT team_name FROM team WHERE team_id = 2))
"""


# --------------------------------------------------------------------------------------------
# Venue record, saved and read back


def team_venue_record(t: Tables, team_id: int = 2) -> DataFrame:
    """A team's wins and losses per venue name. A loss needs another recorded winner and a
    decided result (outcome type 1); a NULL winner is neither."""
    played = t.matches.where((F.col("team_1") == team_id) | (F.col("team_2") == team_id))
    venues = t.venue.select("venue_id", "venue_name")
    winner = F.col("match_winner")
    return (
        played.join(venues, "venue_id")
        .groupBy("venue_name")
        .agg(
            count_when(winner == team_id).alias("wins"),
            count_when(winner.isNotNull() & (winner != team_id) & (F.col("outcome_type") == 1)).alias("losses"),
        )
    )


def saved_team_venue_record(t: Tables, table_name: str, path: str, team_id: int = 2) -> DataFrame:
    """``team_venue_record`` saved as a new named table (failing if it exists) and read back."""
    return save_new_table(team_venue_record(t, team_id), table_name, path)


TEAM_VENUE_RECORD_SQL = CLEAN_VIEWS_SQL + """
SELECT v.venue_name,
       count(*) FILTER (WHERE m.match_winner = 2) AS wins,
       count(*) FILTER (WHERE m.match_winner IS NOT NULL AND m.match_winner <> 2 AND m.outcome_type = 1) AS losses
FROM m JOIN venue v ON v.venue_id = m.venue_id
WHERE m.team_1 = 2 OR m.team_2 = 2
GROUP BY v.venue_name
"""


# --------------------------------------------------------------------------------------------
# Season totals and year over year


def short_key_outs(t: Tables) -> DataFrame:
    """Dismissal rows per (match_id, ball_id): all rows and those naming a player.

    Used to reproduce the original script, which matched dismissals to deliveries on the match
    and ball number only; pre-aggregating gives its fan-out arithmetically instead of by a
    many-to-many join.
    """
    return t.dismissals.groupBy("match_id", "ball_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count("player_out").alias("outs")
    )


def team_season_totals(t: Tables, short_key: bool = False) -> DataFrame:
    """Runs off the bat (extras excluded) and wickets lost (dismissal rows naming a player) per
    batting team and season year.

    ``short_key=True`` matches dismissals on (match_id, ball_id) only, as the original script
    did: every delivery with that ball number in the match, for either side, collects the
    dismissals, and its runs count once per dismissal row.
    """
    d = t.deliveries.select(*DELIVERY_KEY, "team_batting", "runs_scored")
    if short_key:
        joined = d.join(short_key_outs(t), ["match_id", "ball_id"], "left").withColumn(
            "runs_scored", F.col("runs_scored") * F.coalesce("_rows", F.lit(1))
        )
    else:
        named = t.dismissals.where(F.col("player_out").isNotNull()).groupBy(*DELIVERY_KEY).agg(
            F.count(F.lit(1)).alias("outs")
        )
        joined = d.join(named, DELIVERY_KEY, "left")
    per_match = joined.groupBy("match_id", "team_batting").agg(
        F.sum("runs_scored").cast("long").alias("runs"),
        F.coalesce(F.sum("outs"), F.lit(0)).cast("long").alias("outs"),
    )
    return (
        with_season_year(per_match, t)
        .groupBy(F.col("team_batting").alias("team_id"), "season_year")
        .agg(F.sum("runs").cast("long").alias("total_runs"), F.sum("outs").cast("long").alias("total_wickets"))
    )


TEAM_SEASON_TOTALS_SQL = CLEAN_VIEWS_SQL + """
SELECT d.team_batting AS team_id, s.season_year, sum(d.runs_scored) AS total_runs, count(w.player_out) AS total_wickets
FROM d LEFT JOIN w USING (match_id, innings_no, over_id, ball_id)
JOIN m ON m.match_id = d.match_id JOIN season s ON s.season_id = m.season_id
GROUP BY ALL
"""


# The original script's join: a dismissal meets every delivery of its match with the same ball
# number, whichever over, innings or side bowled it.
_TEAM_SEASON_TOTALS_SHORT_KEY_SQL = CLEAN_VIEWS_SQL + """,
tot AS (
  SELECT d.team_batting AS team_id, s.season_year, sum(d.runs_scored) AS total_runs,
         count(w.player_out) AS total_wickets
  FROM d LEFT JOIN w ON w.match_id = d.match_id AND w.ball_id = d.ball_id
  JOIN m ON m.match_id = d.match_id JOIN season s ON s.season_id = m.season_id
  GROUP BY ALL)
"""

TEAM_SEASON_TOTALS_SHORT_KEY_SQL = _TEAM_SEASON_TOTALS_SHORT_KEY_SQL + "SELECT * FROM tot"


def team_year_over_year(t: Tables, short_key: bool = False) -> DataFrame:
    """Each batting team's season runs and wickets lost against the calendar year before.

    The previous year is fetched with a one-year range frame rather than ``lag``, so a team that
    skipped a year gets 'No Previous Data' instead of a comparison with an older season. Wickets
    are wickets lost, so 'Better' needs more of them; extras are left out. ``short_key`` is passed
    to ``team_season_totals``.
    """
    totals = team_season_totals(t, short_key)
    prev_year = Window.partitionBy("team_id").orderBy("season_year").rangeBetween(-1, -1)
    cur_r, cur_w = F.col("current_runs"), F.col("current_wickets")
    prev_r, prev_w = F.col("previous_runs"), F.col("previous_wickets")
    return (
        totals.select(
            "team_id", "season_year",
            F.col("total_runs").alias("current_runs"),
            F.col("total_wickets").alias("current_wickets"),
            F.max("total_runs").over(prev_year).alias("previous_runs"),
            F.max("total_wickets").over(prev_year).alias("previous_wickets"),
        )
        .withColumn(
            "performance_status",
            F.when(prev_r.isNull(), "No Previous Data")
            .when((cur_r > prev_r) & (cur_w > prev_w), "Better")
            .when((cur_r == prev_r) & (cur_w == prev_w), "Same")
            .otherwise("Worse"),
        )
        .orderBy("team_id", "season_year")
    )


TEAM_YEAR_OVER_YEAR_SQL = CLEAN_VIEWS_SQL + """,
tot AS (
  SELECT d.team_batting AS team_id, s.season_year, sum(d.runs_scored) AS total_runs,
         count(w.player_out) AS total_wickets
  FROM d LEFT JOIN w USING (match_id, innings_no, over_id, ball_id)
  JOIN m ON m.match_id = d.match_id JOIN season s ON s.season_id = m.season_id
  GROUP BY ALL)
SELECT c.team_id, c.season_year, c.total_runs AS current_runs, c.total_wickets AS current_wickets,
       p.total_runs AS previous_runs, p.total_wickets AS previous_wickets,
       CASE WHEN p.total_runs IS NULL THEN 'No Previous Data'
            WHEN c.total_runs > p.total_runs AND c.total_wickets > p.total_wickets THEN 'Better'
            WHEN c.total_runs = p.total_runs AND c.total_wickets = p.total_wickets THEN 'Same'
            ELSE 'Worse' END AS performance_status
FROM tot c LEFT JOIN tot p ON p.team_id = c.team_id AND p.season_year = c.season_year - 1
"""


TEAM_YEAR_OVER_YEAR_SHORT_KEY_SQL = _TEAM_SEASON_TOTALS_SHORT_KEY_SQL + """
SELECT c.team_id, c.season_year, c.total_runs AS current_runs, c.total_wickets AS current_wickets,
       p.total_runs AS previous_runs, p.total_wickets AS previous_wickets,
       CASE WHEN p.total_runs IS NULL THEN 'No Previous Data'
            WHEN c.total_runs > p.total_runs AND c.total_wickets > p.total_wickets THEN 'Better'
            WHEN c.total_runs = p.total_runs AND c.total_wickets = p.total_wickets THEN 'Same'
            ELSE 'Worse' END AS performance_status
FROM tot c LEFT JOIN tot p ON p.team_id = c.team_id AND p.season_year = c.season_year - 1
"""


# --------------------------------------------------------------------------------------------
# Win shares


def _sides(t: Tables) -> DataFrame:
    """One row per (current match, side that played it)."""
    return either_side(t.matches, "team_1", "team_2", "side")


def team_win_percentage(t: Tables) -> DataFrame:
    """100 x wins / decided matches per team name (identical names merge); NULL if none decided."""
    teams = t.team.select(F.col("team_id").alias("side"), "team_name")
    per_side = _sides(t).groupBy("side").agg(
        count_when(F.col("match_winner") == F.col("side")).alias("won"),
        F.count("match_winner").alias("decided"),
    )
    return (
        per_side.join(teams, "side")
        .groupBy("team_name")
        .agg(F.sum("won").alias("won"), F.sum("decided").alias("decided"))
        .select("team_name", safe_ratio("won", "decided", 100.0).alias("win_percentage"))
        .orderBy(F.desc_nulls_last("win_percentage"), "team_name")
    )


TEAM_WIN_PERCENTAGE_SQL = CLEAN_VIEWS_SQL + """
SELECT t.team_name,
       CASE WHEN count(m.match_winner) > 0
            THEN CAST(count(*) FILTER (WHERE m.match_winner = t.team_id) AS DOUBLE) * 100 / count(m.match_winner) END
         AS win_percentage
FROM team t JOIN m ON m.team_1 = t.team_id OR m.team_2 = t.team_id
GROUP BY t.team_name
"""


def toss_impact(t: Tables) -> DataFrame:
    """How often the toss winner also wins, per venue name and toss decision; matches without a
    recorded toss are dropped, matches without a winner stay in the count."""
    venues = t.venue.select("venue_id", "venue_name")
    return (
        t.matches.where(F.col("toss_winner").isNotNull())
        .join(venues, "venue_id")
        .groupBy("venue_name", "toss_decide")
        .agg(
            F.count(F.lit(1)).alias("matches_played"),
            count_when(F.col("match_winner") == F.col("toss_winner")).alias("toss_win_and_match_win"),
        )
        .withColumn(
            "toss_win_percentage", exact_ratio("toss_win_and_match_win", "matches_played", 2, scale=100)
        )
        .orderBy("venue_name", F.desc("toss_win_percentage"), "toss_decide")
    )


TOSS_IMPACT_SQL = CLEAN_VIEWS_SQL + """
SELECT v.venue_name, m.toss_decide, count(*) AS matches_played,
       count(*) FILTER (WHERE m.match_winner = m.toss_winner) AS toss_win_and_match_win,
       (2 * 10000 * count(*) FILTER (WHERE m.match_winner = m.toss_winner) + count(*)) // (2 * count(*)) / 100.0
         AS toss_win_percentage
FROM m JOIN venue v ON v.venue_id = m.venue_id
WHERE m.toss_winner IS NOT NULL
GROUP BY ALL
"""


def matches_by_second_team(t: Tables, team: int | str) -> DataFrame:
    """Current match sheets in which ``team`` (an id, or every id with that exact name) is
    listed second; ``team_1`` is not tested."""
    if isinstance(team, str):
        ids = team_ids(t, team)
        return t.matches.join(ids, F.col("team_2") == F.col("team_id"), "left_semi")
    return t.matches.where(F.col("team_2") == F.lit(team))


MATCHES_BY_SECOND_TEAM_SQL = CLEAN_VIEWS_SQL + """
SELECT * FROM m WHERE team_2 IN (SELECT team_id FROM team WHERE team_name = (SELECT team_name FROM team WHERE team_id = 2))
"""


def head_to_head_record(t: Tables) -> DataFrame:
    """Results between every pair of teams that met; the smaller id is ``team_a``."""
    a, b = F.least("team_1", "team_2"), F.greatest("team_1", "team_2")
    return (
        t.matches.withColumn("team_a", a)
        .withColumn("team_b", b)
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            count_when(F.col("match_winner") == F.col("team_a")).alias("wins_a"),
            count_when(F.col("match_winner") == F.col("team_b")).alias("wins_b"),
            count_when(F.col("match_winner").isNull()).alias("no_winner"),
        )
    )


HEAD_TO_HEAD_RECORD_SQL = CLEAN_VIEWS_SQL + """
SELECT least(team_1, team_2) AS team_a, greatest(team_1, team_2) AS team_b, count(*) AS matches,
       count(*) FILTER (WHERE match_winner = least(team_1, team_2)) AS wins_a,
       count(*) FILTER (WHERE match_winner = greatest(team_1, team_2)) AS wins_b,
       count(*) FILTER (WHERE match_winner IS NULL) AS no_winner
FROM m GROUP BY ALL
"""


def season_points_table(t: Tables) -> DataFrame:
    """League standings per season: played, won, lost, no result and points (2 a win, 1 a no
    result)."""
    teams = t.team.select("team_id", "team_name")
    sides = with_season_year(_sides(t).withColumnRenamed("side", "team_id"), t)
    return (
        sides.groupBy("season_year", "team_id")
        .agg(
            F.count(F.lit(1)).alias("played"),
            count_when(F.col("match_winner") == F.col("team_id")).alias("won"),
            count_when(F.col("match_winner").isNull()).alias("no_result"),
        )
        .join(teams, "team_id", "left")
        .select(
            "season_year", "team_id", "team_name", "played", "won",
            (F.col("played") - F.col("won") - F.col("no_result")).alias("lost"),
            "no_result",
            (F.col("won") * 2 + F.col("no_result")).alias("points"),
        )
    )


SEASON_POINTS_TABLE_SQL = CLEAN_VIEWS_SQL + """,
sides AS (SELECT match_id, team_1 AS team_id FROM m UNION SELECT match_id, team_2 FROM m),
x AS (SELECT s.season_year, sides.team_id, count(*) AS played,
             count(*) FILTER (WHERE m.match_winner = sides.team_id) AS won,
             count(*) FILTER (WHERE m.match_winner IS NULL) AS no_result
      FROM sides JOIN m USING (match_id) JOIN season s ON s.season_id = m.season_id GROUP BY ALL)
SELECT x.season_year, x.team_id, t.team_name, played, won, played - won - no_result AS lost, no_result,
       2 * won + no_result AS points
FROM x LEFT JOIN team t ON t.team_id = x.team_id
"""


def toss_decision_trend(t: Tables) -> DataFrame:
    """Per season: recorded tosses, how often the winner chose to field, and how often that
    choice won the match."""
    field = F.col("toss_decide") == "field"
    tossed = with_season_year(t.matches.where(F.col("toss_winner").isNotNull()), t)
    return (
        tossed.groupBy("season_year")
        .agg(
            F.count(F.lit(1)).alias("tosses"),
            count_when(field).alias("field_choices"),
            count_when(field & (F.col("match_winner") == F.col("toss_winner"))).alias("field_wins"),
        )
        .select(
            "season_year", "tosses", "field_choices",
            safe_ratio("field_choices", "tosses").alias("field_share"),
            "field_wins",
            safe_ratio("field_wins", "field_choices").alias("field_win_share"),
        )
    )


TOSS_DECISION_TREND_SQL = CLEAN_VIEWS_SQL + """,
x AS (SELECT s.season_year, count(*) AS tosses, count(*) FILTER (WHERE toss_decide = 'field') AS field_choices,
             count(*) FILTER (WHERE toss_decide = 'field' AND match_winner = toss_winner) AS field_wins
      FROM m JOIN season s ON s.season_id = m.season_id WHERE toss_winner IS NOT NULL GROUP BY ALL)
SELECT season_year, tosses, field_choices, field_choices / tosses AS field_share, field_wins,
       CASE WHEN field_choices > 0 THEN field_wins / field_choices END AS field_win_share
FROM x
"""


# --------------------------------------------------------------------------------------------
# Innings totals


def innings_totals(t: Tables, innings: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Per (match_id, innings_no) with a delivery: bat runs plus every extras row of the
    innings, dismissal rows, and the batting team."""
    keep = F.col("innings_no").isin(list(innings))
    bat = t.deliveries.where(keep).groupBy("match_id", "innings_no").agg(
        F.coalesce(F.sum("runs_scored"), F.lit(0)).cast("long").alias("bat_runs"),
        F.min("team_batting").alias("team_batting"),
    )
    ext = t.extras.where(keep).groupBy("match_id", "innings_no").agg(F.sum("extra_runs").cast("long").alias("ext"))
    wk = t.dismissals.where(keep).groupBy("match_id", "innings_no").agg(F.count(F.lit(1)).alias("wickets"))
    return (
        bat.join(ext, ["match_id", "innings_no"], "left")
        .join(wk, ["match_id", "innings_no"], "left")
        .select(
            "match_id", "innings_no", "team_batting",
            (F.col("bat_runs") + F.coalesce("ext", F.lit(0))).cast("long").alias("total"),
            F.coalesce("wickets", F.lit(0)).cast("long").alias("wickets"),
        )
    )


def _innings_pivot(t: Tables, innings: tuple[int, int]) -> DataFrame:
    """One row per match with an innings in ``innings``: each innings' total and wickets side
    by side (NULL when that innings has no delivery)."""
    first, second = innings
    tot = innings_totals(t, innings)
    return tot.groupBy("match_id").agg(
        F.max(F.when(F.col("innings_no") == first, F.col("total"))).alias(f"runs_{first}"),
        F.max(F.when(F.col("innings_no") == first, F.col("wickets"))).alias(f"wickets_{first}"),
        F.max(F.when(F.col("innings_no") == first, F.col("team_batting"))).alias(f"team_{first}"),
        F.max(F.when(F.col("innings_no") == second, F.col("total"))).alias(f"runs_{second}"),
        F.max(F.when(F.col("innings_no") == second, F.col("wickets"))).alias(f"wickets_{second}"),
        F.max(F.when(F.col("innings_no") == second, F.col("team_batting"))).alias(f"team_{second}"),
    )


def match_summary(t: Tables) -> DataFrame:
    """One line per current match: both innings' totals and wickets and the recorded result."""
    venues = t.venue.select("venue_id", "venue_name")
    teams = t.team.select(F.col("team_id").alias("match_winner"), F.col("team_name").alias("winner_name"))
    return (
        t.matches.join(_innings_pivot(t, (1, 2)), "match_id", "left")
        .join(venues, "venue_id", "left")
        .join(teams, "match_winner", "left")
        .select(
            "match_id", "match_date", "venue_name",
            F.col("runs_1").alias("first_runs"),
            F.when(F.col("runs_1").isNotNull(), F.col("wickets_1")).alias("first_wickets"),
            F.col("runs_2").alias("second_runs"),
            F.when(F.col("runs_2").isNotNull(), F.col("wickets_2")).alias("second_wickets"),
            "win_type", "win_margin", "winner_name",
        )
    )


_INNINGS_SQL = CLEAN_VIEWS_SQL + """,
inn AS (
  SELECT d.match_id, d.innings_no, min(d.team_batting) AS team_batting,
         coalesce(sum(d.runs_scored), 0)
           + coalesce((SELECT sum(extra_runs) FROM e WHERE e.match_id = d.match_id AND e.innings_no = d.innings_no), 0)
           AS total,
         (SELECT count(*) FROM w WHERE w.match_id = d.match_id AND w.innings_no = d.innings_no) AS wickets
  FROM d GROUP BY d.match_id, d.innings_no)
"""

MATCH_SUMMARY_SQL = _INNINGS_SQL + """
SELECT m.match_id, m.match_date, v.venue_name, i1.total AS first_runs, i1.wickets AS first_wickets,
       i2.total AS second_runs, i2.wickets AS second_wickets, m.win_type, m.win_margin, t.team_name AS winner_name
FROM m LEFT JOIN inn i1 ON i1.match_id = m.match_id AND i1.innings_no = 1
LEFT JOIN inn i2 ON i2.match_id = m.match_id AND i2.innings_no = 2
LEFT JOIN venue v ON v.venue_id = m.venue_id LEFT JOIN team t ON t.team_id = m.match_winner
"""


def verify_match_results(t: Tables) -> DataFrame:
    """Decided matches whose recorded winner disagrees with the side that scored more runs
    (innings 1 and 2, bat runs plus extras on their deliveries)."""
    per_innings = (
        with_extras(t.deliveries.where(F.col("innings_no").isin(1, 2)).select(*DELIVERY_KEY, "team_batting", "runs_scored"), t)
        .groupBy("match_id", "innings_no")
        .agg(
            (F.coalesce(F.sum("runs_scored"), F.lit(0)) + F.sum("extra_total")).cast("long").alias("total"),
            F.min("team_batting").alias("team"),
        )
    )
    both = per_innings.groupBy("match_id").agg(
        F.max(F.when(F.col("innings_no") == 1, F.col("total"))).alias("first_total"),
        F.max(F.when(F.col("innings_no") == 1, F.col("team"))).alias("team_1st"),
        F.max(F.when(F.col("innings_no") == 2, F.col("total"))).alias("second_total"),
        F.max(F.when(F.col("innings_no") == 2, F.col("team"))).alias("team_2nd"),
    )
    decided = t.matches.where((F.col("outcome_type") == 1) & F.col("match_winner").isNotNull()).select(
        "match_id", "match_winner"
    )
    computed = (
        F.when(F.col("first_total") > F.col("second_total"), F.col("team_1st"))
        .when(F.col("second_total") > F.col("first_total"), F.col("team_2nd"))
    )
    return (
        decided.join(both, "match_id", "left")
        .withColumn("computed_winner", computed)
        .where(~F.col("computed_winner").eqNullSafe(F.col("match_winner")))
        .select("match_id", "match_winner", "computed_winner", "first_total", "second_total")
    )


VERIFY_MATCH_RESULTS_SQL = CLEAN_VIEWS_SQL + """,
ex AS (SELECT match_id, innings_no, over_id, ball_id, sum(extra_runs) AS x FROM e GROUP BY ALL),
inn AS (SELECT d.match_id, d.innings_no, min(d.team_batting) AS team,
               coalesce(sum(d.runs_scored), 0) + coalesce(sum(ex.x), 0) AS total
        FROM d LEFT JOIN ex USING (match_id, innings_no, over_id, ball_id)
        WHERE d.innings_no IN (1, 2) GROUP BY ALL),
r AS (SELECT m.match_id, m.match_winner, i1.total AS first_total, i2.total AS second_total,
             CASE WHEN i1.total > i2.total THEN i1.team WHEN i2.total > i1.total THEN i2.team END AS computed_winner
      FROM m LEFT JOIN inn i1 ON i1.match_id = m.match_id AND i1.innings_no = 1
      LEFT JOIN inn i2 ON i2.match_id = m.match_id AND i2.innings_no = 2
      WHERE m.outcome_type = 1 AND m.match_winner IS NOT NULL)
SELECT match_id, match_winner, computed_winner, first_total, second_total FROM r
WHERE computed_winner IS DISTINCT FROM match_winner
"""


def tie_eliminator_summary(t: Tables) -> DataFrame:
    """Totals of the one-over eliminators (innings 3 and 4) played after tied matches."""
    pivot = _innings_pivot(t, (3, 4))
    return with_match(pivot, t, "match_winner", how="left").select(
        "match_id", "runs_3",
        F.when(F.col("runs_3").isNotNull(), F.col("wickets_3")).alias("wickets_3"),
        "runs_4",
        F.when(F.col("runs_4").isNotNull(), F.col("wickets_4")).alias("wickets_4"),
        "match_winner",
    )


TIE_ELIMINATOR_SUMMARY_SQL = _INNINGS_SQL + """
SELECT x.match_id, i3.total AS runs_3, i3.wickets AS wickets_3, i4.total AS runs_4, i4.wickets AS wickets_4,
       m.match_winner
FROM (SELECT DISTINCT match_id FROM d WHERE innings_no IN (3, 4)) x
LEFT JOIN inn i3 ON i3.match_id = x.match_id AND i3.innings_no = 3
LEFT JOIN inn i4 ON i4.match_id = x.match_id AND i4.innings_no = 4
LEFT JOIN m ON m.match_id = x.match_id
"""


def venue_scoring_profile(t: Tables) -> DataFrame:
    """Per venue: matches, mean first-innings total, and how often the side batting second
    (``team_2``) won among matches with a recorded winner."""
    first = innings_totals(t, (1,)).select("match_id", F.col("total").alias("first_total"))
    venues = t.venue.select("venue_id", "venue_name")
    return (
        t.matches.join(first, "match_id", "left")
        .groupBy("venue_id")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg("first_total").alias("avg_first_innings"),
            count_when(F.col("match_winner") == F.col("team_2")).alias("chase_wins"),
            F.count("match_winner").alias("_decided"),
        )
        .join(venues, "venue_id", "left")
        .select(
            "venue_id", "venue_name", "matches", "avg_first_innings", "chase_wins",
            safe_ratio("chase_wins", "_decided").alias("chase_win_share"),
        )
    )


VENUE_SCORING_PROFILE_SQL = _INNINGS_SQL + """
SELECT m.venue_id, v.venue_name, count(*) AS matches, avg(i1.total) AS avg_first_innings,
       count(*) FILTER (WHERE m.match_winner = m.team_2) AS chase_wins,
       CASE WHEN count(m.match_winner) > 0
            THEN count(*) FILTER (WHERE m.match_winner = m.team_2) / count(m.match_winner) END AS chase_win_share
FROM m LEFT JOIN inn i1 ON i1.match_id = m.match_id AND i1.innings_no = 1
LEFT JOIN venue v ON v.venue_id = m.venue_id
GROUP BY m.venue_id, v.venue_name
"""


def phase_scoring(t: Tables) -> DataFrame:
    """Runs (bat plus all extras), dismissal rows, legal balls and run rate per batting team,
    season and phase: powerplay overs 1-6, middle 7-15, death 16-20; innings 1 and 2 only."""
    over = F.col("over_id")
    phase = (
        F.when(over.between(1, 6), "powerplay").when(over.between(7, 15), "middle").when(over.between(16, 20), "death")
    )
    d = t.deliveries.where(F.col("innings_no").isin(1, 2)).select(*DELIVERY_KEY, "team_batting", "runs_scored")
    per_match = (
        with_dismissals(with_extras(d, t), t)
        .withColumn("phase", phase)
        .where(F.col("phase").isNotNull())
        .groupBy("match_id", "team_batting", "phase")
        .agg(
            (F.coalesce(F.sum("runs_scored"), F.lit(0)) + F.sum("extra_total")).cast("long").alias("runs"),
            F.sum("dismissal_rows").cast("long").alias("wickets"),
            F.count(F.when(~F.col("is_illegal"), F.lit(1))).alias("legal_balls"),
        )
    )
    return (
        with_season_year(per_match, t)
        .groupBy(F.col("team_batting").alias("team_id"), "season_year", "phase")
        .agg(
            F.sum("runs").cast("long").alias("runs"),
            F.sum("wickets").cast("long").alias("wickets"),
            F.sum("legal_balls").cast("long").alias("legal_balls"),
        )
        .withColumn("run_rate", safe_ratio("runs", "legal_balls", 6.0))
    )


PHASE_SCORING_SQL = CLEAN_VIEWS_SQL + """,
ex AS (SELECT match_id, innings_no, over_id, ball_id, sum(extra_runs) AS x,
              bool_or(lower(trim(extra_type)) IN ('wides', 'noballs')) AS illegal FROM e GROUP BY ALL),
wk AS (SELECT match_id, innings_no, over_id, ball_id, count(*) AS n FROM w GROUP BY ALL),
dd AS (SELECT d.*, CASE WHEN over_id BETWEEN 1 AND 6 THEN 'powerplay' WHEN over_id BETWEEN 7 AND 15 THEN 'middle'
                        WHEN over_id BETWEEN 16 AND 20 THEN 'death' END AS phase,
              ex.x, ex.illegal, wk.n
       FROM d LEFT JOIN ex USING (match_id, innings_no, over_id, ball_id)
       LEFT JOIN wk USING (match_id, innings_no, over_id, ball_id) WHERE d.innings_no IN (1, 2)),
agg AS (SELECT dd.team_batting AS team_id, s.season_year, phase,
               coalesce(sum(runs_scored), 0) + coalesce(sum(x), 0) AS runs, coalesce(sum(n), 0) AS wickets,
               count(*) FILTER (WHERE NOT coalesce(illegal, false)) AS legal_balls
        FROM dd JOIN m ON m.match_id = dd.match_id JOIN season s ON s.season_id = m.season_id
        WHERE phase IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN legal_balls > 0 THEN CAST(runs AS DOUBLE) * 6 / legal_balls END AS run_rate FROM agg
"""


def innings_progression(t: Tables) -> DataFrame:
    """Over-by-over runs (bat plus all extras) and dismissal rows of every innings, with running
    totals up to and including each over."""
    per_over_bat = t.deliveries.groupBy("match_id", "innings_no", "over_id").agg(
        F.coalesce(F.sum("runs_scored"), F.lit(0)).cast("long").alias("bat")
    )
    per_over_ext = t.extras.groupBy("match_id", "innings_no", "over_id").agg(F.sum("extra_runs").alias("ext"))
    per_over_wk = t.dismissals.groupBy("match_id", "innings_no", "over_id").agg(F.count(F.lit(1)).alias("wk"))
    keys = ["match_id", "innings_no", "over_id"]
    overs = (
        per_over_bat.join(per_over_ext, keys, "left")
        .join(per_over_wk, keys, "left")
        .select(
            *keys,
            (F.col("bat") + F.coalesce("ext", F.lit(0))).cast("long").alias("over_runs"),
            F.coalesce("wk", F.lit(0)).cast("long").alias("over_wickets"),
        )
    )
    so_far = Window.partitionBy("match_id", "innings_no").orderBy("over_id").rowsBetween(Window.unboundedPreceding, 0)
    return overs.select(
        *keys, "over_runs", "over_wickets",
        F.sum("over_runs").over(so_far).cast("long").alias("cumulative_runs"),
        F.sum("over_wickets").over(so_far).cast("long").alias("cumulative_wickets"),
    )


INNINGS_PROGRESSION_SQL = CLEAN_VIEWS_SQL + """,
o AS (SELECT match_id, innings_no, over_id, coalesce(sum(runs_scored), 0) AS bat FROM d GROUP BY ALL),
ox AS (SELECT match_id, innings_no, over_id, sum(extra_runs) AS x FROM e GROUP BY ALL),
ow AS (SELECT match_id, innings_no, over_id, count(*) AS n FROM w GROUP BY ALL),
j AS (SELECT o.match_id, o.innings_no, o.over_id, bat + coalesce(x, 0) AS over_runs, coalesce(n, 0) AS over_wickets
      FROM o LEFT JOIN ox USING (match_id, innings_no, over_id) LEFT JOIN ow USING (match_id, innings_no, over_id))
SELECT *, sum(over_runs) OVER c AS cumulative_runs, sum(over_wickets) OVER c AS cumulative_wickets
FROM j WINDOW c AS (PARTITION BY match_id, innings_no ORDER BY over_id ROWS UNBOUNDED PRECEDING)
"""
