"""Player analyses: squads, awards, debuts, captaincy, win influence and all-rounder lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.joins import names, with_match, with_names_per_match, with_season_year
from crease.functions.measures import count_when, exact_ratio, norm_label, safe_ratio
from crease.operators.batting import batter_innings
from crease.operators.bowling import bowler_distinct_wickets, bowler_named_wickets, bowler_wicket_totals
from crease.operators.sql_common import CLEAN_VIEWS_SQL
from crease.sources.tables import Tables


def senior_player_count(t: Tables, born_before: int = 1989, season_year: int = 2014) -> DataFrame:
    """Distinct players in a season's squads born in a calendar year before ``born_before``."""
    seasons = t.season.where(F.col("season_year") == F.lit(season_year)).select("season_id")
    matches = t.matches.join(seasons, "season_id", "left_semi").select("match_id")
    seniors = t.player.where(F.year("dob") < F.lit(born_before)).select("player_id")
    squad_players = t.squads.join(matches, "match_id", "left_semi").select("player_id").distinct()
    return squad_players.join(seniors, "player_id", "left_semi").agg(F.count(F.lit(1)).alias("player_count"))


SENIOR_PLAYER_COUNT_SQL = CLEAN_VIEWS_SQL + """
SELECT count(DISTINCT pm.player_id) AS player_count
FROM pm JOIN m ON m.match_id = pm.match_id JOIN season s ON s.season_id = m.season_id
JOIN player p ON p.player_id = pm.player_id
WHERE s.season_year = 2014 AND year(p.dob) < 1989
"""


def batter_appearances(t: Tables) -> DataFrame:
    """Distinct (match, batter name, batting side, match winner) for every batter who faced a
    ball; namesakes who batted in the same match for the same side are one appearance."""
    batted = t.deliveries.select("match_id", "striker", "team_batting").distinct()
    return (
        with_names_per_match(batted, t, "striker")
        .join(t.matches.select("match_id", "match_winner"), "match_id")
        .select("match_id", "player_name", "team_batting", "match_winner")
        .distinct()
    )


BATTER_APPEARANCES_SQL = CLEAN_VIEWS_SQL + """
SELECT DISTINCT d.match_id, p.player_name, d.team_batting, m.match_winner
FROM d JOIN player p ON p.player_id = d.striker JOIN m ON m.match_id = d.match_id
"""


def player_win_influence(t: Tables, min_matches: int = 10, min_wins: int = 5) -> DataFrame:
    """Batting side's win rate in matches where a player batted, grouped by player name (so
    namesakes merge). A match without a winner counts as played, not won."""
    return (
        batter_appearances(t).groupBy("player_name")
        .agg(
            F.count(F.lit(1)).alias("matches_played"),
            count_when(F.col("team_batting") == F.col("match_winner")).alias("matches_won"),
        )
        .where((F.col("matches_played") >= min_matches) & (F.col("matches_won") >= min_wins))
        .withColumn("win_percentage", exact_ratio("matches_won", "matches_played", 2, scale=100))
        .orderBy(F.desc("win_percentage"), F.desc("matches_won"), "player_name")
    )


PLAYER_WIN_INFLUENCE_SQL = CLEAN_VIEWS_SQL + """,
a AS (SELECT DISTINCT d.match_id, p.player_name, d.team_batting, m.match_winner
      FROM d JOIN player p ON p.player_id = d.striker JOIN m ON m.match_id = d.match_id),
g AS (SELECT player_name, count(*) AS matches_played,
             count(*) FILTER (WHERE team_batting = match_winner) AS matches_won FROM a GROUP BY player_name)
SELECT player_name, matches_played, matches_won,
       (2 * 10000 * matches_won + matches_played) // (2 * matches_played) / 100.0 AS win_percentage
FROM g WHERE matches_played >= 10 AND matches_won >= 5
"""


def player_of_match_awards(t: Tables) -> DataFrame:
    """Player-of-the-match awards per player and season."""
    awards = (
        with_season_year(t.matches.where(F.col("man_of_the_match").isNotNull()), t)
        .groupBy(F.col("man_of_the_match").alias("player_id"), "season_year")
        .agg(F.count(F.lit(1)).alias("awards"))
    )
    return awards.join(names(t), "player_id", "left").select("player_id", "season_year", "player_name", "awards")


PLAYER_OF_MATCH_AWARDS_SQL = CLEAN_VIEWS_SQL + """
SELECT m.man_of_the_match AS player_id, s.season_year, p.player_name, count(*) AS awards
FROM m JOIN season s ON s.season_id = m.season_id LEFT JOIN player p ON p.player_id = m.man_of_the_match
WHERE m.man_of_the_match IS NOT NULL GROUP BY ALL
"""


def whole_years_between(start, end):
    """Completed years from date ``start`` to date ``end`` (birthdays count on the day)."""
    before_birthday = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start))
    )
    return (F.year(end) - F.year(start) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def player_debut_age(t: Tables) -> DataFrame:
    """Each squad player's first match date, the smallest match id that day, and their age then."""
    debut = (
        with_match(t.squads.select("match_id", "player_id"), t, "match_date")
        .groupBy("player_id")
        .agg(F.min(F.struct("match_date", "match_id")).alias("first"))
        .select("player_id", F.col("first.match_date").alias("debut_date"), F.col("first.match_id").alias("debut_match_id"))
    )
    return debut.join(t.player.select("player_id", "dob"), "player_id", "left").select(
        "player_id", "debut_date", "debut_match_id",
        whole_years_between(F.col("dob"), F.col("debut_date")).alias("age_at_debut"),
    )


PLAYER_DEBUT_AGE_SQL = CLEAN_VIEWS_SQL + """,
x AS (SELECT pm.player_id, min(m.match_date) AS debut_date FROM pm JOIN m USING (match_id) GROUP BY ALL),
y AS (SELECT x.player_id, x.debut_date, min(m.match_id) AS debut_match_id
      FROM x JOIN pm ON pm.player_id = x.player_id JOIN m ON m.match_id = pm.match_id AND m.match_date = x.debut_date
      GROUP BY ALL)
SELECT y.player_id, y.debut_date, y.debut_match_id,
       CAST(year(y.debut_date) - year(p.dob)
            - CASE WHEN month(y.debut_date) < month(p.dob)
                     OR (month(y.debut_date) = month(p.dob) AND day(y.debut_date) < day(p.dob)) THEN 1 ELSE 0 END
            AS INTEGER) AS age_at_debut
FROM y LEFT JOIN player p ON p.player_id = y.player_id
"""


def captain_record(t: Tables) -> DataFrame:
    """Matches led and won by each captain (role Captain or CaptainKeeper)."""
    led = (
        t.squads.where(norm_label("role_desc").isin("captain", "captainkeeper"))
        .select("match_id", "player_id", "team_id")
        .distinct()
    )
    per_captain = (
        with_match(led, t, "match_winner", how="left")
        .groupBy("player_id")
        .agg(
            F.countDistinct("match_id").alias("matches"),
            F.countDistinct(F.when(F.col("match_winner") == F.col("team_id"), F.col("match_id"))).alias("wins"),
        )
    )
    return per_captain.join(names(t), "player_id", "left").select(
        "player_id", "player_name", "matches", "wins", safe_ratio("wins", "matches").alias("win_share")
    )


CAPTAIN_RECORD_SQL = CLEAN_VIEWS_SQL + """,
c AS (SELECT pm.player_id, count(DISTINCT pm.match_id) AS matches,
             count(DISTINCT CASE WHEN m.match_winner = pm.team_id THEN pm.match_id END) AS wins
      FROM pm LEFT JOIN m ON m.match_id = pm.match_id
      WHERE lower(trim(pm.role_desc)) IN ('captain', 'captainkeeper') GROUP BY ALL)
SELECT c.player_id, p.player_name, matches, wins, wins / matches AS win_share
FROM c LEFT JOIN player p ON p.player_id = c.player_id
"""


def squad_validation(t: Tables) -> DataFrame:
    """Every match squad (and every side of a current match with no squad rows) with its player,
    captain and keeper counts, flagged valid when it has 11 players, 1 captain and 1 keeper."""
    role = norm_label("role_desc")
    counted = t.squads.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("players"),
        count_when(role.isin("captain", "captainkeeper")).alias("captains"),
        count_when(role.isin("keeper", "captainkeeper")).alias("keepers"),
    )
    sides = t.matches.select("match_id", F.explode(F.array_distinct(F.array("team_1", "team_2"))).alias("team_id"))
    empty = (
        sides.join(counted, ["match_id", "team_id"], "left_anti")
        .withColumn("players", F.lit(0).cast("long"))
        .withColumn("captains", F.lit(0).cast("long"))
        .withColumn("keepers", F.lit(0).cast("long"))
    )
    squads = counted.unionByName(empty)
    return squads.withColumn(
        "valid", (F.col("players") == 11) & (F.col("captains") == 1) & (F.col("keepers") == 1)
    )


SQUAD_VALIDATION_SQL = CLEAN_VIEWS_SQL + """,
c AS (SELECT match_id, team_id, count(*) AS players,
             count(*) FILTER (WHERE lower(trim(role_desc)) IN ('captain', 'captainkeeper')) AS captains,
             count(*) FILTER (WHERE lower(trim(role_desc)) IN ('keeper', 'captainkeeper')) AS keepers
      FROM pm GROUP BY ALL),
sides AS (SELECT match_id, team_1 AS team_id FROM m UNION SELECT match_id, team_2 FROM m),
allsq AS (SELECT * FROM c
          UNION ALL
          SELECT s.match_id, s.team_id, 0, 0, 0 FROM sides s
          WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.match_id = s.match_id AND c.team_id = s.team_id))
SELECT *, players = 11 AND captains = 1 AND keepers = 1 AS valid FROM allsq
"""


# --------------------------------------------------------------------------------------------
# All-rounders


def batter_runs_per_ball(t: Tables) -> DataFrame:
    """Per striker: career runs, deliveries with a recorded score and their unrounded ratio
    (NULL when no delivery has a score)."""
    return t.deliveries.groupBy(F.col("striker").alias("player_id")).agg(
        F.sum("runs_scored").cast("long").alias("runs"), F.count("runs_scored").alias("scored_balls")
    ).withColumn("avg_runs", safe_ratio("runs", "scored_balls"))


BATTER_RUNS_PER_BALL_SQL = CLEAN_VIEWS_SQL + """
SELECT striker AS player_id, sum(runs_scored) AS runs, count(runs_scored) AS scored_balls,
       CASE WHEN count(runs_scored) > 0 THEN CAST(sum(runs_scored) AS DOUBLE) / count(runs_scored) END AS avg_runs
FROM d GROUP BY striker
"""


def above_average_all_rounders(t: Tables) -> DataFrame:
    """Players whose runs per ball beat the plain mean over all batters and whose dismissal rows
    beat the plain mean over all bowlers (wicketless bowlers included)."""
    bat = batter_runs_per_ball(t).withColumnRenamed("avg_runs", "avg_exact")
    bowl = bowler_wicket_totals(t)
    mean_avg = bat.agg(F.avg("avg_exact")).scalar()
    bowl_stats = bowl.agg(F.sum("total_wickets").alias("s"), F.count(F.lit(1)).alias("n"))
    wickets_above = F.col("total_wickets") * bowl_stats.select("n").scalar() > bowl_stats.select("s").scalar()
    return (
        bat.where(F.col("avg_exact") > mean_avg)
        .join(bowl.where(wickets_above), "player_id")
        .join(names(t), "player_id")
        .select(
            "player_id", "player_name",
            exact_ratio("runs", "scored_balls", 4).alias("avg_runs"),
            "total_wickets",
        )
        .orderBy(F.desc("avg_runs"), "player_id")
    )


ABOVE_AVERAGE_ALL_ROUNDERS_SQL = CLEAN_VIEWS_SQL + """,
bat AS (SELECT striker AS player_id, sum(runs_scored) AS runs, count(runs_scored) AS n,
               CASE WHEN count(runs_scored) > 0 THEN CAST(sum(runs_scored) AS DOUBLE) / count(runs_scored) END AS a
        FROM d GROUP BY striker),
bowl AS (SELECT d.bowler AS player_id, count(w.match_id) AS total_wickets
         FROM d LEFT JOIN w USING (match_id, innings_no, over_id, ball_id) GROUP BY d.bowler)
SELECT bat.player_id, p.player_name, (2 * 10000 * runs + n) // (2 * n) / 10000.0 AS avg_runs, bowl.total_wickets
FROM bat JOIN bowl ON bowl.player_id = bat.player_id JOIN player p ON p.player_id = bat.player_id
WHERE bat.a > (SELECT avg(a) FROM bat)
  AND bowl.total_wickets * (SELECT count(*) FROM bowl) > (SELECT sum(total_wickets) FROM bowl)
"""


def career_runs(t: Tables) -> DataFrame:
    """Per striker: career runs off the bat (NULL only if every delivery's runs were NULL)."""
    return batter_innings(t).groupBy(F.col("striker").alias("player_id")).agg(
        F.sum("runs").cast("long").alias("total_runs")
    )


BATTER_CAREER_RUNS_SQL = CLEAN_VIEWS_SQL + """
SELECT striker AS player_id, sum(runs_scored) AS total_runs FROM d GROUP BY striker
"""


def all_rounders(t: Tables, min_runs: int = 200, min_wickets: int = 15) -> DataFrame:
    """Players with at least ``min_runs`` career runs and ``min_wickets`` wickets naming a player.
    A player who never batted has 0 runs; one without such a wicket has NULL wickets and fails
    any wicket threshold."""
    return (
        t.player.select("player_id", "player_name")
        .join(career_runs(t), "player_id", "left")
        .join(bowler_named_wickets(t), "player_id", "left")
        .withColumn("total_runs", F.coalesce("total_runs", F.lit(0)).cast("long"))
        .where((F.col("total_runs") >= min_runs) & (F.col("total_wickets") >= min_wickets))
        .select("player_id", "player_name", "total_runs", "total_wickets")
        .orderBy(F.desc("total_runs"), F.desc("total_wickets"), "player_id")
    )


ALL_ROUNDERS_SQL = CLEAN_VIEWS_SQL + """,
r AS (SELECT striker AS player_id, sum(runs_scored) AS runs FROM d GROUP BY striker),
wk AS (SELECT d.bowler AS player_id, count(*) AS wickets FROM w JOIN d USING (match_id, innings_no, over_id, ball_id)
       WHERE w.player_out IS NOT NULL GROUP BY d.bowler)
SELECT p.player_id, p.player_name, coalesce(r.runs, 0) AS total_runs, wk.wickets AS total_wickets
FROM player p LEFT JOIN r ON r.player_id = p.player_id LEFT JOIN wk ON wk.player_id = p.player_id
WHERE coalesce(r.runs, 0) >= 200 AND wk.wickets >= 15
"""


def elite_all_rounders(t: Tables, min_runs: int = 500, min_wickets: int = 25, short_key: bool = False) -> DataFrame:
    """Players who batted and took wickets, with high career runs and distinct wicket deliveries
    (``short_key`` is passed to ``bowler_distinct_wickets``)."""
    return (
        t.player.select("player_id", "player_name")
        .join(career_runs(t), "player_id")
        .join(bowler_distinct_wickets(t, short_key), "player_id")
        .where((F.col("total_runs") >= min_runs) & (F.col("total_wickets") >= min_wickets))
        .select("player_id", "player_name", "total_runs", "total_wickets")
        .orderBy(F.desc("total_runs"), F.desc("total_wickets"), "player_id")
    )


ELITE_ALL_ROUNDERS_SQL = CLEAN_VIEWS_SQL + """,
r AS (SELECT striker AS player_id, sum(runs_scored) AS runs FROM d GROUP BY striker),
wk AS (SELECT d.bowler AS player_id, count(DISTINCT (w.match_id, w.innings_no, w.over_id, w.ball_id)) AS wickets
       FROM w JOIN d USING (match_id, innings_no, over_id, ball_id) WHERE w.player_out IS NOT NULL GROUP BY d.bowler)
SELECT p.player_id, p.player_name, r.runs AS total_runs, wk.wickets AS total_wickets
FROM player p JOIN r ON r.player_id = p.player_id JOIN wk ON wk.player_id = p.player_id
WHERE r.runs >= 500 AND wk.wickets >= 25
"""


ELITE_ALL_ROUNDERS_SHORT_KEY_SQL = CLEAN_VIEWS_SQL + """,
r AS (SELECT striker AS player_id, sum(runs_scored) AS runs FROM d GROUP BY striker),
wk AS (SELECT d.bowler AS player_id, count(DISTINCT (w.match_id, w.innings_no, w.ball_id)) AS wickets
       FROM w JOIN d USING (match_id, innings_no, over_id, ball_id) WHERE w.player_out IS NOT NULL GROUP BY d.bowler)
SELECT p.player_id, p.player_name, r.runs AS total_runs, wk.wickets AS total_wickets
FROM player p JOIN r ON r.player_id = p.player_id JOIN wk ON wk.player_id = p.player_id
WHERE r.runs >= 500 AND wk.wickets >= 25
"""
