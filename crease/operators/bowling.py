"""Bowling and fielding analyses: wickets, figures, spells, venue rankings and matchups.

A dismissal is credited to the bowler of its delivery through the full delivery key K. Different
analyses deliberately count different dismissals (every row, rows naming a player, or only the
kinds a bowler earns), so each states its own wicket measure instead of sharing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.joins import (
    names,
    on_their_deliveries,
    with_dismissals,
    with_extras,
    with_match,
    with_season_year,
)
from crease.functions.measures import NOT_BOWLER_WICKETS, exact_ratio, norm_label, safe_ratio
from crease.operators.sql_common import CLEAN_VIEWS_SQL
from crease.sources.tables import DELIVERY_KEY, Tables


def credited_dismissals(t: Tables, named_only: bool = False, bowler_kinds_only: bool = False) -> DataFrame:
    """Dismissal rows with the bowler, striker and match of their delivery (inner join on K)."""
    w = t.dismissals
    if named_only:
        w = w.where(F.col("player_out").isNotNull())
    if bowler_kinds_only:
        w = w.where(~norm_label("kind_out").isin(NOT_BOWLER_WICKETS))
    return on_their_deliveries(w, t, "bowler", "striker")


# --------------------------------------------------------------------------------------------
# Career wickets


def wickets_per_innings(t: Tables) -> DataFrame:
    """Each bowler's dismissal rows (every kind, NULL player_out too) per innings in which they
    took at least one; rounded to 2 decimals, so never below 1."""
    per_innings = credited_dismissals(t).groupBy("bowler", "match_id", "innings_no").agg(
        F.count(F.lit(1)).alias("wickets")
    )
    career = per_innings.groupBy(F.col("bowler").alias("player_id")).agg(
        F.sum("wickets").cast("long").alias("total_wickets"), F.count(F.lit(1)).alias("total_innings")
    )
    return (
        career.join(names(t, name_col="bowler"), "player_id")
        .select(
            "player_id", "bowler", "total_wickets", "total_innings",
            exact_ratio("total_wickets", "total_innings", 2).alias("average_wickets"),
        )
        .orderBy(F.desc("average_wickets"), "player_id")
    )


WICKETS_PER_INNINGS_SQL = CLEAN_VIEWS_SQL + """,
c AS (SELECT d.bowler, w.* FROM w JOIN d USING (match_id, innings_no, over_id, ball_id))
SELECT p.player_id, p.player_name AS bowler, count(*) AS total_wickets,
       count(DISTINCT (c.match_id, c.innings_no)) AS total_innings,
       (2 * 100 * count(*) + count(DISTINCT (c.match_id, c.innings_no)))
         // (2 * count(DISTINCT (c.match_id, c.innings_no))) / 100.0 AS average_wickets
FROM c JOIN player p ON p.player_id = c.bowler GROUP BY ALL
"""


def bowler_wicket_totals(t: Tables) -> DataFrame:
    """Per bowler who bowled a delivery: dismissal rows on their deliveries, zeros kept."""
    return (
        with_dismissals(t.deliveries.select(*DELIVERY_KEY, "bowler"), t)
        .groupBy(F.col("bowler").alias("player_id"))
        .agg(F.sum("dismissal_rows").cast("long").alias("total_wickets"))
    )


BOWLER_WICKET_TOTALS_SQL = CLEAN_VIEWS_SQL + """
SELECT d.bowler AS player_id, count(w.match_id) AS total_wickets
FROM d LEFT JOIN w USING (match_id, innings_no, over_id, ball_id) GROUP BY d.bowler
"""


def bowler_named_wickets(t: Tables) -> DataFrame:
    """Per bowler with such a row: dismissal rows with a non-NULL player_out on their deliveries."""
    return (
        credited_dismissals(t, named_only=True)
        .groupBy(F.col("bowler").alias("player_id"))
        .agg(F.count(F.lit(1)).alias("total_wickets"))
    )


def bowler_distinct_wickets(t: Tables, short_key: bool = False) -> DataFrame:
    """Per bowler: distinct deliveries on which they took a wicket naming a player.

    ``short_key=True`` counts distinct (match_id, innings_no, ball_id) instead, as the original
    script did, so two wickets in one innings on the same ball number of different overs count
    once.
    """
    key = ["match_id", "innings_no", "ball_id"] if short_key else DELIVERY_KEY
    return (
        credited_dismissals(t, named_only=True)
        .select(*key, "bowler")
        .distinct()
        .groupBy(F.col("bowler").alias("player_id"))
        .agg(F.count(F.lit(1)).alias("total_wickets"))
    )


BOWLER_DISTINCT_WICKETS_SQL = CLEAN_VIEWS_SQL + """
SELECT d.bowler AS player_id, count(DISTINCT (w.match_id, w.innings_no, w.over_id, w.ball_id)) AS total_wickets
FROM w JOIN d USING (match_id, innings_no, over_id, ball_id) WHERE w.player_out IS NOT NULL GROUP BY d.bowler
"""

BOWLER_DISTINCT_WICKETS_SHORT_KEY_SQL = CLEAN_VIEWS_SQL + """
SELECT d.bowler AS player_id, count(DISTINCT (w.match_id, w.innings_no, w.ball_id)) AS total_wickets
FROM w JOIN d USING (match_id, innings_no, over_id, ball_id) WHERE w.player_out IS NOT NULL GROUP BY d.bowler
"""


def wickets_by_bowling_style(t: Tables) -> DataFrame:
    """Dismissal rows per bowling style label; bowlers without a known style drop out."""
    per_bowler = credited_dismissals(t).groupBy(F.col("bowler").alias("player_id")).agg(
        F.count(F.lit(1)).alias("wickets")
    )
    styles = t.bowling_style.select(F.col("bowling_id").alias("style_id"), F.col("bowling_skill").alias("bowling_style"))
    return (
        per_bowler.join(t.player.select("player_id", F.col("bowling_skill").alias("style_id")), "player_id")
        .join(styles, "style_id")
        .groupBy("bowling_style")
        .agg(F.sum("wickets").cast("long").alias("total_wickets"))
        .orderBy(F.desc("total_wickets"), "bowling_style")
    )


WICKETS_BY_BOWLING_STYLE_SQL = CLEAN_VIEWS_SQL + """
SELECT bs.bowling_skill AS bowling_style, count(*) AS total_wickets
FROM w JOIN d USING (match_id, innings_no, over_id, ball_id)
JOIN player p ON p.player_id = d.bowler
JOIN bowling_style bs ON bs.bowling_id = p.bowling_skill
GROUP BY bs.bowling_skill
"""


# --------------------------------------------------------------------------------------------
# Venue rankings


def bowler_venue_totals(t: Tables, short_key: bool = False) -> DataFrame:
    """Per (venue name, bowler): wickets naming a player on their deliveries, distinct matches
    bowled at that venue name, and their ratio; wicketless bowlers stay with 0.

    ``short_key=True`` matches dismissals on (match_id, ball_id) only, as the original script
    did, crediting a bowler with every named dismissal on that ball number of the match.
    """
    if short_key:
        key = ["match_id", "ball_id"]
        named = t.dismissals.where(F.col("player_out").isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("outs"))
        outs = t.deliveries.select(*DELIVERY_KEY, "bowler").join(named, key, "left").select("match_id", "bowler", "outs")
    else:
        bowled = t.raw["ball_by_ball"].select("match_id", "bowler", F.lit(0).alias("outs")).distinct()
        outs = bowled.union(credited_dismissals(t, named_only=True).select("match_id", "bowler", F.lit(1)))
    per_match = outs.groupBy("match_id", "bowler").agg(F.coalesce(F.sum("outs"), F.lit(0)).cast("long").alias("outs"))
    venues = t.venue.select("venue_id", "venue_name")
    return (
        with_match(per_match, t, "venue_id")
        .join(venues, "venue_id")
        .groupBy("venue_name", F.col("bowler").alias("bowler_id"))
        .agg(F.sum("outs").cast("long").alias("total_wickets"), F.count(F.lit(1)).alias("matches_played"))
        .withColumn("avg_wickets", F.col("total_wickets") / F.col("matches_played"))
    )


def _ranked_bowlers(t: Tables, short_key: bool, gaps: bool) -> DataFrame:
    """Ranks are taken over a venue's distinct averages, which are few, and joined back to its
    bowlers, so no task holds all bowlers of a ground."""
    bowlers = bowler_venue_totals(t, short_key).select("venue_name", "bowler_id", "avg_wickets")
    best_first = Window.partitionBy("venue_name").orderBy(F.desc("avg_wickets"))
    # With gaps, a rank is one more than the bowlers ahead; without, one more than the averages ahead.
    rank = F.sum("bowlers").over(best_first) - F.col("bowlers") + 1 if gaps else F.row_number().over(best_first)
    ranks = (
        bowlers.groupBy("venue_name", "avg_wickets")
        .agg(F.count(F.lit(1)).alias("bowlers"))
        .select(F.col("venue_name").alias("_venue"), F.col("avg_wickets").alias("_avg"), rank.cast("int").alias("bowler_rank"))
    )
    same = F.col("venue_name").eqNullSafe(F.col("_venue")) & (F.col("avg_wickets") == F.col("_avg"))
    return (
        bowlers.join(ranks, same)
        .select("venue_name", "bowler_id", "avg_wickets", "bowler_rank")
        .orderBy("venue_name", "bowler_rank", "bowler_id")
    )


def bowler_venue_rank(t: Tables, short_key: bool = False) -> DataFrame:
    """Bowlers ranked at each venue name by wickets per match bowled there; ties share a rank
    and leave a gap. ``short_key`` is passed to ``bowler_venue_totals``."""
    return _ranked_bowlers(t, short_key, gaps=True)


def bowler_venue_dense_rank(t: Tables, short_key: bool = False) -> DataFrame:
    """As ``bowler_venue_rank`` but ties leave no gap."""
    return _ranked_bowlers(t, short_key, gaps=False)


_BOWLER_VENUE_TOTALS_SQL = CLEAN_VIEWS_SQL + """,
dv AS (SELECT d.*, v.venue_name FROM d JOIN m ON m.match_id = d.match_id JOIN venue v ON v.venue_id = m.venue_id),
tot AS (
  SELECT dv.venue_name, dv.bowler AS bowler_id,
         count(w.player_out) AS total_wickets, count(DISTINCT dv.match_id) AS matches_played
  FROM dv LEFT JOIN w USING (match_id, innings_no, over_id, ball_id)
  GROUP BY ALL)
"""

BOWLER_VENUE_RANK_SQL = _BOWLER_VENUE_TOTALS_SQL + """
SELECT venue_name, bowler_id, total_wickets / matches_played AS avg_wickets,
       CAST(1 + (SELECT count(*) FROM tot b WHERE b.venue_name = a.venue_name
                 AND b.total_wickets / b.matches_played > a.total_wickets / a.matches_played) AS INTEGER) AS bowler_rank
FROM tot a
"""

BOWLER_VENUE_DENSE_RANK_SQL = _BOWLER_VENUE_TOTALS_SQL + """
SELECT venue_name, bowler_id, total_wickets / matches_played AS avg_wickets,
       CAST(1 + (SELECT count(DISTINCT b.total_wickets / b.matches_played) FROM tot b WHERE b.venue_name = a.venue_name
                 AND b.total_wickets / b.matches_played > a.total_wickets / a.matches_played) AS INTEGER) AS bowler_rank
FROM tot a
"""


BOWLER_VENUE_TOTALS_SQL = _BOWLER_VENUE_TOTALS_SQL + """
SELECT venue_name, bowler_id, total_wickets, matches_played, total_wickets / matches_played AS avg_wickets FROM tot
"""

# The original script's join: a dismissal meets every delivery of its match with the same ball
# number, whichever over, innings or side bowled it.
_BOWLER_VENUE_TOTALS_SHORT_KEY_SQL = CLEAN_VIEWS_SQL + """,
dv AS (SELECT d.*, v.venue_name FROM d JOIN m ON m.match_id = d.match_id JOIN venue v ON v.venue_id = m.venue_id),
tot AS (
  SELECT dv.venue_name, dv.bowler AS bowler_id,
         count(w.player_out) AS total_wickets, count(DISTINCT dv.match_id) AS matches_played
  FROM dv LEFT JOIN w ON w.match_id = dv.match_id AND w.ball_id = dv.ball_id
  GROUP BY ALL)
"""

BOWLER_VENUE_TOTALS_SHORT_KEY_SQL = _BOWLER_VENUE_TOTALS_SHORT_KEY_SQL + """
SELECT venue_name, bowler_id, total_wickets, matches_played, total_wickets / matches_played AS avg_wickets FROM tot
"""

BOWLER_VENUE_RANK_SHORT_KEY_SQL = _BOWLER_VENUE_TOTALS_SHORT_KEY_SQL + """
SELECT venue_name, bowler_id, total_wickets / matches_played AS avg_wickets,
       CAST(rank() OVER (PARTITION BY venue_name ORDER BY total_wickets / matches_played DESC) AS INTEGER)
         AS bowler_rank
FROM tot
"""

BOWLER_VENUE_DENSE_RANK_SHORT_KEY_SQL = _BOWLER_VENUE_TOTALS_SHORT_KEY_SQL + """
SELECT venue_name, bowler_id, total_wickets / matches_played AS avg_wickets,
       CAST(dense_rank() OVER (PARTITION BY venue_name ORDER BY total_wickets / matches_played DESC) AS INTEGER)
         AS bowler_rank
FROM tot
"""


def bowler_venue_wickets(t: Tables) -> DataFrame:
    """Deliveries on which each bowler took a dismissal (every kind), per venue id."""
    wicket_balls = t.dismissals.select(*DELIVERY_KEY).distinct()
    per_match = (
        t.deliveries.select(*DELIVERY_KEY, "bowler")
        .join(wicket_balls, DELIVERY_KEY, "left_semi")
        .groupBy("match_id", "bowler")
        .agg(F.count(F.lit(1)).alias("wickets"))
    )
    venues = t.venue.select("venue_id", "venue_name")
    return (
        with_match(per_match, t, "venue_id")
        .groupBy(F.col("bowler").alias("player_id"), "venue_id")
        .agg(F.sum("wickets").cast("long").alias("total_wickets"))
        .join(names(t), "player_id")
        .join(venues, "venue_id")
        .select("player_id", "player_name", "venue_id", "venue_name", "total_wickets")
        .orderBy("venue_name", F.desc("total_wickets"), "player_name", "player_id")
    )


BOWLER_VENUE_WICKETS_SQL = CLEAN_VIEWS_SQL + """
SELECT p.player_id, p.player_name, v.venue_id, v.venue_name,
       count(DISTINCT (w.match_id, w.innings_no, w.over_id, w.ball_id)) AS total_wickets
FROM w JOIN d USING (match_id, innings_no, over_id, ball_id)
JOIN m ON m.match_id = d.match_id JOIN venue v ON v.venue_id = m.venue_id
JOIN player p ON p.player_id = d.bowler
GROUP BY ALL
"""


# --------------------------------------------------------------------------------------------
# Figures


def _charged(t: Tables) -> DataFrame:
    """Deliveries with what they cost the bowler, whether they were legal and bowler's wickets."""
    d = t.deliveries.select(*DELIVERY_KEY, "bowler", "runs_scored")
    return (
        with_dismissals(with_extras(d, t), t)
        .withColumn("charged", F.coalesce(F.col("runs_scored"), F.lit(0)) + F.col("bowler_extras"))
    )


def bowling_figures(t: Tables) -> DataFrame:
    """Per innings and bowler: legal balls, runs conceded (bat runs plus wides and no-balls),
    bowler's wickets and economy (runs per six legal balls)."""
    return (
        _charged(t)
        .groupBy("match_id", "innings_no", F.col("bowler").alias("player_id"))
        .agg(
            F.count(F.when(~F.col("is_illegal"), F.lit(1))).alias("legal_balls"),
            F.sum("charged").cast("long").alias("runs_conceded"),
            F.sum("bowler_wickets").cast("long").alias("wickets"),
        )
        .withColumn("economy", safe_ratio("runs_conceded", "legal_balls", 6.0))
    )


_CHARGED_SQL = CLEAN_VIEWS_SQL + """,
ex AS (SELECT match_id, innings_no, over_id, ball_id,
              sum(CASE WHEN lower(trim(extra_type)) IN ('wides', 'noballs') THEN extra_runs ELSE 0 END) AS bx,
              bool_or(lower(trim(extra_type)) IN ('wides', 'noballs')) AS illegal
       FROM e GROUP BY ALL),
wk AS (SELECT match_id, innings_no, over_id, ball_id, count(*) AS wickets FROM w
       WHERE lower(trim(kind_out)) NOT IN ('run out', 'retired hurt', 'obstructing the field') GROUP BY ALL),
ch AS (SELECT d.match_id, d.innings_no, d.bowler, coalesce(d.runs_scored, 0) + coalesce(ex.bx, 0) AS charged,
              NOT coalesce(ex.illegal, false) AS legal, coalesce(wk.wickets, 0) AS wickets
       FROM d LEFT JOIN ex USING (match_id, innings_no, over_id, ball_id)
       LEFT JOIN wk USING (match_id, innings_no, over_id, ball_id))
"""

BOWLING_FIGURES_SQL = _CHARGED_SQL + """
SELECT match_id, innings_no, bowler AS player_id, count(*) FILTER (WHERE legal) AS legal_balls,
       sum(charged) AS runs_conceded, sum(wickets) AS wickets,
       CASE WHEN count(*) FILTER (WHERE legal) > 0
            THEN CAST(sum(charged) AS DOUBLE) * 6 / count(*) FILTER (WHERE legal) END AS economy
FROM ch GROUP BY ALL
"""


def bowler_career_summary(t: Tables) -> DataFrame:
    """Each bowler's career economy, bowling average (runs per wicket) and strike rate (legal
    balls per wicket), each NULL when its divisor is 0."""
    fig = bowling_figures(t).groupBy("player_id").agg(
        F.sum("legal_balls").cast("long").alias("legal_balls"),
        F.sum("runs_conceded").cast("long").alias("runs_conceded"),
        F.sum("wickets").cast("long").alias("wickets"),
    )
    return fig.join(names(t), "player_id", "left").select(
        "player_id", "player_name", "legal_balls", "runs_conceded", "wickets",
        safe_ratio("runs_conceded", "legal_balls", 6.0).alias("economy"),
        safe_ratio("runs_conceded", "wickets").alias("bowling_average"),
        safe_ratio("legal_balls", "wickets").alias("strike_rate"),
    )


BOWLER_CAREER_SUMMARY_SQL = _CHARGED_SQL + """,
c AS (SELECT bowler AS player_id, count(*) FILTER (WHERE legal) AS legal_balls, sum(charged) AS runs_conceded,
             sum(wickets) AS wickets FROM ch GROUP BY ALL)
SELECT c.player_id, p.player_name, legal_balls, runs_conceded, wickets,
       CASE WHEN legal_balls > 0 THEN CAST(runs_conceded AS DOUBLE) * 6 / legal_balls END AS economy,
       CASE WHEN wickets > 0 THEN CAST(runs_conceded AS DOUBLE) / wickets END AS bowling_average,
       CASE WHEN wickets > 0 THEN CAST(legal_balls AS DOUBLE) / wickets END AS strike_rate
FROM c LEFT JOIN player p ON p.player_id = c.player_id
"""


def bowling_spells(t: Tables) -> DataFrame:
    """Each bowler's overs in an innings split into spells: maximal runs of overs whose numbers
    rise by exactly 2 (every other over, from one end). One row per spell with its totals."""
    per_over = _charged(t).groupBy("match_id", "innings_no", "bowler", "over_id").agg(
        F.sum("charged").cast("long").alias("runs"), F.sum("bowler_wickets").cast("long").alias("wickets")
    )
    spell_order = Window.partitionBy("match_id", "innings_no", "bowler").orderBy("over_id")
    starts = per_over.withColumn(
        "_new_spell",
        F.when(F.col("over_id") - F.lag("over_id").over(spell_order) == 2, 0).otherwise(1),
    ).withColumn("_spell", F.sum("_new_spell").over(spell_order.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("match_id", "innings_no", F.col("bowler").alias("player_id"), "_spell").agg(
        F.min("over_id").alias("first_over"),
        F.max("over_id").alias("last_over"),
        F.count(F.lit(1)).cast("int").alias("overs"),
        F.sum("runs").cast("long").alias("runs_conceded"),
        F.sum("wickets").cast("long").alias("wickets"),
    ).drop("_spell")


BOWLING_SPELLS_SQL = CLEAN_VIEWS_SQL + """,
ex AS (SELECT match_id, innings_no, over_id, ball_id,
              sum(extra_runs) FILTER (WHERE lower(trim(extra_type)) IN ('wides', 'noballs')) AS bx
       FROM e GROUP BY ALL),
po AS (
  SELECT d.match_id, d.innings_no, d.bowler, d.over_id,
         sum(coalesce(d.runs_scored, 0) + coalesce(ex.bx, 0)) AS runs,
         sum((SELECT count(*) FROM w WHERE w.match_id = d.match_id AND w.innings_no = d.innings_no
              AND w.over_id = d.over_id AND w.ball_id = d.ball_id
              AND lower(trim(w.kind_out)) NOT IN ('run out', 'retired hurt', 'obstructing the field'))) AS wickets
  FROM d LEFT JOIN ex USING (match_id, innings_no, over_id, ball_id) GROUP BY ALL),
fl AS (SELECT *, CASE WHEN over_id - lag(over_id) OVER o = 2 THEN 0 ELSE 1 END AS brk
       FROM po WINDOW o AS (PARTITION BY match_id, innings_no, bowler ORDER BY over_id)),
sp AS (SELECT *, sum(brk) OVER (PARTITION BY match_id, innings_no, bowler ORDER BY over_id) AS spell FROM fl)
SELECT match_id, innings_no, bowler AS player_id, min(over_id) AS first_over, max(over_id) AS last_over,
       CAST(count(*) AS INTEGER) AS overs, sum(runs) AS runs_conceded, sum(wickets) AS wickets
FROM sp GROUP BY match_id, innings_no, bowler, spell
"""


def season_top_wicket_takers(t: Tables) -> DataFrame:
    """Each season's leading wicket taker by bowler's wickets; tied leaders all kept."""
    per_match = credited_dismissals(t, bowler_kinds_only=True).groupBy("match_id", "bowler").agg(
        F.count(F.lit(1)).alias("wickets")
    )
    per_season = (
        with_season_year(per_match, t)
        .groupBy("season_year", F.col("bowler").alias("player_id"))
        .agg(F.sum("wickets").cast("long").alias("wickets"))
    )
    best = per_season.groupBy("season_year").agg(F.max("wickets").alias("wickets"))
    return (
        per_season.join(best, ["season_year", "wickets"])
        .join(names(t), "player_id", "left")
        .select("season_year", "player_id", "player_name", "wickets")
    )


SEASON_TOP_WICKET_TAKERS_SQL = CLEAN_VIEWS_SQL + """,
ps AS (
  SELECT s.season_year, d.bowler AS player_id, count(*) AS wickets
  FROM w JOIN d USING (match_id, innings_no, over_id, ball_id)
  JOIN m ON m.match_id = d.match_id JOIN season s ON s.season_id = m.season_id
  WHERE lower(trim(w.kind_out)) NOT IN ('run out', 'retired hurt', 'obstructing the field')
  GROUP BY ALL)
SELECT ps.season_year, ps.player_id, p.player_name, ps.wickets
FROM ps LEFT JOIN player p ON p.player_id = ps.player_id
WHERE ps.wickets = (SELECT max(wickets) FROM ps x WHERE x.season_year = ps.season_year)
"""


# --------------------------------------------------------------------------------------------
# Fielding, dismissal kinds and extras


def fielding_summary(t: Tables) -> DataFrame:
    """Catches, stumpings and run outs credited to each named fielder ('caught and bowled' is
    the bowler's own catch and not counted here)."""
    kind = norm_label("kind_out")
    per_fielder = (
        t.dismissals.where(F.col("fielder").isNotNull())
        .groupBy(F.col("fielder").alias("player_id"))
        .agg(
            F.count(F.when(kind == "caught", F.lit(1))).alias("catches"),
            F.count(F.when(kind == "stumped", F.lit(1))).alias("stumpings"),
            F.count(F.when(kind == "run out", F.lit(1))).alias("run_outs"),
        )
    )
    return per_fielder.join(names(t), "player_id", "left").select(
        "player_id", "player_name", "catches", "stumpings", "run_outs"
    )


FIELDING_SUMMARY_SQL = CLEAN_VIEWS_SQL + """
SELECT w.fielder AS player_id, p.player_name,
       count(*) FILTER (WHERE lower(trim(kind_out)) = 'caught') AS catches,
       count(*) FILTER (WHERE lower(trim(kind_out)) = 'stumped') AS stumpings,
       count(*) FILTER (WHERE lower(trim(kind_out)) = 'run out') AS run_outs
FROM w LEFT JOIN player p ON p.player_id = w.fielder
WHERE w.fielder IS NOT NULL GROUP BY ALL
"""


def dismissal_kind_breakdown(t: Tables) -> DataFrame:
    """Dismissal rows per season and normalised kind, with each kind's share of the season."""
    per_match = t.dismissals.groupBy("match_id", norm_label("kind_out").alias("kind")).agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = (
        with_season_year(per_match, t)
        .groupBy("season_year", "kind")
        .agg(F.sum("n").cast("long").alias("dismissals"))
    )
    season_total = counts.groupBy("season_year").agg(F.sum("dismissals").alias("_season_total"))
    return counts.join(season_total, "season_year").select(
        "season_year", "kind", "dismissals", (F.col("dismissals") / F.col("_season_total")).alias("share")
    )


DISMISSAL_KIND_BREAKDOWN_SQL = CLEAN_VIEWS_SQL + """,
c AS (SELECT s.season_year, lower(trim(w.kind_out)) AS kind, count(*) AS dismissals
      FROM w JOIN m ON m.match_id = w.match_id JOIN season s ON s.season_id = m.season_id GROUP BY ALL)
SELECT season_year, kind, dismissals, dismissals / sum(dismissals) OVER (PARTITION BY season_year) AS share FROM c
"""


def extras_conceded(t: Tables) -> DataFrame:
    """Extras rows and runs per bowling team, season and normalised type."""
    per_match = (
        on_their_deliveries(t.extras, t, "team_bowling")
        .groupBy("match_id", "team_bowling", norm_label("extra_type").alias("extra_type"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("extra_runs").alias("r"))
    )
    return (
        with_season_year(per_match, t)
        .groupBy(F.col("team_bowling").alias("team_id"), "season_year", "extra_type")
        .agg(F.sum("n").cast("long").alias("occurrences"), F.sum("r").cast("long").alias("runs"))
    )


EXTRAS_CONCEDED_SQL = CLEAN_VIEWS_SQL + """
SELECT d.team_bowling AS team_id, s.season_year, lower(trim(e.extra_type)) AS extra_type,
       count(*) AS occurrences, sum(e.extra_runs) AS runs
FROM e JOIN d USING (match_id, innings_no, over_id, ball_id)
JOIN m ON m.match_id = d.match_id JOIN season s ON s.season_id = m.season_id
GROUP BY ALL
"""


# --------------------------------------------------------------------------------------------
# Matchups


def _matchup_deliveries(t: Tables) -> DataFrame:
    """Deliveries with a wide flag and the striker's own bowler-credited dismissals."""
    d = with_extras(t.deliveries.select(*DELIVERY_KEY, "striker", "bowler", "runs_scored"), t)
    outs = (
        t.dismissals.where(F.col("player_out").isNotNull() & ~norm_label("kind_out").isin(NOT_BOWLER_WICKETS))
        .groupBy(*DELIVERY_KEY, F.col("player_out").alias("striker"))
        .agg(F.count(F.lit(1)).alias("outs"))
    )
    return d.join(outs, [*DELIVERY_KEY, "striker"], "left")


def batter_bowler_matchups(t: Tables) -> DataFrame:
    """Every batter against every bowler they faced: balls (no wides), runs, and dismissals of
    the batter of kinds credited to the bowler."""
    return (
        _matchup_deliveries(t)
        .groupBy(F.col("striker").alias("batter_id"), F.col("bowler").alias("bowler_id"))
        .agg(
            F.count(F.when(~F.col("is_wide"), F.lit(1))).alias("balls"),
            F.sum("runs_scored").cast("long").alias("runs"),
            F.coalesce(F.sum("outs"), F.lit(0)).cast("long").alias("dismissals"),
        )
    )


BATTER_BOWLER_MATCHUPS_SQL = CLEAN_VIEWS_SQL + """,
wd AS (SELECT DISTINCT match_id, innings_no, over_id, ball_id FROM e WHERE lower(trim(extra_type)) = 'wides'),
o AS (SELECT match_id, innings_no, over_id, ball_id, player_out, count(*) AS outs FROM w
      WHERE lower(trim(kind_out)) NOT IN ('run out', 'retired hurt', 'obstructing the field') GROUP BY ALL)
SELECT d.striker AS batter_id, d.bowler AS bowler_id, count(*) FILTER (WHERE wd.match_id IS NULL) AS balls,
       sum(d.runs_scored) AS runs, coalesce(sum(o.outs), 0) AS dismissals
FROM d LEFT JOIN wd USING (match_id, innings_no, over_id, ball_id)
LEFT JOIN o ON o.match_id = d.match_id AND o.innings_no = d.innings_no AND o.over_id = d.over_id
           AND o.ball_id = d.ball_id AND o.player_out = d.striker
GROUP BY ALL
"""


def hand_vs_style_matchups(t: Tables) -> DataFrame:
    """Left- and right-handed batters against each bowling style: balls, runs, bowler-credited
    dismissals and strike rate. Unknown hands or styles are grouped under NULL.

    Deliveries are first reduced to one row per (batter, bowler) pair, so the player lookups
    join pairs rather than deliveries and no batter's volume lands in one join task.
    """
    pairs = _matchup_deliveries(t).groupBy("striker", "bowler").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("runs_scored").cast("long").alias("runs"),
        F.coalesce(F.sum("outs"), F.lit(0)).cast("long").alias("dismissals"),
    )
    hands = t.player.select(F.col("player_id").alias("striker"), "batting_hand")
    styles = t.bowling_style.select(F.col("bowling_id").alias("style_id"), F.col("bowling_skill").alias("bowling_style"))
    bowler_styles = t.player.select(F.col("player_id").alias("bowler"), F.col("bowling_skill").alias("style_id"))
    return (
        pairs.join(hands, "striker", "left")
        .join(bowler_styles, "bowler", "left")
        .join(styles, "style_id", "left")
        .groupBy("batting_hand", "bowling_style")
        .agg(
            F.sum("balls").cast("long").alias("balls"),
            F.sum("runs").cast("long").alias("runs"),
            F.sum("dismissals").cast("long").alias("dismissals"),
        )
        .withColumn("strike_rate", safe_ratio("runs", "balls", 100.0))
    )


HAND_VS_STYLE_MATCHUPS_SQL = CLEAN_VIEWS_SQL + """,
o AS (SELECT match_id, innings_no, over_id, ball_id, player_out, count(*) AS outs FROM w
      WHERE lower(trim(kind_out)) NOT IN ('run out', 'retired hurt', 'obstructing the field') GROUP BY ALL)
SELECT ps.batting_hand, bs.bowling_skill AS bowling_style, count(*) AS balls, sum(d.runs_scored) AS runs,
       coalesce(sum(o.outs), 0) AS dismissals, CAST(sum(d.runs_scored) AS DOUBLE) * 100 / count(*) AS strike_rate
FROM d LEFT JOIN o ON o.match_id = d.match_id AND o.innings_no = d.innings_no AND o.over_id = d.over_id
                  AND o.ball_id = d.ball_id AND o.player_out = d.striker
LEFT JOIN player ps ON ps.player_id = d.striker
LEFT JOIN player pb ON pb.player_id = d.bowler
LEFT JOIN bowling_style bs ON bs.bowling_id = pb.bowling_skill
GROUP BY ALL
"""
