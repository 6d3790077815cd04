"""Approximate aggregates for dashboards over the whole log: distinct batters per ground, innings
total quantiles per season, and the busiest batters.

HyperLogLog++ sketches for distinct counts and counts per total for quantiles combine before the
shuffle, so no group's raw rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.joins import with_season_year
from crease.operators.teams import innings_totals
from crease.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch; 5% error then needs a 5-sigma miss.
DISTINCT_RSD = 0.01


def approx_distinct_batters_per_venue(t: Tables) -> DataFrame:
    """Approximate number of distinct batters who faced a ball at each venue.

    Repeated deliveries cannot change a distinct count, so the raw log is read without the
    deduplicating shuffle.
    """
    return (
        t.raw["ball_by_ball"].select("match_id", "striker")
        .join(t.matches.select("match_id", "venue_id"), "match_id")
        .groupBy("venue_id")
        .agg(F.approx_count_distinct("striker", DISTINCT_RSD).alias("batters"))
    )


APPROX_DISTINCT_BATTERS_PER_VENUE_EXACT_SQL = """
WITH m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) rn
           FROM match_info) WHERE rn = 1)
SELECT m.venue_id, count(DISTINCT b.striker) AS batters
FROM ball_by_ball b JOIN m ON m.match_id = b.match_id GROUP BY m.venue_id
"""


def approx_innings_total_quantiles(t: Tables) -> DataFrame:
    """Per season: the number of innings and the median, 90th and 99th percentile of innings totals
    (bat runs plus all extras; innings 1 and 2).

    A percentile is the total whose share of innings at or below it is nearest, ties to the
    smaller total. Totals are small whole numbers, so innings are counted per total first and
    each season's running share covers a few hundred rows, however many innings it has.
    """
    counts = with_season_year(innings_totals(t, (1, 2)), t).groupBy("season_year", "total").agg(F.count(F.lit(1)).alias("n"))
    season = Window.partitionBy("season_year")
    share = F.sum("n").over(season.orderBy("total")) / F.sum("n").over(season)

    def nearest(q: float):
        return F.min_by("total", F.struct(F.abs(F.col("share") - q), "total")).cast("long")

    return (
        counts.withColumn("share", share)
        .groupBy("season_year")
        .agg(F.sum("n").alias("innings"), nearest(0.5).alias("p50"), nearest(0.9).alias("p90"), nearest(0.99).alias("p99"))
    )


APPROX_INNINGS_TOTALS_EXACT_SQL = """
WITH d AS (SELECT DISTINCT * FROM ball_by_ball), e AS (SELECT DISTINCT * FROM extra_runs),
m AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY updated_at DESC) rn
      FROM match_info) WHERE rn = 1),
inn AS (SELECT d.match_id, d.innings_no,
               coalesce(sum(d.runs_scored), 0)
               + coalesce((SELECT sum(extra_runs) FROM e WHERE e.match_id = d.match_id AND e.innings_no = d.innings_no), 0)
               AS total
        FROM d WHERE d.innings_no IN (1, 2) GROUP BY d.match_id, d.innings_no)
SELECT s.season_year, inn.total
FROM inn JOIN m ON m.match_id = inn.match_id JOIN season s ON s.season_id = m.season_id
"""


def approx_most_active_batters(t: Tables, k: int = 20) -> DataFrame:
    """The ``k`` batters who faced the most deliveries, with their ball counts (ties to the
    smaller id).

    Counts are exact: a per-batter count is a single map-side-combined aggregation whose output
    has one row per batter, so a sketch would save nothing here and only add error.
    """
    return (
        t.deliveries.groupBy(F.col("striker").alias("player_id"))
        .agg(F.count(F.lit(1)).alias("balls"))
        .orderBy(F.desc("balls"), "player_id")
        .limit(k)
    )


APPROX_MOST_ACTIVE_BATTERS_EXACT_SQL = """
WITH d AS (SELECT DISTINCT * FROM ball_by_ball)
SELECT striker AS player_id, count(*) AS balls FROM d GROUP BY striker ORDER BY balls DESC, player_id
"""
