"""Runnable jobs: each takes a SparkSession and the folder holding the league tables and returns
the analysis as a lazy DataFrame (jobs that publish tables write them first and return them as
read back). These are the entry points a scheduler or notebook calls.

Jobs about one team take the team whose id the venue record defaults to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.operators import approx, auction, batting, bowling, graph, history, ingest, market, models, players, quality, ratings, teams
from crease.sources import catalog
from crease.sources.sinks import run_folder
from crease.sources.tables import SCHEMAS, Tables, read_lots, read_table
from crease.sources.tables import describe_tables as _describe_tables

DEFAULT_TEAM_ID = 2


def _t(spark: SparkSession, location: str) -> Tables:
    return Tables.load(spark, location)


def _default_team_name(t: Tables) -> str:
    team = t.team.where(F.col("team_id") == DEFAULT_TEAM_ID).first()
    return (team and team.team_name) or ""


# Batting ---------------------------------------------------------------------------------------

def runs_per_innings(spark: SparkSession, location: str) -> DataFrame:
    return batting.runs_per_innings(_t(spark, location))


def top_strike_rates(spark: SparkSession, location: str) -> DataFrame:
    return batting.top_strike_rates(_t(spark, location))


def batting_consistency(spark: SparkSession, location: str) -> DataFrame:
    return batting.batting_consistency(_t(spark, location))


def batter_season_stats(spark: SparkSession, location: str) -> DataFrame:
    return batting.batter_season_stats(_t(spark, location))


def consistent_batters(spark: SparkSession, location: str) -> DataFrame:
    return batting.consistent_batters(_t(spark, location))


def batter_venue_performance(spark: SparkSession, location: str) -> DataFrame:
    return batting.batter_venue_performance(_t(spark, location))


def batting_shortlist(spark: SparkSession, location: str) -> DataFrame:
    return batting.batting_shortlist(_t(spark, location))


def batting_scorecard(spark: SparkSession, location: str) -> DataFrame:
    return batting.batting_scorecard(_t(spark, location))


def milestone_innings(spark: SparkSession, location: str) -> DataFrame:
    return batting.milestone_innings(_t(spark, location))


def rolling_batting_form(spark: SparkSession, location: str) -> DataFrame:
    return batting.rolling_batting_form(_t(spark, location))


def season_top_run_scorers(spark: SparkSession, location: str) -> DataFrame:
    return batting.season_top_run_scorers(_t(spark, location))


def batting_position_summary(spark: SparkSession, location: str) -> DataFrame:
    return batting.batting_position_summary(_t(spark, location))


def batting_partnerships(spark: SparkSession, location: str) -> DataFrame:
    return batting.batting_partnerships(_t(spark, location))


# Bowling and fielding -------------------------------------------------------------------------

def wickets_per_innings(spark: SparkSession, location: str) -> DataFrame:
    return bowling.wickets_per_innings(_t(spark, location))


def wickets_by_bowling_style(spark: SparkSession, location: str) -> DataFrame:
    return bowling.wickets_by_bowling_style(_t(spark, location))


def bowler_venue_rank(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_venue_rank(_t(spark, location))


def bowler_venue_dense_rank(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_venue_dense_rank(_t(spark, location))


def bowler_venue_wickets(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_venue_wickets(_t(spark, location))


def bowling_figures(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowling_figures(_t(spark, location))


def bowler_career_summary(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_career_summary(_t(spark, location))


def bowling_spells(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowling_spells(_t(spark, location))


def season_top_wicket_takers(spark: SparkSession, location: str) -> DataFrame:
    return bowling.season_top_wicket_takers(_t(spark, location))


def fielding_summary(spark: SparkSession, location: str) -> DataFrame:
    return bowling.fielding_summary(_t(spark, location))


def dismissal_kind_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return bowling.dismissal_kind_breakdown(_t(spark, location))


def extras_conceded(spark: SparkSession, location: str) -> DataFrame:
    return bowling.extras_conceded(_t(spark, location))


def batter_bowler_matchups(spark: SparkSession, location: str) -> DataFrame:
    return bowling.batter_bowler_matchups(_t(spark, location))


def hand_vs_style_matchups(spark: SparkSession, location: str) -> DataFrame:
    return bowling.hand_vs_style_matchups(_t(spark, location))


# Teams and matches ----------------------------------------------------------------------------

def team_season_runs(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return teams.team_season_runs(t, _default_team_name(t))


def team_season_wins(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return teams.team_season_wins(t, _default_team_name(t))


def team_venue_record(spark: SparkSession, location: str) -> DataFrame:
    """Saved under a fresh name in a fresh folder of the shared folder, then read back."""
    folder = run_folder(spark, "team_venue_record")
    name = "team_venue_record_" + folder.rsplit("/", 1)[-1]
    return teams.saved_team_venue_record(_t(spark, location), name, folder, DEFAULT_TEAM_ID)


def team_season_totals(spark: SparkSession, location: str) -> DataFrame:
    return teams.team_season_totals(_t(spark, location))


def team_year_over_year(spark: SparkSession, location: str) -> DataFrame:
    return teams.team_year_over_year(_t(spark, location))


def team_win_percentage(spark: SparkSession, location: str) -> DataFrame:
    return teams.team_win_percentage(_t(spark, location))


def toss_impact(spark: SparkSession, location: str) -> DataFrame:
    return teams.toss_impact(_t(spark, location))


def matches_by_second_team(spark: SparkSession, location: str) -> DataFrame:
    t = _t(spark, location)
    return teams.matches_by_second_team(t, _default_team_name(t))


def head_to_head_record(spark: SparkSession, location: str) -> DataFrame:
    return teams.head_to_head_record(_t(spark, location))


def season_points_table(spark: SparkSession, location: str) -> DataFrame:
    return teams.season_points_table(_t(spark, location))


def toss_decision_trend(spark: SparkSession, location: str) -> DataFrame:
    return teams.toss_decision_trend(_t(spark, location))


def match_summary(spark: SparkSession, location: str) -> DataFrame:
    return teams.match_summary(_t(spark, location))


def verify_match_results(spark: SparkSession, location: str) -> DataFrame:
    return teams.verify_match_results(_t(spark, location))


def tie_eliminator_summary(spark: SparkSession, location: str) -> DataFrame:
    return teams.tie_eliminator_summary(_t(spark, location))


def venue_scoring_profile(spark: SparkSession, location: str) -> DataFrame:
    return teams.venue_scoring_profile(_t(spark, location))


def phase_scoring(spark: SparkSession, location: str) -> DataFrame:
    return teams.phase_scoring(_t(spark, location))


def innings_progression(spark: SparkSession, location: str) -> DataFrame:
    return teams.innings_progression(_t(spark, location))


# Players --------------------------------------------------------------------------------------

def senior_player_count(spark: SparkSession, location: str) -> DataFrame:
    return players.senior_player_count(_t(spark, location))


def player_win_influence(spark: SparkSession, location: str) -> DataFrame:
    return players.player_win_influence(_t(spark, location))


def player_of_match_awards(spark: SparkSession, location: str) -> DataFrame:
    return players.player_of_match_awards(_t(spark, location))


def player_debut_age(spark: SparkSession, location: str) -> DataFrame:
    return players.player_debut_age(_t(spark, location))


def captain_record(spark: SparkSession, location: str) -> DataFrame:
    return players.captain_record(_t(spark, location))


def squad_validation(spark: SparkSession, location: str) -> DataFrame:
    return players.squad_validation(_t(spark, location))


def above_average_all_rounders(spark: SparkSession, location: str) -> DataFrame:
    return players.above_average_all_rounders(_t(spark, location))


def all_rounders(spark: SparkSession, location: str) -> DataFrame:
    return players.all_rounders(_t(spark, location))


def elite_all_rounders(spark: SparkSession, location: str) -> DataFrame:
    return players.elite_all_rounders(_t(spark, location))


def top_players_by_role(spark: SparkSession, location: str) -> DataFrame:
    return auction.top_players_by_role(_t(spark, location))


# Ratings --------------------------------------------------------------------------------------

def opposition_adjusted_ratings(spark: SparkSession, location: str) -> DataFrame:
    return ratings.opposition_adjusted_ratings(_t(spark, location))


def player_run_value(spark: SparkSession, location: str) -> DataFrame:
    return ratings.player_run_value(_t(spark, location))


def team_elo_ratings_by_season(spark: SparkSession, location: str) -> DataFrame:
    return ratings.team_elo_ratings_by_season(_t(spark, location))


def season_form_carryover(spark: SparkSession, location: str) -> DataFrame:
    return ratings.season_form_carryover(_t(spark, location))


# Auctions -------------------------------------------------------------------------------------

def auction_dossier(spark: SparkSession, location: str) -> DataFrame:
    return market.auction_dossier(_t(spark, location), read_lots(spark, location))


def auction_price_model(spark: SparkSession, location: str) -> DataFrame:
    return market.auction_price_model(_t(spark, location), read_lots(spark, location))


def auction_return_on_spend(spark: SparkSession, location: str) -> DataFrame:
    return market.auction_return_on_spend(_t(spark, location), read_lots(spark, location))


def auction_price_index(spark: SparkSession, location: str) -> DataFrame:
    return market.auction_price_index(read_lots(spark, location))


# Metadata -------------------------------------------------------------------------------------

def describe_tables(spark: SparkSession, location: str) -> DataFrame:
    return _describe_tables(spark, location)


def load_catalog_database(spark: SparkSession, location: str, database: str | None = None) -> DataFrame:
    """Publishes the tables in a catalog database, under a new name unless one is given, loads
    them by that name and counts what was loaded."""
    database = database or f"league_{uuid.uuid4().hex}"
    catalog.publish_database(spark, location, database)
    return catalog.loaded_tables(catalog.load_database(spark, database))


# Data quality ---------------------------------------------------------------------------------

def referential_integrity_report(spark: SparkSession, location: str) -> DataFrame:
    return quality.referential_integrity_report(_t(spark, location))


def name_collision_report(spark: SparkSession, location: str) -> DataFrame:
    return quality.name_collision_report(_t(spark, location))


def late_delivery_audit(spark: SparkSession, location: str) -> DataFrame:
    return quality.late_delivery_audit(_t(spark, location))


def validate_match_logs(spark: SparkSession, location: str) -> DataFrame:
    return quality.validate_match_logs(_t(spark, location))


def profile_tables(spark: SparkSession, location: str) -> DataFrame:
    return quality.profile_tables({name: read_table(spark, location, name) for name in SCHEMAS})


def clean_players(spark: SparkSession, location: str) -> DataFrame:
    """Writes the cleaned player table and the failed-check counts; returns the table."""
    folder = run_folder(spark, "clean_players")
    cleaned = quality.clean_players(_t(spark, location))
    cleaned.write.mode("errorifexists").parquet(f"{folder}/players")
    published = spark.read.schema(cleaned.schema).parquet(f"{folder}/players")
    quality.failed_check_counts(published).write.mode("errorifexists").parquet(f"{folder}/failed_checks")
    return published


# Ingest and publish ---------------------------------------------------------------------------

# Each takes the folder to publish to; a rerun on the same folder replaces the current table. By
# default every run publishes to a folder of its own.

def _publish(spark: SparkSession, job: str, checked: ingest.Checked, target: str | None) -> DataFrame:
    return ingest.publish(checked, target or run_folder(spark, job))


def ingest_deliveries(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    return _publish(spark, "ingest_deliveries", ingest.ingest_deliveries(_t(spark, location)), target)


def ingest_dismissals(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    return _publish(spark, "ingest_dismissals", ingest.ingest_dismissals(_t(spark, location)), target)


def ingest_extras(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    return _publish(spark, "ingest_extras", ingest.ingest_extras(_t(spark, location)), target)


def ingest_squads(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    return _publish(spark, "ingest_squads", ingest.ingest_squads(_t(spark, location)), target)


def upsert_match_results(spark: SparkSession, location: str) -> DataFrame:
    """Merges the match sheets in two loads, first publications then corrections, and merges
    the first load again to show that a replayed load changes nothing."""
    versions = read_table(spark, location, "match_info")
    order = Window.partitionBy("match_id").orderBy("updated_at")
    ranked = versions.withColumn("_n", F.row_number().over(order))
    first = ranked.where(F.col("_n") == 1).drop("_n")
    corrections = ranked.where(F.col("_n") > 1).drop("_n")
    return ingest.upsert_match_results(spark, [first, corrections, first], run_folder(spark, "upsert_match_results"))


def match_sheet_history(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Merges the published match sheets into the history table at ``target``, a new one by default."""
    table = history.SheetHistory(spark, target or run_folder(spark, "match_sheet_history"))
    table.merge(read_table(spark, location, "match_info"))
    return table.read()


def career_batting_totals_merge(spark: SparkSession, location: str) -> DataFrame:
    """Merges the delivery log into the career totals in four batches of arrival time."""
    raw = read_table(spark, location, "ball_by_ball")
    batches = ingest.batches_by_arrival(raw)
    return ingest.career_batting_totals_merge(spark, batches, run_folder(spark, "career_batting_totals_merge"))


def delivery_fact_table(spark: SparkSession, location: str) -> DataFrame:
    """Publishes the fact table partitioned by season and returns it read back."""
    fact = ingest.delivery_fact_table(_t(spark, location))
    return ingest.write_by_season(fact, run_folder(spark, "delivery_fact_table"))


# Approximate aggregates -----------------------------------------------------------------------

def approx_distinct_batters_per_venue(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_distinct_batters_per_venue(_t(spark, location))


def approx_innings_total_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_innings_total_quantiles(_t(spark, location))


def approx_most_active_batters(spark: SparkSession, location: str) -> DataFrame:
    return approx.approx_most_active_batters(_t(spark, location))


# Graphs ---------------------------------------------------------------------------------------

def dismissal_network_rank(spark: SparkSession, location: str) -> DataFrame:
    return graph.dismissal_network_rank(_t(spark, location))


# Learned models -------------------------------------------------------------------------------

def win_probability_model(spark: SparkSession, location: str) -> DataFrame:
    return models.win_probability_model(_t(spark, location))


def player_role_clusters(spark: SparkSession, location: str) -> DataFrame:
    return models.player_role_clusters(_t(spark, location))


# Building blocks ------------------------------------------------------------------------------
# The per-player, per-venue and per-season tables the analyses above are built from, published
# on their own so that their rows can be checked and reused before the analyses filter them.

def batter_innings_totals(spark: SparkSession, location: str) -> DataFrame:
    return batting.batter_innings_totals(_t(spark, location))


def batter_runs_per_ball(spark: SparkSession, location: str) -> DataFrame:
    return players.batter_runs_per_ball(_t(spark, location))


def bowler_wicket_totals(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_wicket_totals(_t(spark, location))


def batter_match_runs(spark: SparkSession, location: str) -> DataFrame:
    return batting.batter_match_runs(_t(spark, location))


def bowler_venue_totals(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_venue_totals(_t(spark, location))


def batter_season_spread(spark: SparkSession, location: str) -> DataFrame:
    return batting.batter_season_spread(_t(spark, location)).drop("_avg_cents")


def batter_career_runs(spark: SparkSession, location: str) -> DataFrame:
    return players.career_runs(_t(spark, location))


def bowler_distinct_wickets(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_distinct_wickets(_t(spark, location))


def batter_appearances(spark: SparkSession, location: str) -> DataFrame:
    return players.batter_appearances(_t(spark, location))


# Partial-key variants -------------------------------------------------------------------------
# The original analysis script matched dismissals to deliveries on part of the delivery key.
# These jobs reproduce its numbers exactly, for users comparing against it.

def team_season_totals_short_key(spark: SparkSession, location: str) -> DataFrame:
    return teams.team_season_totals(_t(spark, location), short_key=True)


def team_year_over_year_short_key(spark: SparkSession, location: str) -> DataFrame:
    return teams.team_year_over_year(_t(spark, location), short_key=True)


def bowler_venue_totals_short_key(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_venue_totals(_t(spark, location), short_key=True)


def bowler_venue_rank_short_key(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_venue_rank(_t(spark, location), short_key=True)


def bowler_venue_dense_rank_short_key(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_venue_dense_rank(_t(spark, location), short_key=True)


def bowler_distinct_wickets_short_key(spark: SparkSession, location: str) -> DataFrame:
    return bowling.bowler_distinct_wickets(_t(spark, location), short_key=True)


def elite_all_rounders_short_key(spark: SparkSession, location: str) -> DataFrame:
    return players.elite_all_rounders(_t(spark, location), short_key=True)
