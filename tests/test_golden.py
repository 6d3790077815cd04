"""Exact results on a hand-made league (all data invented), including odd rows: a repeated
delivery, a repeated dismissal row, a delivery with NULL runs, padded and capitalised labels, an
exact repeat and an out-of-date version of match sheets."""

import datetime as dt

import pytest

from crease.functions.measures import exact_ratio
from crease.operators import auction, batting, bowling, players, teams
from league import T0, delivery, league, sheet

LATER = T0 + dt.timedelta(days=2)

DELIVERIES = [
    # match 1: Bravo (2) bats first against Alpha (1)
    delivery(1, 1, 1, 1, 2, 1, striker=1, non_striker=4, bowler=2, runs=4),
    delivery(1, 1, 1, 1, 2, 1, striker=1, non_striker=4, bowler=2, runs=4),  # repeated row
    delivery(1, 1, 1, 2, 2, 1, striker=1, non_striker=4, bowler=2, runs=0),
    delivery(1, 1, 2, 2, 2, 1, striker=4, non_striker=1, bowler=2, runs=0),
    delivery(1, 1, 2, 3, 2, 1, striker=4, non_striker=1, bowler=2, runs=None),  # runs not recorded
    delivery(1, 2, 1, 2, 1, 2, striker=2, non_striker=3, bowler=1, runs=6),
    # match 2: Alpha bats first
    delivery(2, 1, 1, 1, 1, 2, striker=3, non_striker=2, bowler=1, runs=1),
    delivery(2, 2, 1, 1, 2, 1, striker=1, non_striker=4, bowler=3, runs=2),
    # match 3
    delivery(3, 1, 1, 1, 2, 1, striker=1, non_striker=4, bowler=3, runs=0),
    delivery(3, 2, 1, 1, 1, 2, striker=2, non_striker=3, bowler=1, runs=1),
]

DISMISSALS = [
    (1, 1, 1, 2, 1, "caught", 3),
    (1, 1, 1, 2, 1, "caught", 3),  # repeated row
    (1, 1, 2, 2, 4, "Bowled ", None),  # capitalised, padded kind
    (2, 1, 1, 1, 2, "run out", 4),  # the non-striker is out
    (3, 1, 1, 1, None, "caught", 2),  # no player recorded
]

EXTRAS = [(1, 1, 1, 1, "wides", 1), (1, 1, 1, 1, " Byes", 2)]

SHEETS = [
    sheet(1, 2, 1, 1, 1, 2, "bat", 1, 2),
    sheet(2, 1, 2, 2, 2, 2, "bat", 1, 2, updated_at=T0),  # superseded by the correction below
    sheet(2, 1, 2, 2, 2, 2, "bat", 1, 1, updated_at=LATER),
    sheet(3, 2, 1, 3, 3, 1, "field", 3, 1),
    sheet(3, 2, 1, 3, 3, 1, "field", 3, 1),  # exact repeat
    sheet(4, 2, 3, 3, 3, None, None, 2, None),
]

SQUADS = [(1, 3, "Player", 2), (3, 1, "Captain", 1), (3, 2, "Player", 2), (3, 4, "Keeper", 2), (4, 1, "Player", 2)]


@pytest.fixture(scope="module")
def t(spark):
    return league(spark, ball_by_ball=DELIVERIES, wicket_taken=DISMISSALS, extra_runs=EXTRAS,
                  match_info=SHEETS, player_match=SQUADS)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_runs_per_innings_keeps_namesakes_apart(t):
    assert rows(batting.runs_per_innings(t)) == [
        (1, "Ash", 6, 3, 2.0), (2, "Bo", 7, 2, 3.5), (3, "Ash", 1, 1, 1.0), (4, "Cy", 0, 1, 0.0),
    ]


def test_wickets_per_innings_counts_every_kind_once(t):
    assert rows(bowling.wickets_per_innings(t)) == [(1, "Ash", 1, 1, 1.0), (2, "Bo", 2, 1, 2.0), (3, "Ash", 1, 1, 1.0)]


def test_team_year_over_year_uses_the_calendar_year_before(t):
    assert rows(teams.team_year_over_year(t)) == [
        (1, 2011, 6, 0, None, None, "No Previous Data"),
        (1, 2012, 1, 1, 6, 0, "Worse"),
        (1, 2014, 1, 0, None, None, "No Previous Data"),
        (2, 2011, 4, 2, None, None, "No Previous Data"),
        (2, 2012, 2, 0, 4, 2, "Worse"),
        (2, 2014, 0, 0, None, None, "No Previous Data"),
    ]


def test_bowler_venue_rank_ties_share_a_rank(t):
    assert rows(bowling.bowler_venue_rank(t)) == [
        ("North", 1, 0.5, 2), ("North", 2, 2.0, 1), ("North", 3, 0.0, 3), ("South", 1, 0.0, 1), ("South", 3, 0.0, 1),
    ]


def test_team_win_percentage_uses_latest_sheet(t):
    got = {r.team_name: r.win_percentage for r in teams.team_win_percentage(t).collect()}
    assert got.keys() == {"Alpha", "Bravo", "Charlie"}
    assert got["Alpha"] == pytest.approx(200 / 3)
    assert got["Bravo"] == pytest.approx(100 / 3)
    assert got["Charlie"] is None


def test_toss_impact(t):
    assert rows(teams.toss_impact(t)) == [("North", "bat", 2, 1, 50.0), ("South", "field", 1, 1, 100.0)]


def test_batting_shortlist_ignores_non_striker_dismissals(t):
    assert rows(batting.batting_shortlist(t, min_matches=1, min_average=0, min_strike_rate=0)) == [
        (1, "Ash", 3, 6, 150.0, 6.0), (4, "Cy", 1, 0, 0.0, 0.0),
    ]


def test_team_season_runs_adds_every_extras_row(t):
    assert teams.team_season_runs(t, "Bravo", 1).first().total_runs == 4 + 1 + 2
    assert teams.team_season_runs(t, "Delta", 1).first().total_runs is None


def test_team_season_wins_ignores_outcome_type(t):
    assert teams.team_season_wins(t, "Alpha", 2014).first().wins == 1
    assert teams.team_season_wins(t, "Nobody", 2014).first().wins == 0


def test_senior_player_count_strict_birth_year(t):
    assert players.senior_player_count(t, 1989, 2014).first().player_count == 1


def test_matches_by_second_team_by_name_and_id(t):
    assert [r.match_id for r in teams.matches_by_second_team(t, "Bravo").collect()] == [2]
    assert sorted(r.match_id for r in teams.matches_by_second_team(t, 1).collect()) == [1, 3]


def test_batting_scorecard_balls_exclude_wides(t):
    card = {(r.match_id, r.innings_no, r.player_id): r for r in batting.batting_scorecard(t).collect()}
    ash = card[(1, 1, 1)]
    assert (ash.runs, ash.balls, ash.fours, ash.how_out) == (4, 1, 1, "caught")
    assert card[(1, 1, 4)].how_out == "bowled"
    assert card[(1, 1, 4)].runs == 0


def test_exact_ratio_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame([(23, 160), (1, 8), (-1, 8), (5, 0), (2, 3)], "a long, b long")
    got = [r.x for r in df.select(exact_ratio("a", "b", 2, scale=100).alias("x")).collect()]
    assert got == [14.38, 12.5, -12.5, None, 66.67]
    got = [r.x for r in df.select(exact_ratio("a", "b", 2).alias("x")).collect()]
    assert got == [0.14, 0.13, -0.13, None, 0.67]


def test_empty_league_gives_one_row_aggregates(spark):
    empty = league(spark)
    assert teams.team_season_runs(empty, "Alpha", 1).first().total_runs is None
    assert teams.team_season_wins(empty, "Alpha", 2011).first().wins == 0
    assert players.senior_player_count(empty).first().player_count == 0
    assert batting.runs_per_innings(empty).count() == 0


def test_short_key_reproduces_the_original_partial_key_join(t):
    assert rows(teams.team_year_over_year(t, short_key=True)) == [
        (1, 2011, 12, 2, None, None, "No Previous Data"),
        (1, 2012, 1, 1, 12, 2, "Worse"),
        (1, 2014, 1, 0, None, None, "No Previous Data"),
        (2, 2011, 4, 4, None, None, "No Previous Data"),
        (2, 2012, 2, 1, 4, 4, "Worse"),
        (2, 2014, 0, 0, None, None, "No Previous Data"),
    ]
    assert rows(bowling.bowler_venue_rank(t, short_key=True)) == [
        ("North", 1, 1.5, 2), ("North", 2, 4.0, 1), ("North", 3, 1.0, 3), ("South", 1, 0.0, 1), ("South", 3, 0.0, 1),
    ]
    assert rows(players.elite_all_rounders(t, 0, 1, short_key=True)) == [(1, "Ash", 6, 1), (2, "Bo", 7, 1)]
    assert rows(players.elite_all_rounders(t, 0, 1)) == [(1, "Ash", 6, 1), (2, "Bo", 7, 2)]


def test_top_strike_rates_of_the_latest_seasons(t):
    assert [tuple(r) for r in batting.top_strike_rates(t, last_seasons=2, k=2).collect()] == [(1, "Ash", 2, 2, 100.0), (2, "Bo", 1, 1, 100.0)]
    assert [tuple(r) for r in batting.top_strike_rates(t, last_seasons=1).collect()] == [(2, "Bo", 1, 1, 100.0), (1, "Ash", 0, 1, 0.0)]


def test_batting_consistency_over_matches(t):
    got = {r.player_id: r.consistency_index for r in batting.batting_consistency(t).collect()}
    assert got == {1: pytest.approx((8 / 3) ** 0.5), 2: 2.5, 3: 0.0, 4: 0.0}


def test_batter_venue_performance_per_venue_id(t):
    assert rows(batting.batter_venue_performance(t, min_innings=1)) == [
        (1, "Ash", 1, "North", 4, 1, 4.0), (1, "Ash", 2, "North", 2, 1, 2.0), (1, "Ash", 3, "South", 0, 1, 0.0),
        (2, "Bo", 1, "North", 6, 1, 6.0), (2, "Bo", 3, "South", 1, 1, 1.0), (3, "Ash", 2, "North", 1, 1, 1.0), (4, "Cy", 1, "North", 0, 1, 0.0),
    ]
    assert batting.batter_venue_performance(t, min_innings=2).count() == 0


def test_wickets_by_venue_and_style(t):
    assert rows(bowling.bowler_venue_wickets(t)) == [(1, "Ash", 2, "North", 1), (2, "Bo", 1, "North", 2), (3, "Ash", 3, "South", 1)]
    assert [tuple(r) for r in bowling.wickets_by_bowling_style(t).collect()] == [("spin", 2), ("pace", 1)]


def test_dense_rank_leaves_no_gap_after_a_tie(spark):
    balls = [delivery(1, 1, 1, b, 1, 2, striker=9, non_striker=8, bowler=b, runs=0) for b in (1, 2, 3)]
    outs = [(1, 1, 1, b, 9, "bowled", None) for b in (1, 2)]
    tied = league(spark, ball_by_ball=balls, wicket_taken=outs, match_info=[sheet(1, 1, 2, 1, 1, None, None, 1, 1)])
    assert rows(bowling.bowler_venue_dense_rank(tied)) == [("North", 1, 1.0, 1), ("North", 2, 1.0, 1), ("North", 3, 0.0, 2)]
    assert rows(bowling.bowler_venue_rank(tied)) == [("North", 1, 1.0, 1), ("North", 2, 1.0, 1), ("North", 3, 0.0, 3)]


def test_team_venue_record_counts_no_loss_after_a_tie_or_no_result(t):
    assert rows(teams.team_venue_record(t, 2)) == [("North", 1, 1), ("South", 0, 0)]


def test_all_rounders_above_means_and_thresholds(t):
    # Runs a ball: 1.5, 3.5, 1 and 0, so batter 1 only equals the mean.
    assert rows(players.above_average_all_rounders(t)) == [(2, "Bo", 3.5, 2)]
    assert rows(players.all_rounders(t, 1, 1)) == [(1, "Ash", 6, 1), (2, "Bo", 7, 2)]
    assert rows(players.all_rounders(t, 0, 2)) == [(2, "Bo", 7, 2)]


def test_win_influence_merges_namesakes(t):
    assert rows(players.batter_appearances(t)) == [
        (1, "Ash", 2, 2), (1, "Bo", 1, 2), (1, "Cy", 2, 2), (2, "Ash", 1, 1), (2, "Ash", 2, 1), (3, "Ash", 2, 1), (3, "Bo", 1, 1),
    ]
    assert [tuple(r) for r in players.player_win_influence(t, 1, 1).collect()] == [("Cy", 1, 1, 100.0), ("Ash", 4, 2, 50.0), ("Bo", 2, 1, 50.0)]


def test_auction_lists_with_made_up_prices(spark, t):
    prices = spark.createDataFrame([(1, 13.0), (2, 47.0), (3, 0.5)], "player_id long, price double")
    assert rows(auction.top_players_by_role(t, 1, 1, 2)) == [("all-rounder", 2, "Bo", 7, 2, 47.0, 1), ("batter", 1, "Ash", 6, 1, 26.0, 1)]
    assert [tuple(r) for r in auction.value_for_money(t, prices, 2, 1, 1).collect()] == [
        (1, "Ash", "all-rounder", 26.0, 13.0, 2.0), (3, "Ash", "batter", 1.0, 0.5, 2.0),
    ]
    assert rows(auction.costly_inconsistent_players(t, prices)) == [(2, "Bo", 47.0, 2.5)]
    assert rows(auction.squad_budget_by_role(t, prices, {"batter": 1, "bowler": 1, "all-rounder": 1}, 1, 2)) == [
        ("all-rounder", 1, 47.0), ("batter", 1, 13.0), ("bowler", 0, 0.0),
    ]
