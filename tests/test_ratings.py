"""Ratings against dense solutions and hand-worked matches. All leagues here are made up."""

import datetime as dt
import os

import numpy as np
import pytest

from crease.functions.least_squares import two_way_effects
from crease.operators import ratings
from crease.sources.sinks import bucketed
from crease.sources.tables import Tables
from league import D, delivery, league, sheet


def _dense(cells, penalty):
    """(row effects, column effects) from the normal equations."""
    rows, cols = sorted({c[0] for c in cells}), sorted({c[1] for c in cells})
    n = len(rows) + len(cols)
    left, right = np.eye(n) * penalty, np.zeros(n)
    for r, c, count, total in cells:
        i, j = rows.index(r), len(rows) + cols.index(c)
        left[[i, j], [i, j]] += count
        left[i, j] += count
        left[j, i] += count
        right[[i, j]] += total
    x = np.linalg.solve(left, right)
    return dict(zip(rows, x)), dict(zip(cols, x[len(rows):]))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adjusted_ratings_are_the_penalised_least_squares_solution(spark, folder):
    t = Tables.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    balls = t.deliveries.where("runs_scored is not null").groupBy("striker", "bowler").agg({"runs_scored": "sum", "*": "count"}).collect()
    mean = sum(b["sum(runs_scored)"] for b in balls) / sum(b["count(1)"] for b in balls)
    batters, bowlers = _dense([(b.striker, b.bowler, b["count(1)"], b["sum(runs_scored)"] - mean * b["count(1)"]) for b in balls], 50)
    got = {(r.player_id, r.role): r.adjusted_runs_per_ball for r in ratings.opposition_adjusted_ratings(t).collect()}
    expected = {(p, "batter"): mean + e for p, e in batters.items()} | {(p, "bowler"): mean + e for p, e in bowlers.items()}
    assert got.keys() == expected.keys()
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-10


def test_adjusted_ratings_credit_runs_against_good_bowlers(spark):
    # Batters 1 and 2 both score 2 a ball, but 1 faces the bowler whom others can't score off.
    balls = [delivery(1, 1, over, ball, 1, 2, striker, 9, bowler, runs)
             for over, (striker, bowler, runs) in enumerate([(1, 11, 2), (2, 12, 2), (3, 11, 0), (3, 12, 4)], 1) for ball in range(1, 41)]
    got = {(r.player_id, r.role): r for r in ratings.opposition_adjusted_ratings(league(spark, ball_by_ball=balls), penalty=1).collect()}
    assert got[1, "batter"].adjusted_runs_per_ball > got[2, "batter"].adjusted_runs_per_ball + 1
    assert got[11, "bowler"].adjusted_runs_per_ball < got[12, "bowler"].adjusted_runs_per_ball - 1
    assert got[3, "batter"].balls == 80


def test_the_pairs_stay_in_place_while_effects_are_sought(spark):
    pairs = spark.range(1000).selectExpr("id % 37 AS row", "id % 41 AS col", "1D AS n")
    effects = pairs.groupBy("col").count().hint("merge")
    with bucketed(pairs, "col") as stored:
        joined = stored.hint("merge").join(effects, "col").groupBy("col").sum("n", "count")
        plan = joined._jdf.queryExecution().sparkPlan().toString() + joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1  # the effects' own
        assert joined.count() == 41
        assert sorted(stored.collect()) == sorted(pairs.collect())
    before = {table.name for table in spark.catalog.listTables()}
    batters, bowlers = two_way_effects(pairs.groupBy("row", "col").agg({"n": "sum"}).toDF("row", "col", "n").selectExpr("*", "row * n AS total"), 1)
    assert {table.name for table in spark.catalog.listTables()} == before
    assert (batters.count(), bowlers.count()) == (37, 41)


def test_adjusted_ratings_count_copies_of_deliveries_once(spark):
    balls = [delivery(m, 1, over, ball, 1, 2, 1 + ball % 2, 9, 11, ball % 7) for m in (1, 2) for over in range(1, 21) for ball in range(1, 18)]
    once, twice = (
        {(r.player_id, r.role): r for r in ratings.opposition_adjusted_ratings(league(spark, ball_by_ball=rows)).collect()}
        for rows in (balls, balls + balls[::3])
    )
    assert once[11, "bowler"].balls == twice[11, "bowler"].balls == len(balls)
    assert all(abs(once[k].adjusted_runs_per_ball - twice[k].adjusted_runs_per_ball) < 1e-12 for k in once)


def test_adjusted_ratings_without_runs_are_empty_and_need_a_penalty(spark):
    nothing = league(spark, ball_by_ball=[delivery(1, 1, 1, 1, 1, 2, 1, 2, 3, None)])
    assert ratings.opposition_adjusted_ratings(nothing).count() == 0
    with pytest.raises(ValueError, match="penalty"):
        ratings.opposition_adjusted_ratings(nothing, penalty=0)


def test_run_value_of_two_short_innings(spark):
    # Match 1: 4 runs, then a wicket. Match 2: 0 runs and one wide. Expected at the start: (4 + 1) / 2.
    balls = [delivery(1, 1, 1, 1, 1, 2, 1, 2, 5, 4), delivery(1, 1, 2, 1, 1, 2, 1, 2, 6, 0),
             delivery(2, 1, 1, 1, 1, 2, 2, 1, 5, None), delivery(2, 3, 1, 1, 1, 2, 2, 1, 5, 6)]
    t = league(spark, ball_by_ball=balls, extra_runs=[(2, 1, 1, 1, "wides", 1)], wicket_taken=[(1, 1, 2, 1, 1, "bowled", None)])
    got = {r.player_id: tuple(r)[1:] for r in ratings.player_run_value(t).collect()}
    assert got == {1: (2, 1.5, 0, 0.0), 2: (1, -1.5, 0, 0.0), 5: (0, 0.0, 2, 0.0), 6: (0, 0.0, 1, 0.0)}


def test_elo_restarts_each_season_and_follows_the_dates(spark):
    def match(i, season, day, winner, one=1, two=2):
        return sheet(i, one, two, season, 1, None, None, 1, winner, match_date=D(2011, 4, day))

    sheets = [match(1, 1, 9, 2), match(2, 1, 1, 1), match(3, 2, 1, 2), match(4, 1, 2, None), match(5, 1, 3, 7), match(6, 1, 3, 3, 3, 3)]
    got = {(r.season_id, r.team_id): (r.rating, r.matches) for r in ratings.team_elo_ratings_by_season(league(spark, match_info=sheets)).collect()}
    # Season 1: team 1 wins from equal ratings (+10), then team 2 beats the favourite.
    upset = 20 * (1 - 1 / (1 + 10 ** (20 / 400)))
    assert got == {(1, 1): (pytest.approx(1510 - upset), 2), (1, 2): (pytest.approx(1490 + upset), 2), (2, 1): (1490.0, 1), (2, 2): (1510.0, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_elo_equals_a_plain_replay(spark, folder):
    t = Tables.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    expected = {}
    for m in sorted(t.matches.collect(), key=lambda m: (m.match_date, m.match_id)):
        if m.team_1 == m.team_2 or m.match_winner not in (m.team_1, m.team_2):
            continue
        a, b = (m.season_id, m.team_1), (m.season_id, m.team_2)
        (ra, na), (rb, nb) = expected.get(a, (1500.0, 0)), expected.get(b, (1500.0, 0))
        change = 20 * ((m.match_winner == m.team_1) - 1 / (1 + 10 ** ((rb - ra) / 400)))
        expected[a], expected[b] = (ra + change, na + 1), (rb - change, nb + 1)
    got = {(r.season_id, r.team_id): (r.rating, r.matches) for r in ratings.team_elo_ratings_by_season(t).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == (pytest.approx(expected[k][0], abs=1e-9), expected[k][1]) for k in got)


def test_carryover_pairs_only_successive_years(spark):
    # Years 2011, 2012 and 2014 of three batters; runs per ball carry over exactly from 2011 to 2012.
    balls, sheets = [], []
    for season in (1, 2, 3):
        sheets.append(sheet(season, 1, 2, season, 1, None, None, 1, 1))
        balls += [delivery(season, 1, player, b, 1, 2, player, 9, 20, player if season < 3 else 6) for player in (1, 2, 3) for b in range(1, 3)]
    got = {r.measure: (r.pairs, r.carryover) for r in ratings.season_form_carryover(league(spark, ball_by_ball=balls, match_info=sheets), 2).collect()}
    assert got == {"runs_per_match": (3, pytest.approx(1.0)), "strike_rate": (3, pytest.approx(1.0)),
                   "wickets_per_match": (1, None), "runs_per_ball": (1, None)}
