"""Learned models on a made-up league whose results follow a known rule."""

import datetime as dt
import random

from crease.operators import models
from league import DEFAULTS, T0, delivery, league, sheet


def made_up_league(spark, seasons=8, matches_per_season=30, seed=3):
    # Invented matches: the side batting first wins exactly when it makes 150 or more.
    rng = random.Random(seed)
    season_rows = [(s, 2010 + s, dt.date(2010 + s, 3, 20), dt.date(2010 + s, 5, 30)) for s in range(1, seasons + 1)]
    deliveries, sheets, match_id = [], [], 0
    for season in range(1, seasons + 1):
        for _ in range(matches_per_season):
            match_id += 1
            first, second = rng.sample([1, 2, 3, 4], 2)
            sixes = rng.randint(12, 38)
            for ball in range(1, sixes + 1):
                over = (ball - 1) // 2 + 1
                deliveries.append(delivery(match_id, 1, over, (ball - 1) % 2 + 1, first, second, 1, 2, 3, 6))
            deliveries.append(delivery(match_id, 2, 1, 1, second, first, 2, 1, 4, 1))
            winner = first if sixes * 6 >= 150 else second
            sheets.append(sheet(match_id, first, second, season, rng.randint(1, 3), first, "bat", 1, winner,
                                match_date=dt.date(2010 + season, 4, 1), updated_at=T0))
    return league(spark, ball_by_ball=deliveries, match_info=sheets, season=season_rows,
                  player=DEFAULTS["player"])


def test_win_model_learns_the_rule_on_held_out_seasons(spark):
    t = made_up_league(spark)
    predictions = models.win_probability_model(t, held_out_seasons=2)
    rows = predictions.collect()
    assert {r.season_year for r in rows} == {2017, 2018}
    assert len(rows) == 60
    assert all(0.0 <= r.p_batting_first_wins <= 1.0 for r in rows)
    scores = models.held_out_scores(predictions).first()
    assert scores.accuracy >= 0.9
    assert scores.auc >= 0.95


def test_role_clusters_cover_every_player_once(spark):
    t = made_up_league(spark, seasons=2, matches_per_season=10)
    clusters = models.player_role_clusters(t, clusters=2).collect()
    assert sorted(r.player_id for r in clusters) == [1, 2, 3, 4]
    by_player = {r.player_id: r for r in clusters}
    assert by_player[3].role == "bowler" and by_player[4].role == "bowler"


def test_chase_state_counts_legal_balls_extras_and_wickets(spark):
    # Invented: first innings makes 10 (a six and a four); the chase faces a wide, a two and a wicket.
    t = league(spark, ball_by_ball=[
        delivery(1, 1, 1, 1, 1, 2, 1, 2, 3, 6), delivery(1, 1, 1, 2, 1, 2, 1, 2, 3, 4),
        delivery(1, 2, 1, 1, 2, 1, 3, 4, 1, 0), delivery(1, 2, 1, 2, 2, 1, 3, 4, 1, 2),
        delivery(1, 2, 1, 3, 2, 1, 3, 4, 1, 0),
    ], extra_runs=[(1, 2, 1, 1, "Wides", 1)], wicket_taken=[(1, 2, 1, 3, 3, "bowled", None)])
    states = sorted(
        (r.ball_id, r.runs_needed, r.balls_left, r.wickets_left)
        for r in models.chase_states(t.deliveries, t.extras, t.dismissals).collect()
    )
    assert states == [(1, 10.0, 120.0, 10.0), (2, 8.0, 119.0, 10.0), (3, 8.0, 118.0, 9.0)]
