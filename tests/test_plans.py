"""Physical plans: no nested-loop or Cartesian joins, no Python in the hot path, pruned scans."""

import contextlib
import io
import os
import re

import pytest
from crease.operators import auction, batting, bowling, market, players, teams
from crease.sources.tables import Tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def t(spark):
    return Tables.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.mark.parametrize(
    "build",
    [
        teams.team_win_percentage, teams.season_points_table, players.all_rounders, batting.batting_shortlist,
        bowling.bowler_venue_rank, teams.team_year_over_year, players.above_average_all_rounders,
        batting.batting_partnerships, bowling.hand_vs_style_matchups,
    ],
)
def test_no_nested_loop_cartesian_or_python(t, build):
    plan = plan_of(build(t))
    for banned in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan


def test_top_k_is_planned_without_a_full_sort(t):
    assert "TakeOrderedAndProject" in plan_of(batting.top_strike_rates(t))


def test_scan_reads_only_the_needed_columns(t):
    plan = plan_of(batting.runs_per_innings(t))
    assert "ReadSchema: struct<match_id:bigint,innings_no:int,over_id:int,ball_id:int,striker:bigint,runs_scored:int>" in plan


def test_season_filter_reaches_the_scan(t):
    plan = plan_of(teams.team_season_wins(t, "Alpha", 2013))
    assert "PushedFilters: [IsNotNull(season_year), EqualTo(season_year,2013)" in plan


@pytest.mark.parametrize(
    "build",
    [
        bowling.extras_conceded, bowling.wickets_by_bowling_style, bowling.bowler_venue_totals,
        players.all_rounders, auction.role_scores, market.player_matches,
    ],
)
def test_no_task_remembers_every_delivery(t, build):
    """Copies are dropped where few rows are left, not among all deliveries."""
    assert not re.search(r"Keys \[4\]: \[match_id#\d+L, innings_no#\d+, over_id#\d+, ball_id#\d+\]", plan_of(build(t)))
