"""A tiny made-up league for golden tests: every name, id and score here is invented.

``league(spark, **tables)`` builds a ``Tables`` bundle from row tuples in each table's column
order; tables not given default to a small fixed set of dimensions and empty logs.
"""

from __future__ import annotations

import datetime as dt

from crease.sources.tables import SCHEMAS, TABLE_NAMES, Tables

D = dt.date
T0 = dt.datetime(2020, 4, 1, 14, 0, 0)

DEFAULTS = {
    "team": [(1, "Alpha", "AL"), (2, "Bravo", "BR"), (3, "Charlie", "CH"), (4, "Delta", "DE")],
    "season": [(1, 2011, D(2011, 3, 20), D(2011, 5, 30)), (2, 2012, D(2012, 3, 20), D(2012, 5, 30)),
               (3, 2014, D(2014, 3, 20), D(2014, 5, 30))],
    "venue": [(1, "North", "N", "X"), (2, "North", "N", "X"), (3, "South", "S", "X")],
    "bowling_style": [(1, "pace"), (2, "spin")],
    "player": [(1, "Ash", D(1988, 12, 31), "Right-hand bat", 1, "X"), (2, "Bo", D(1989, 1, 1), "Left-hand bat", 2, "X"),
               (3, "Ash", D(1985, 6, 1), "Right-hand bat", None, "X"), (4, "Cy", None, None, 1, "X")],
}


def delivery(match_id, innings, over, ball, batting, bowling, striker, non_striker, bowler, runs, position=1, at=T0):
    """A ball_by_ball row in column order."""
    return (match_id, innings, over, ball, batting, bowling, position, striker, non_striker, bowler, runs, at)


def sheet(match_id, team_1, team_2, season_id, venue_id, toss_winner, toss_decide, outcome_type, winner,
          match_date=D(2011, 4, 1), win_type="runs", win_margin=None, motm=None, updated_at=T0):
    """A match_info row in column order."""
    return (match_id, team_1, team_2, match_date, season_id, venue_id, toss_winner, toss_decide, win_type,
            win_margin, outcome_type, winner, motm, updated_at)


def league(spark, **tables) -> Tables:
    frames = {}
    for name in TABLE_NAMES:
        rows = tables.get(name, DEFAULTS.get(name, []))
        frames[name] = spark.createDataFrame(rows, SCHEMAS[name])
    return Tables(frames)
