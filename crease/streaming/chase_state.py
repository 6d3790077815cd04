"""Per-match state of the live chase win-probability stream, kept by Spark's state store.

The function here runs on executors, for all matches of a block in one call; the module is registered
with cloudpickle to travel by value with the query, so executors need no installed copy of the
library. It reproduces, for one match, the chase state that ``crease.operators.models.chase_states``
computes for a whole table (the tests hold the two to the same numbers).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import types as T

from crease.operators.models import CHASE_FEATURES, INNINGS_BALLS, INNINGS_WICKETS
from crease.streaming.blocks import in_blocks
from crease.streaming.innings_state import signature

# Extras that do not count as a legal ball.
ILLEGAL_EXTRAS = ("wides", "noballs")

# The chase after one second-innings delivery, before scoring.
CHASE_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()), T.StructField("innings_no", T.IntegerType()),
        T.StructField("over_id", T.IntegerType()), T.StructField("ball_id", T.IntegerType()),
        T.StructField("chasing_team", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in CHASE_FEATURES],
    ]
)

# The columns of an arriving row that the chase depends on.
EVENT_COLUMNS = [
    "source", "innings_no", "over_id", "ball_id", "team_batting", "runs_scored", "extra_type", "extra_runs",
    "player_out", "kind_out", "fielder", "arrival_ms",
]


def update_chase(key, rows, state):
    """Fold one match's newly arrived rows into its state and emit the chase state after each
    second-innings delivery whose state is new or has changed: a late first-innings run moves the
    target of the whole chase, a late extra or dismissal moves every ball after it. Deliveries that
    arrive ahead of the first innings wait until it gives a target.

    The state holds the deliveries of the first two innings (code = innings, over and ball), the states
    last emitted for second-innings ones, the extras and dismissal rows already counted, and the
    newest delivery arrival."""
    if state.exists:
        balls, emitted, extras, extras_seen, outs_seen, out_codes, last_arrival = state.get
    else:
        balls, emitted, extras, extras_seen, outs_seen, out_codes, last_arrival = {}, {}, [], set(), set(), [], None
    for source, innings, over, ball, team, runs, extra_type, extra_runs, player_out, kind_out, fielder, arrival in rows:
        if innings not in (1, 2):
            continue
        code = innings * 1_000_000 + over * 1000 + ball
        if source == "deliveries":
            if arrival is not None:
                last_arrival = arrival if last_arrival is None else max(last_arrival, arrival)
            if code not in balls:
                balls[code] = (runs or 0, team)
        elif source == "extras":
            sig = signature(innings, over, ball, extra_type, extra_runs)
            if sig not in extras_seen:
                extras_seen.add(sig)
                illegal = extra_type is not None and extra_type.strip(" ").lower() in ILLEGAL_EXTRAS
                extras.append((code, extra_runs or 0, illegal))
        elif source == "dismissals":
            sig = signature(innings, over, ball, player_out, kind_out, fielder)
            if sig not in outs_seen:
                outs_seen.add(sig)
                out_codes.append(code)
    codes = sorted(balls)
    first, second = [c for c in codes if c < 2_000_000], [c for c in codes if c >= 2_000_000]
    extra_runs_at, illegal_at, outs_at = {}, set(), {}
    for code, runs, illegal in extras:
        extra_runs_at[code] = extra_runs_at.get(code, 0) + runs
        if illegal:
            illegal_at.add(code)
    for code in out_codes:
        outs_at[code] = outs_at.get(code, 0) + 1
    target = sum(balls[c][0] + extra_runs_at.get(c, 0) for c in first) + 1
    current, runs, legal, wickets = {}, 0, 0, 0
    for code in second if first else []:
        runs += balls[code][0] + extra_runs_at.get(code, 0)
        legal += 0 if code in illegal_at else 1
        wickets += outs_at.get(code, 0)
        needed, balls_left, wickets_left = target - runs, max(INNINGS_BALLS - legal, 0), max(INNINGS_WICKETS - wickets, 0)
        current[code] = (needed * 1000 + balls_left) * 100 + wickets_left
        if emitted.get(code) != current[code]:
            yield (
                int(key[0]), 2, (code // 1000) % 1000, code % 1000, balls[code][1],
                float(needed), float(balls_left), float(wickets_left), needed * 6.0 / max(balls_left, 1),
            )
    state.update((balls, current, extras, extras_seen, outs_seen, out_codes, last_arrival))
    state.setTimeoutTimestamp(max(int(last_arrival or 0), state.getCurrentWatermarkMs()) + 1)


update_chases = in_blocks(update_chase, ["match_id"], EVENT_COLUMNS, CHASE_SCHEMA.names, {})

cloudpickle.register_pickle_by_value(sys.modules[__name__])
