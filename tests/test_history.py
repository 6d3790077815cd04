"""Match sheet versions that arrive late, repeated and in any order, and gaps in delivery logs. All data is made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from crease.operators.history import SheetHistory, valid_at
from crease.sources.sinks import run_folder
from crease.sources.tables import SCHEMAS
from league import T0, delivery, sheet

HOUR = dt.timedelta(hours=1)


def version(match, hours, winner, margin=None):
    return sheet(match, 1, 2, 1, 1, None, None, 1, winner, win_margin=margin, updated_at=T0 + hours * HOUR)


def merged(spark, *loads):
    history = SheetHistory(spark, run_folder(spark, "test_history"))
    for load in loads:
        history.merge(spark.createDataFrame(load, SCHEMAS["match_info"]))
    return history


def rows(history):
    columns = history.read().select("match_id", "updated_at", "version", "valid_to", "changed_columns")
    hours = lambda at: at and int((at - T0) / HOUR)
    return sorted((r[0], hours(r[1]), r[2], hours(r[3]), r[4]) for r in columns.collect())


def test_late_versions_correct_their_neighbours(spark):
    first, middle, last, other = version(1, 0, 1), version(1, 5, None, 3), version(1, 9, 2, 3), version(2, 1, 1)
    expected = [(1, 0, 1, 5, []), (1, 5, 2, 9, ["win_margin", "match_winner"]), (1, 9, 3, None, ["match_winner"]), (2, 1, 1, None, [])]
    assert rows(merged(spark, [last, first, other])) == [(1, 0, 1, 9, []), (1, 9, 2, None, ["win_margin", "match_winner"]), (2, 1, 1, None, [])]
    assert rows(merged(spark, [last, first, other], [middle], [first, first, other], [])) == expected
    assert rows(merged(spark, [other, middle], [last], [first])) == expected


def test_known_versions_write_no_row_and_one_version_holds_at_a_time(spark):
    history = merged(spark, [version(1, 0, 1), version(1, 5, 2), version(2, 1, 1)], [version(2, 1, 1)])
    assert history.log.part(2).count() == 0
    at = lambda hours: sorted((r.match_id, r.version) for r in valid_at(history.read(), F.lit(T0 + hours * HOUR)).collect())
    assert [at(-1), at(0), at(4), at(5)] == [[], [(1, 1)], [(1, 1), (2, 1)], [(1, 2), (2, 1)]]


def test_any_split_of_the_loads_gives_the_same_history(spark):
    r = random.Random(3)
    versions = [version(m, h, r.choice([1, 2, None])) for m in range(4) for h in r.sample(range(50), 6)]
    expected = rows(merged(spark, versions))
    r.shuffle(versions)
    assert rows(merged(spark, versions[:7], versions[5:15], versions[12:])) == expected
