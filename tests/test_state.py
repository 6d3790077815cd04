"""Saved tables, versioned merges and restartable streams: reruns and replays change nothing."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from crease.operators import ingest
from crease.sources.sinks import AppendLog, VersionedTable, near_matches, save_new_table
from crease.sources.tables import SCHEMAS
from league import T0, delivery, sheet


def fresh(name):
    return tempfile.mkdtemp(prefix=f"crease-{name}-")


def test_saved_table_reads_back_and_refuses_a_second_write(spark):
    df = spark.createDataFrame([("North", 1, 0)], "venue_name string, wins long, losses long")
    path = os.path.join(fresh("saved"), "record")
    back = save_new_table(df, "record_once", path)
    assert [tuple(r) for r in back.collect()] == [("North", 1, 0)]
    with pytest.raises(Exception):
        save_new_table(df, "record_once", path)


def test_versioned_table_rewrite_is_idempotent(spark):
    table = VersionedTable(spark, fresh("versions"), SCHEMAS["team"])
    assert table.read()[0] == 0
    rows = spark.createDataFrame([(1, "Alpha", "AL")], SCHEMAS["team"])
    table.write(rows, 1)
    table.write(rows, 1)
    version, current = table.read()
    assert version == 1 and current.count() == 1
    log = AppendLog(spark, fresh("log"), SCHEMAS["team"])
    log.write(rows, 1)
    log.write(spark.createDataFrame([(2, "Bravo", "BR")], SCHEMAS["team"]), 2)
    assert log.read(at_most=1)[1].count() == 1 and log.read()[1].count() == 2


def test_match_upserts_ignore_load_order_and_replays(spark):
    later = T0 + dt.timedelta(days=3)
    old = spark.createDataFrame([sheet(1, 1, 2, 1, 1, 1, "bat", 1, 1)], SCHEMAS["match_info"])
    new = spark.createDataFrame([sheet(1, 1, 2, 1, 1, 1, "bat", 1, None, updated_at=later)], SCHEMAS["match_info"])
    a = ingest.upsert_match_results(spark, [old, new, old], fresh("upsert-a")).collect()
    b = ingest.upsert_match_results(spark, [new, old], fresh("upsert-b")).collect()
    assert a == b and len(a) == 1 and a[0].match_winner is None


def test_merges_read_only_ranges_that_hold_a_match_of_the_batch(spark):
    stored = spark.range(10_000).withColumnRenamed("id", "match_id")
    batch = spark.createDataFrame([(3,), (9_998,), (9_999,), (None,)], "match_id long")
    near = {r.match_id for r in near_matches(stored, batch).collect()}
    assert {3, 9_998, 9_999} <= near and len(near) < 400
    assert near_matches(stored, batch.where("match_id is null")).count() == 0
    assert near_matches(stored, batch.where("match_id = 3")).count() == 1


def test_match_merge_writes_only_newer_sheets(spark):
    def load(*rows):
        return spark.createDataFrame([sheet(m, 1, 2, 1, 1, 1, "bat", 1, 1, updated_at=at) for m, at in rows], SCHEMAS["match_info"])

    later = T0 + dt.timedelta(days=3)
    table = ingest.MatchTable(spark, fresh("match-table"))
    table.merge(load((1, T0), (2, later), (3, T0)))
    table.merge(load((1, later), (2, T0), (3, T0), (4, T0), (4, later)))
    assert sorted((r.match_id, r.updated_at) for r in table.log.part(2).collect()) == [(1, later), (4, later)]
    table.merge(load((5, T0)), 2)  # a replayed part changes nothing
    assert sorted((r.match_id, r.updated_at) for r in table.read().collect()) == [(1, later), (2, later), (3, T0), (4, later)]


def test_career_merge_counts_each_delivery_once_in_any_order(spark):
    rows = [
        delivery(1, 1, 1, 1, 1, 2, 10, 11, 20, 4),
        delivery(1, 1, 1, 2, 1, 2, 10, 11, 20, None),
        delivery(1, 2, 1, 1, 2, 1, 20, 21, 10, 6),
        delivery(2, 1, 1, 1, 1, 2, 10, 11, 20, 1),
    ]
    first = spark.createDataFrame(rows[:2] + rows[:1], SCHEMAS["ball_by_ball"])  # a repeat inside the batch
    second = spark.createDataFrame(rows[1:], SCHEMAS["ball_by_ball"])  # overlaps the first batch
    forward = ingest.career_batting_totals_merge(spark, [first, second, second], fresh("merge-a"))
    backward = ingest.career_batting_totals_merge(spark, [second, first], fresh("merge-b"))
    expected = [(10, 5, 3, 2), (20, 6, 1, 1)]
    assert sorted(tuple(r) for r in forward.collect()) == expected
    assert sorted(tuple(r) for r in backward.collect()) == expected


def test_career_merge_stopped_between_its_writes_loses_no_batch(spark, monkeypatch):
    first = spark.createDataFrame([delivery(1, 1, 1, 1, 1, 2, 10, 11, 20, 4)], SCHEMAS["ball_by_ball"])
    second = spark.createDataFrame([delivery(2, 1, 1, 1, 1, 2, 10, 11, 20, 6)], SCHEMAS["ball_by_ball"])
    root = fresh("merge-stopped")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(ingest, "add_to_batting_totals", stop)
        with pytest.raises(RuntimeError):
            ingest.career_batting_totals_merge(spark, [first], root)
    totals = ingest.career_batting_totals_merge(spark, [second], root)
    assert [tuple(r) for r in totals.collect()] == [(10, 10, 2, 2)]


def test_publishing_again_adds_a_version_and_deletes_nothing(spark):
    root = fresh("publish")
    good = spark.createDataFrame([(1, "Alpha", "AL")], SCHEMAS["team"])
    bad = spark.createDataFrame([(9, "Zed", "ZZ", "unknown")], "team_id long, team_name string, short_code string, reason string")
    first = ingest.publish(ingest.Checked(good, bad), root)
    again = ingest.publish(ingest.Checked(good.union(good.limit(0)), bad), root)
    assert first.count() == again.count() == 1
    versions = sorted(os.listdir(os.path.join(root, "clean")))
    assert len(versions) == 2 and all(v.startswith("v00000000") for v in versions)
