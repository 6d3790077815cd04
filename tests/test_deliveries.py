"""Totals over a log that repeats deliveries."""

from crease.functions.deliveries import innings_totals
from crease.sources.tables import SCHEMAS, Tables


def test_each_delivery_counts_once_whatever_its_runs_and_place(spark):
    places = [(1, 1), (1, 2), (1, 17), (1, 18), (4, 1), (5, 1), (20, 10), (21, 70)]
    runs = [0, 1, 7, 8, 13, None, -3, 2_000_000_000]
    balls = [(1, 1, over, ball, 1, 2, 1, 7, 8, 9, r, None) for (over, ball), r in zip(places, runs)]
    silent = (1, 2, 1, 1, 2, 1, 1, 5, 8, 9, None, None)
    log = spark.createDataFrame([*balls, *balls[:5], silent, silent], SCHEMAS["ball_by_ball"])
    got = innings_totals(Tables({"ball_by_ball": log}), "striker").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 7, 8, 7, 2_000_000_026), (1, 2, 5, 1, 0, None)]
