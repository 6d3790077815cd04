"""Auction analyses on hand-worked lots. All players, prices and matches here are made up."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators import market
from crease.sources.tables import SCHEMAS, Tables, read_lots
from league import D, delivery, league, sheet

UTC = dt.timezone.utc


def lots_of(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS["auction_lot"])


def lot(lot_id, season, player, base, sold, team, year=2012, day=10, hour=9):
    return (lot_id, season, player, base, sold, team, dt.datetime(year, 2, day, hour, tzinfo=UTC))


@pytest.fixture(scope="module")
def t(spark):
    days = {1: D(2011, 4, 1), 2: D(2011, 4, 2), 3: D(2012, 2, 10), 4: D(2012, 4, 1)}
    sheets = [sheet(i, 1, 2, 1 if i < 3 else 2, 1, None, None, 1, 1, match_date=day) for i, day in days.items()]
    balls = [
        delivery(1, 1, 1, 1, 1, 2, 1, 2, 3, 4), delivery(1, 1, 1, 2, 1, 2, 1, 2, 3, 1),
        delivery(2, 1, 1, 1, 1, 2, 1, 2, 3, 1), delivery(2, 2, 1, 1, 2, 1, 3, 4, 1, None),
        delivery(3, 1, 1, 1, 1, 2, 1, 2, 3, 6),  # on the day of the auction
        delivery(4, 1, 1, 1, 1, 2, 1, 2, 3, 2),
    ]
    wickets = [(1, 1, 1, 2, 1, "bowled", None), (2, 2, 1, 1, None, "caught", 2), (2, 1, 1, 1, 2, "run out", 4)]
    return league(spark, ball_by_ball=balls, match_info=sheets, wicket_taken=wickets)


def test_dossier_knows_only_earlier_days_and_prices(spark, t):
    lots = lots_of(
        spark, lot(1, 1, 1, 20, 50, 1, year=2011), lot(2, 2, 1, 20, None, None, hour=9), lot(3, 2, 1, 20, 70, 1, hour=11),
        lot(4, 2, 1, 20, 90, 1, hour=11), lot(5, 2, 1, 20, 95, 1, hour=12), lot(6, 2, 3, 30, None, None), lot(7, 2, 99, 30, 40, 1),
    )
    got = {r.lot_id: (r.player_name, r.matches, r.runs, r.strike_rate, r.consistency_index, r.wickets, r.last_price)
           for r in market.auction_dossier(t, lots).collect()}
    record = ("Ash", 2, 6, 200.0, 2.0, 0)
    assert got == {
        1: ("Ash", 0, 0, None, None, 0, None), 2: (*record, 50), 3: (*record, 50), 4: (*record, 50), 5: (*record, 90),
        6: ("Ash", 2, 0, 0.0, None, 2, None), 7: (None, 0, 0, None, None, 0, None),
    }


def test_return_on_spend_counts_each_player_once(spark, t):
    lots = lots_of(spark, lot(1, 2, 1, 20, 60, 1), lot(2, 2, 1, 20, 20, 1, hour=12), lot(3, 2, 3, 20, 20, 1), lot(4, 2, 2, 20, None, None),
                   lot(5, 1, 2, 20, 0, 2))
    got = sorted(map(tuple, market.auction_return_on_spend(t, lots, min_runs=10, min_wickets=2).collect()))
    assert got == [(1, 2, None, 1, 0, None, 0, 0), (2, 1, "batter", 1, 80, 0.8, 8, 0), (2, 1, "bowler", 1, 20, 0.2, 0, 0)]


def test_price_index_compares_players_with_themselves(spark):
    # Prices double from season 5 to 3; season 4's only player was sold in no other.
    rows = [lot(1, 5, 1, 1, 10, 1, 2010), lot(2, 5, 2, 1, 300, 1, 2010), lot(3, 3, 1, 1, 20, 1, 2011), lot(4, 3, 2, 1, 600, 1, 2011),
            lot(5, 3, 8, 1, 9000, 1, 2011), lot(6, 4, 7, 1, 50, 1, 2012), lot(7, 4, 1, 1, 0, 1, 2012), lot(8, 4, 2, 1, None, None, 2012)]
    got = {r.season_id: (r.lots, r.price_index) for r in market.auction_price_index(lots_of(spark, *rows)).collect()}
    assert got == {5: (2, 1.0), 3: (3, pytest.approx(2.0)), 4: (1, None)}
    assert market.auction_price_index(lots_of(spark)).count() == 0


def test_price_index_is_the_least_squares_solution(spark):
    lots = read_lots(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    rows = [r for r in lots.collect() if r.sold_price]
    players, seasons = sorted({r.player_id for r in rows}), sorted({r.season_id for r in rows})
    design = np.zeros((len(rows), len(players) + len(seasons)))
    for i, r in enumerate(rows):
        design[i, players.index(r.player_id)] = design[i, len(players) + seasons.index(r.season_id)] = 1
    effects = np.linalg.lstsq(design, np.log([r.sold_price for r in rows]), rcond=None)[0][len(players):]
    first = min(rows, key=lambda r: r.auctioned_at).season_id
    expected = dict(zip(seasons, np.exp(effects - effects[seasons.index(first)])))
    got = {r.season_id: r.price_index for r in market.auction_price_index(lots).collect()}
    assert got == {s: pytest.approx(v, rel=1e-8) for s, v in expected.items()}


def test_expected_prices_beat_the_mean_and_ignore_the_latest_results(spark):
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    t, lots = Tables.load(spark, location), read_lots(spark, location)
    got = {r.lot_id: r for r in market.auction_price_model(t, lots).collect()}
    latest = F.year("auctioned_at") == 2024
    learning = lots.where(~latest & F.col("sold_price").isNotNull())
    mean = learning.agg(F.avg("sold_price")).first()[0]
    sold = [r for r in got.values() if r.sold_price is not None]
    assert len(got) == lots.where(latest).count() and learning.count() >= 1000
    assert np.mean([abs(r.saving) for r in sold]) <= 0.7 * np.mean([abs(mean - r.sold_price) for r in sold])
    # Other results of the latest auction: every lot sold for a made-up price.
    changed = lots.withColumn("sold_price", F.when(latest, 7).otherwise(F.col("sold_price"))).withColumn("team_id", F.when(latest, 1).otherwise(F.col("team_id")))
    again = {r.lot_id: r.expected_price for r in market.auction_price_model(t, changed).collect()}
    assert again == {k: pytest.approx(r.expected_price, rel=1e-9) for k, r in got.items()}


def test_prices_without_anything_to_learn_from(spark, t):
    only = market.auction_price_model(t, lots_of(spark, lot(1, 2, 1, 20, 60, 1), lot(2, 1, 1, 20, None, None, year=2011))).collect()
    assert [(r.lot_id, r.expected_price, r.saving) for r in only] == [(1, None, None)]
    one = market.auction_price_model(t, lots_of(spark, lot(1, 2, 1, 20, 60, 1), lot(2, 1, 1, 20, 40, 1, year=2011))).collect()
    assert one[0].expected_price == pytest.approx(40)
    assert market.auction_price_model(t, lots_of(spark)).count() == 0
