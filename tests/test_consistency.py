"""Hand-worked season averages that differ by one hundredth."""

from crease.operators import batting


def test_an_average_one_hundredth_above_the_league_counts(spark, monkeypatch):
    # Made-up season totals: 49 runs in 3 seasons average 16.33, and 408 in 25 average 16.32.
    rows = [(1, y, 16 if y else 17) for y in range(3)] + [(2, y, 17 if y < 8 else 16) for y in range(25)]
    seasons = spark.createDataFrame(rows, "player_id long, season_year int, runs_in_season long")
    monkeypatch.setattr(batting, "batter_season_runs", lambda t: seasons)
    monkeypatch.setattr(batting, "names", lambda t: spark.createDataFrame([(1, "A"), (2, "B")], "player_id long, player_name string"))
    assert [r.player_id for r in batting.consistent_batters(None).collect()] == [1]
