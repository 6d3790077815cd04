"""Approximate aggregates checked against exact brute-force answers within their stated error."""

from collections import defaultdict

import pytest

from compare import duckdb_rows
from crease.operators import approx
from crease.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_batters_within_five_percent(spark, location):
    got = {r.venue_id: r.batters for r in approx.approx_distinct_batters_per_venue(Tables.load(spark, location)).collect()}
    _, exact = duckdb_rows(location, approx.APPROX_DISTINCT_BATTERS_PER_VENUE_EXACT_SQL)
    assert set(got) == {v for v, _ in exact}
    for venue, n in exact:
        assert abs(got[venue] - n) <= 0.05 * n


def test_innings_quantiles_have_the_share_they_stand_for(spark, location):
    got = approx.approx_innings_total_quantiles(Tables.load(spark, location)).collect()
    _, rows = duckdb_rows(location, approx.APPROX_INNINGS_TOTALS_EXACT_SQL)
    by_season = defaultdict(list)
    for season, total in rows:
        by_season[season].append(total)
    assert {r.season_year for r in got} == set(by_season)
    for r in got:
        totals = by_season[r.season_year]
        assert r.innings == len(totals)
        for value, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            error = {x: abs(sum(1 for y in totals if y <= x) / len(totals) - q) for x in set(totals)}
            # Tied totals can make the share jump over q; then no total is within 0.01.
            assert error[value] <= 0.01 or min(error.values()) > 0.01
            assert error[value] == pytest.approx(min(error.values()))


def test_most_active_batters_cover_the_clear_leaders(spark, location):
    k = 20
    got = approx.approx_most_active_batters(Tables.load(spark, location), k).collect()
    _, exact = duckdb_rows(location, approx.APPROX_MOST_ACTIVE_BATTERS_EXACT_SQL)
    total = sum(n for _, n in exact)
    counts = dict(exact)
    assert len(got) == min(k, len(exact))
    for r in got:
        assert abs(r.balls - counts[r.player_id]) <= 0.001 * total
    kth = sorted(counts.values(), reverse=True)[min(k, len(counts)) - 1]
    must = {p for p, n in counts.items() if n > kth + 0.002 * total}
    assert must <= {r.player_id for r in got}
