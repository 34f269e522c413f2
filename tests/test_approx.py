"""Approximate statistics stay within their stated error bounds of the exact values."""

import math

from draftwise.plans import approx as X
from draftwise.plans.stats import PICK_BAN_RATES_SQL
from draftwise.plans.datasets import UNION_REGIONS_SQL
from tests.conftest import assert_same_as_sql, duck, tables_dir

SCALE = "sf0.01"


def test_distinct_matchups_within_two_percent(spark):
    r = X.approx_distinct_matchups(spark, tables_dir(SCALE)).first()
    exact, games = duck(SCALE).sql(
        f"SELECT count(DISTINCT array_to_string(list_sort(Blue_champions || Red_champions), '-')), count(*) "
        f"FROM ({UNION_REGIONS_SQL})").fetchall()[0]
    assert r.games == games
    assert abs(r.approx_distinct - exact) <= 0.02 * exact


def test_distinct_players_within_two_percent(spark):
    exact = {(a, b): (c, d) for a, b, c, d in duck(SCALE).sql(
        "SELECT region, tier, count(DISTINCT summonerName), count(*) FROM ladder_player_rows GROUP BY 1, 2").fetchall()}
    got = X.approx_distinct_players(spark, tables_dir(SCALE)).collect()
    assert len(got) == len(exact)
    for r in got:
        n, rows = exact[(r.region, r.tier)]
        assert r.rows == rows and abs(r.approx_players - n) <= 0.02 * n


def test_quantile_ranks_within_one_percent(spark):
    con = duck(SCALE)
    lengths = {}
    for league, gl in con.sql(
        "SELECT league, max(gamelength) FROM pro_player_rows WHERE gamelength IS NOT NULL AND league IS NOT NULL "
        "GROUP BY gameid, league").fetchall():
        lengths.setdefault(league, []).append(gl)
    for r in X.approx_gamelength_quantiles(spark, tables_dir(SCALE)).collect():
        vals = sorted(lengths[r.league])
        n = len(vals)
        assert r.games == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_top_champions_exact(spark):
    assert_same_as_sql(X.approx_top_champions(spark, tables_dir(SCALE)), X.TOP_CHAMPIONS_SQL, SCALE)


def test_sampled_pick_rate_within_bound(spark):
    exact = {c: (p, ) for c, p in duck(SCALE).sql(
        f"SELECT champion, pick_rate FROM ({PICK_BAN_RATES_SQL})").fetchall()}
    n = duck(SCALE).sql("SELECT count(DISTINCT gameid) FROM pro_player_rows").fetchall()[0][0]
    rows = X.approx_pick_rate_sample(spark, tables_dir(SCALE), 0.1, seed=5).collect()
    assert rows
    for r in rows:
        p = exact[r.champion][0]
        assert abs(r.approx_pick_rate - p) <= 4 * math.sqrt(p * (1 - p) / (0.1 * n)) + 0.002
    again = X.approx_pick_rate_sample(spark, tables_dir(SCALE), 0.1, seed=5).collect()
    assert sorted(rows) == sorted(again)
