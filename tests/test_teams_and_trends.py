"""Team combinations, swaps, ladder ranks, champion strengths and trend breaks."""

import datetime as dt
import random

import numpy as np
import pytest

from draftwise.plans import combinations, ranks, strength, trends
from tests.conftest import assert_same_as_sql, tables_dir

CASES = [
    (combinations.winning_combinations, combinations.WINNING_COMBINATIONS_SQL),
    (combinations.champion_swaps, combinations.CHAMPION_SWAPS_SQL),
    (ranks.ladder_rank_stats, ranks.LADDER_RANK_STATS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
def test_against_sql(spark, fn, sql, scale):
    assert_same_as_sql(fn(spark, tables_dir(scale)), sql, scale)


def _matches(spark, n, seed, advantage=0.3):
    """Games whose winner follows hidden strengths (made up for the test)."""
    rng = np.random.default_rng(seed)
    hidden = np.linspace(-0.8, 0.8, 14)
    rows = []
    for k in range(n):
        picks = rng.choice(14, 10, replace=False)
        odds = advantage + hidden[picks[:5]].sum() - hidden[picks[5:]].sum()
        start = dt.datetime(2026, 1 + k * 4 // n, 1 + k % 27)
        rows.append((picks[:5].tolist(), picks[5:].tolist(), int(rng.random() < 1 / (1 + np.exp(-odds))), start))
    rows.append(([1, 2, 3, 4], [5, 6, 7, 8, 9], 1, start))
    return rows, hidden, spark.createDataFrame(
        rows, "Blue_champions array<int>, Red_champions array<int>, result_binary int, start timestamp_ntz"
    ).repartition(3)


def _vocab(spark, n=15):
    return spark.createDataFrame([(i, f"c{i:02}") for i in range(n)], "champion_idx int, champion string")


def test_matches_are_assembled_once_for_strengths_and_games(spark, tmp_path):
    _matches(spark, 200, 5)[2].write.parquet(str(tmp_path / "matches"))
    matches = spark.read.parquet(str(tmp_path / "matches"))
    result = strength.strengths_of(matches, _vocab(spark))
    assert matches.inputFiles() and not set(matches.inputFiles()) & set(result.inputFiles())


def test_planted_strengths_are_recovered_at_the_minimum(spark):
    rows, hidden, matches = _matches(spark, 4000, 1)
    got = {r.champion: r for r in strength.strengths_of(matches, _vocab(spark)).collect()}
    assert got["c14"].games == 0 and got["c14"].odds_factor == 1
    assert got[None].games == 4000 and sum(r.games for c, r in got.items() if c) == 40000
    fitted = np.log([got[None].odds_factor, *(got[f"c{i:02}"].odds_factor for i in range(14))])
    assert np.abs(fitted[1:] - hidden).max() < 0.15 and abs(fitted[0] - 0.3) < 0.1
    slope = fitted.copy()
    for blue, red, won, _ in rows[:-1]:
        x = np.zeros(15)
        x[0] = 1
        x[[b + 1 for b in blue]] += 1
        x[[r + 1 for r in red]] -= 1
        slope += x * (1 / (1 + np.exp(-x @ fitted)) - won)
    assert np.abs(slope).max() < 1e-4


def test_backtest_fits_each_month_to_the_earlier_ones(spark):
    rows, _, matches = _matches(spark, 1200, 2)
    got = {r.month: r for r in strength.backtest(matches, 15).collect()}
    assert sorted(got) == [dt.date(2026, m, 1) for m in (2, 3, 4)]
    for month, r in got.items():
        earlier = [x for x in rows[:-1] if x[3].date() < month]
        own = [x for x in rows[:-1] if (x[3].month, x[3].year) == (month.month, month.year)]
        assert (r.train_matches, r.test_matches) == (len(earlier), len(own))
        known = spark.createDataFrame([(*x[:3], 0) for x in earlier], "Blue_champions array<int>, Red_champions array<int>, result_binary int, first_model int")
        w = strength.fit_strengths(known, 15)[0]
        z = np.array([w[0] + w[[b + 1 for b in x[0]]].sum() - w[[c + 1 for c in x[1]]].sum() for x in own])
        y = np.array([x[2] for x in own])
        assert r.loss == pytest.approx((np.log1p(np.exp(-np.abs(z))) + np.maximum(z, 0) - z * y).mean(), rel=1e-6)
        assert r.accuracy == pytest.approx(100 * ((z > 0) == y).mean())
        assert r.majority_share == pytest.approx(100 * max(y.mean(), 1 - y.mean()))


def test_backtest_of_one_month_is_empty(spark):
    _, _, matches = _matches(spark, 30, 3)
    assert strength.backtest(matches.where("month(start) = 1"), 15).count() == 0


def _value(games, picks):
    p = picks / games
    return sum(n * np.log(q) for n, q in ((picks, p), (games - picks, 1 - p)) if n)


def test_cuts_are_the_best_of_all(spark):
    rng = random.Random(4)
    for _ in range(60):
        n = rng.randrange(1, 9)
        games = np.array([rng.choice([1, 50, 400]) for _ in range(n)])
        picks = np.array([int(g * rng.choice([0, 0.1, 0.5, 1])) for g in games])

        def total(cuts):
            edges = [*cuts, n]
            return sum(_value(games[a:b].sum(), picks[a:b].sum()) for a, b in zip(edges, edges[1:])) - 2 * np.log(n) * (len(cuts) - 1)

        every = [[0, *(i for i in range(1, n) if mask >> i & 1)] for mask in range(0, 1 << n, 2)]
        assert total(trends.best_cut(games, picks)) == pytest.approx(max(map(total, every)), abs=1e-6)


def test_planted_breaks_are_found_and_flat_series_have_none(spark):
    first = dt.date(2026, 1, 5)
    rows = []
    for d in range(120):
        day = first + dt.timedelta(days=d)
        rows += [(1, day, "flat", 1000, 100), (1, day, "rises", 1000, 100 if d < 70 else 300), (2, day, "rises", 1000, None if d % 9 else 50)]
    rows += [rows[1], (1, first, "never", 0, 0), (1, first, "wrong", 5, 6)]
    daily = spark.createDataFrame(rows, "server_id bigint, day date, champion string, games int, picks int")
    got = sorted(tuple(r) for r in trends.popularity_segments(daily).collect())
    at = lambda d: first + dt.timedelta(days=d)
    assert got == [
        (1, "flat", 1, at(0), at(119), 120_000, 12_000, 0.1),
        (1, "rises", 1, at(0), at(69), 70_000, 7_000, 0.1),
        (1, "rises", 2, at(70), at(119), 50_000, 15_000, 0.3),
        (2, "rises", 1, at(0), at(117), 14_000, 700, 0.05),
    ]


def test_every_usable_day_lies_in_one_segment(spark):
    root = tables_dir("sf0.001")
    table = spark.read.parquet(f"{root}/daily_picks.parquet").where("games > 0 and picks between 0 and games").distinct()
    assert trends.trend_breaks(spark, root).agg({"games": "sum"}).first()[0] == table.agg({"games": "sum"}).first()[0]
