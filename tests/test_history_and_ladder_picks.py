"""The history baseline and the ladder pick reports against plain SQL and small made-up rows."""

import datetime as dt

import pytest

from draftwise.plans import history, ladder_picks
from tests.conftest import assert_same_as_sql, tables_dir

CASES = [
    (history.history_baseline, history.HISTORY_BASELINE_SQL),
    (ladder_picks.ladder_vs_pro_picks, ladder_picks.LADDER_VS_PRO_SQL),
    (ladder_picks.substitute_champions, ladder_picks.SUBSTITUTES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_against_sql(spark, fn, sql, scale):
    assert_same_as_sql(fn(spark, tables_dir(scale)), sql, scale)


def test_a_record_covers_strictly_earlier_picks(spark):
    at = [dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 1, 12), dt.datetime(2026, 1, 3), None]
    rows = [(i, 7, t, int(i != 1)) for i, t in enumerate(at)]
    picks = spark.createDataFrame(rows, "id int, champion int, start timestamp_ntz, won int")
    got = {r.id: (r.games, r.wins) for r in history.with_earlier_record(picks).collect()}
    assert got == {0: (0, 0), 1: (0, 0), 2: (2, 1), 3: (3, 2), 4: (0, 0)}


def test_accuracy_stands_beside_the_more_frequent_winner(spark):
    scores = spark.createDataFrame([(1, 1), (0, 0), (1, 0), (0, 0)], "prediction int, result_binary int")
    assert tuple(history.baseline_accuracy(scores).first()) == (4, 0.75, 0.75)
