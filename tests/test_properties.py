"""Laws that hold for any input: key invariances, synergy symmetries, exact splits."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from draftwise.functions.keys import pool_key, team_key
from draftwise.operators.models import synergy_scores_np
from draftwise.plans.datasets import split_matches

rosters = st.lists(st.integers(0, 163), min_size=10, max_size=10, unique=True)


@settings(max_examples=40, deadline=None)
@given(rosters, st.randoms())
def test_synergy_ignores_slot_order_and_swapping_negates(picks, rnd):
    emb = np.random.default_rng(0).integers(-64, 64, size=(164, 8)) / 64.0
    blue, red = np.asarray(picks[:5])[None, :], np.asarray(picks[5:])[None, :]
    sb, sr = synergy_scores_np(blue, red, emb)
    shuffled = np.asarray(rnd.sample(picks[:5], 5))[None, :]
    sb2, _ = synergy_scores_np(shuffled, red, emb)
    rb, rr = synergy_scores_np(red, blue, emb)
    assert sb[0] == sb2[0]
    assert (sb - sr)[0] == -(rb - rr)[0]
    brute = sum(emb[a] @ emb[b] for i, a in enumerate(picks[:5]) for j, b in enumerate(picks[:5]) if i != j)
    assert sb[0] == brute


@settings(max_examples=10, deadline=None)
@given(st.lists(rosters, min_size=1, max_size=6))
def test_keys_ignore_slot_order_and_sides(spark, drafts):
    rows = [(d[:5], d[5:], d[:5][::-1], d[5:][::-1]) for d in drafts]
    df = spark.createDataFrame(rows, "b array<int>, r array<int>, b2 array<int>, r2 array<int>")
    out = df.select(
        (team_key("b", "r") == team_key("r2", "b2")).alias("t"),
        (pool_key("b", "r") == pool_key("r2", "b2")).alias("p"),
    ).collect()
    assert all(r.t and r.p for r in out)


@settings(max_examples=8, deadline=None)
@given(st.integers(0, 60), st.integers(1, 9))
def test_splits_are_exact_disjoint_and_complete(spark, n, parts):
    df = spark.createDataFrame([(f"g{i}", "L") for i in range(n)], "gameid string, league string").repartition(parts)
    rows = split_matches(df, seed=3).collect()
    assert sorted(r.pos for r in rows) == list(range(n))
    test = [r for r in rows if r.split == "test"]
    assert len(test) == (20 * n) // 100
    assert all(r.pos < len(test) for r in test)
    assert len({r.gameid for r in rows}) == n
