"""Advice for drafts in progress against a plain search, and the last-pick backtest against SQL."""

import random

import numpy as np
import pytest

from draftwise.plans import drafts
from tests.conftest import assert_same_as_sql, duck, tables_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_last_pick_backtest_equals_sql(spark, scale):
    assert_same_as_sql(drafts.last_pick_backtest(spark, tables_dir(scale)), drafts.LAST_PICK_BACKTEST_SQL, scale)


def _score(team, vectors):
    return sum(float(vectors[a] @ vectors[b]) for a in team for b in team if a != b)


def _advice(blue, red, bans, vectors, names):
    """The five best picks of each side, by trying every pick and every reply."""
    out = []
    for side, own, other in (("Blue", blue, red), ("Red", red, blue)):
        if len(own) >= 5:
            continue
        free = [c for c in names if c not in {*blue, *red, *bans}]
        found = []
        for c in free:
            replies = [(-_score([*other, r], vectors), r) for r in free if r != c] if len(other) < 5 else []
            worst, reply = min(replies, default=(-_score(other, vectors), None))
            found.append((-(_score([*own, c], vectors) + worst), c, reply))
        for rank, (value, c, reply) in enumerate(sorted(found, key=lambda f: f[:2])[:5], start=1):
            out.append((side, rank, names[c], -value, names.get(reply)))
    return sorted(out)


def test_advice_equals_a_full_search_on_few_champions(spark):
    rng = random.Random(6)
    names = {i: f"champ {i}" for i in range(13)}
    vectors = np.array([[rng.randrange(-3, 4) / 4 for _ in range(3)] for _ in names])
    cases = {}
    for d in range(150):
        order = rng.sample(sorted(names), 13)
        b, r = rng.randrange(6), rng.randrange(6)
        cases[d] = (order[:b], order[b : b + r], order[b + r :][: rng.randrange(9)])
    alias = lambda c: "zero" if c == 0 else names[c]
    rows = [(d, [alias(c) for c in b] + [None], [alias(c) for c in r], [alias(c) for c in x] if x else None) for d, (b, r, x) in cases.items()]
    table = spark.createDataFrame(rows, "draft_id bigint, blue_picks array<string>, red_picks array<string>, bans array<string>").repartition(3)
    got = {d: [] for d in cases}
    vocab = spark.createDataFrame(list(names.items()), "champion_idx int, champion string")
    aliases = spark.createDataFrame([("zero", "champ 0")], "alias string, champion string")
    model = spark.createDataFrame([("synergy", i, v.tolist()) for i, v in enumerate(vectors)], "model string, champion_idx int, vector array<double>")
    for r in drafts.advise(table, vocab, aliases, model).collect():
        got[r.draft_id].append(tuple(r)[1:])
    for d, (b, r, x) in cases.items():
        assert sorted(got[d], key=lambda a: a[:2]) == _advice(b, r, x, vectors, names), d


def test_refused_drafts_name_their_reason(spark):
    names = [f"c{i}" for i in range(12)]
    rows = [
        (1, names[:6], [], []), (2, ["c1", "C2"], [], []), (3, ["c1"], ["c1"], []), (4, ["c1"], ["c2"], ["c2", "c3"]),
        (5, ["c1"], ["c2"], ["c3", "c3", None]), (6, None, None, None), (7, ["c1", "other"], [], []),
    ]
    table = spark.createDataFrame(rows, "draft_id bigint, blue_picks array<string>, red_picks array<string>, bans array<string>")
    vocab = spark.createDataFrame(list(enumerate(names)), "champion_idx int, champion string")
    aliases = spark.createDataFrame([("other", "c1")], "alias string, champion string")
    got = {r.draft_id: r.problem for r in drafts.encoded_drafts(table, vocab, aliases).collect()}
    assert got == {
        1: "more than five picks", 2: "unknown champion", 3: "champion picked twice", 4: "champion picked and banned", 5: None, 6: None,
        7: "champion picked twice",
    }


def test_every_open_draft_is_advised_or_refused(spark):
    root = tables_dir("odd")
    advised = {r[0] for r in drafts.draft_advice(spark, root).select("draft_id").distinct().collect()}
    refused = {r.draft_id for r in drafts.refused_drafts(spark, root).collect()}
    full = """SELECT draft_id FROM open_drafts WHERE list_count(coalesce(blue_picks, [])) = 5 AND list_count(coalesce(red_picks, [])) = 5"""
    complete = {r[0] for r in duck("odd").sql(full).fetchall()}
    everything = {r[0] for r in duck("odd").sql("SELECT draft_id FROM open_drafts").fetchall()}
    assert not advised & refused and advised | refused | complete == everything
