"""Scoring with fixed models: SQL for synergy, brute-force NumPy for the network and gradients."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from draftwise.plans import scoring as S
from draftwise.plans.datasets import build_dataset
from tests.conftest import assert_same_as_sql, duck, tables_dir


@pytest.mark.parametrize("fn,sql", [(S.synergy_scores, S.SYNERGY_SCORES_SQL),
                                    (S.synergy_predictions, S.SYNERGY_PREDICTIONS_SQL)])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_synergy_against_sql(spark, fn, sql, scale):
    assert_same_as_sql(fn(spark, tables_dir(scale)), sql, scale, digits=6)


def _vectors(scale, model):
    rows = duck(scale).sql(
        f"SELECT DISTINCT champion_idx, vector FROM model_vectors WHERE model = '{model}'").fetchall()
    return {i: np.asarray(v, dtype=float) for i, v in rows}


def _layers(scale):
    rows = duck(scale).sql("SELECT DISTINCT layer, unit, weights, bias FROM model_layers").fetchall()
    out = {}
    for layer, unit, w, b in rows:
        out.setdefault(layer, {})[unit] = (w, b)
    return out


def test_mlp_matches_a_plain_loop(spark):
    scale = "sf0.001"
    emb, layers = _vectors(scale, "mlp"), _layers(scale)
    ex = {r.gameid: r for r in build_dataset(spark, tables_dir(scale)).collect()}
    got = {r.gameid: r for r in S.mlp_scores(spark, tables_dir(scale)).collect()}
    for gid in sorted(got)[:25]:
        r = ex[gid]
        x = [v for i in list(r.Blue_champions) + list(r.Red_champions) for v in emb[i]]
        for layer in sorted(layers):
            units = layers[layer]
            y = []
            for u in range(len(units)):
                w, b = units[u]
                y.append(b + sum(wk * xk for wk, xk in zip(w, x)))
            x = [max(v, 0.0) for v in y] if layer < max(layers) else y
        assert got[gid].logit == pytest.approx(x[0], rel=1e-9, abs=1e-9)
        assert got[gid].probability == pytest.approx(1 / (1 + math.exp(-x[0])), rel=1e-9)


def test_feature_vectors_follow_roster_order(spark):
    scale = "sf0.001"
    emb = _vectors(scale, "mlp")
    ex = {r.gameid: r for r in build_dataset(spark, tables_dir(scale)).collect()}
    for r in S.feature_vectors(spark, tables_dir(scale)).limit(20).collect():
        m = ex[r.gameid]
        want = np.concatenate([emb[i] for i in list(m.Blue_champions) + list(m.Red_champions)])
        assert np.array_equal(np.asarray(r.features), want)


def test_gradient_step_matches_brute_force(spark):
    scale = "sf0.001"
    emb = _vectors(scale, "synergy")
    train = [r for r in build_dataset(spark, tables_dir(scale)).collect() if r.split == "train"]
    grad = {i: np.zeros_like(v) for i, v in emb.items()}
    for r in train:
        blue, red = list(r.Blue_champions), list(r.Red_champions)

        def score(team):
            return sum(emb[a] @ emb[b] for i, a in enumerate(team) for j, b in enumerate(team) if i != j)

        z = score(blue) - score(red)
        resid = 1 / (1 + math.exp(-z)) - r.result_binary if z > -700 else -r.result_binary
        sb, sr = sum(emb[a] for a in blue), sum(emb[a] for a in red)
        for a in blue:
            grad[a] += 2 * resid * (sb - emb[a]) / len(train)
        for a in red:
            grad[a] -= 2 * resid * (sr - emb[a]) / len(train)
    got = {r.champion_idx: np.asarray(r.vector) for r in S.synergy_gradient_step(spark, tables_dir(scale)).collect()}
    assert sorted(got) == sorted(emb)
    for i, v in emb.items():
        np.testing.assert_allclose(got[i], v - 0.001 * grad[i], rtol=1e-9, atol=1e-12)


def test_init_embeddings_laws(spark):
    vocab = spark.read.parquet(tables_dir("sf0.001") + "/champion_vocab.parquet")
    a = {r.champion_idx: r.vector for r in S.init_embeddings_from(vocab, 125, seed=3, scale=0.5).collect()}
    b = {r.champion_idx: r.vector for r in S.init_embeddings_from(vocab.repartition(7), 125, seed=3, scale=0.5).collect()}
    assert a == b and len(a) == 164
    values = np.asarray([x for v in a.values() for x in v])
    assert np.isfinite(values).all()
    assert abs(values.mean()) < 0.05 * 0.5 and abs(values.std() - 0.5) < 0.05 * 0.5


def test_split_accuracy_and_shares_are_consistent(spark):
    acc = {(r.model, r.split): r for r in S.split_accuracy(spark, tables_dir("sf0.001")).collect()}
    share = {(r.model, r.split): r for r in S.prediction_side_share(spark, tables_dir("sf0.001")).collect()}
    assert set(acc) == set(share) == {(m, s) for m in ("synergy", "mlp") for s in ("train", "test")}
    for k in acc:
        assert acc[k].examples == share[k].examples and 0 <= acc[k].accuracy <= 100


def test_short_last_batch_weighs_like_a_full_one(spark):
    import hashlib

    rows = [(f"g{i:02d}", "L", "train", 1.0) for i in range(12)] + [("g99", "L", "train", 14.0)]
    df = spark.createDataFrame(rows, "gameid string, league string, split string, loss double")
    r = S.batch_losses(df).first()
    ordered = sorted(rows, key=lambda x: (hashlib.md5(f"0:0:{x[0]}".encode()).hexdigest(), x[0]))
    batches = [ordered[:12], ordered[12:]]
    want = sum(sum(x[3] for x in b) / len(b) for b in batches) / 2
    assert r.batches == 2
    assert r.row_mean == pytest.approx(26.0 / 13)
    assert r.batch_mean == pytest.approx(want)
