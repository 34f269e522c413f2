"""Fixed model parameters: champion vectors and dense layers as bounded lookups.

Model tables are sized by the vocabulary and the network shape, never by the
match data, so they are read once on the driver (after a row-count check)
and shipped to tasks as broadcast arrays or a matrix constant. Team synergy
uses the identity sum over ordered pairs of different slots of e_i . e_j =
|sum e|^2 - sum |e|^2, which needs one pass over a roster's vectors.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Upper bounds for driver-side model tables; larger tables are rejected.
MAX_VOCAB = 4096
MAX_LAYER_UNITS = 8192


def collect_bounded(df: DataFrame, max_rows: int, what: str):
    """Collect a lookup table after checking that it has at most ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to ship it to tasks")
    return rows


def embedding_matrix(vectors: DataFrame, model: str) -> np.ndarray:
    """The ``model`` vectors as a dense matrix indexed by champion_idx (missing rows are 0)."""
    rows = collect_bounded(
        vectors.where(F.col("model") == model).select("champion_idx", "vector").distinct(), MAX_VOCAB, "vectors"
    )
    if not rows:
        raise ValueError(f"no vectors for model {model!r}")
    size = max(r.champion_idx for r in rows) + 1
    dims = len(rows[0].vector)
    out = np.zeros((size, dims), dtype=np.float64)
    for r in rows:
        out[r.champion_idx] = np.asarray(r.vector, dtype=np.float64)
    return out


def matrix_literal(m: np.ndarray) -> Column:
    """A matrix as an array<array<double>> constant.

    The matrix travels as one JSON text that the optimizer folds into a
    literal, which is far cheaper to build than one literal per element.
    """
    text = json.dumps([[float(x) for x in row] for row in m])
    return F.from_json(F.lit(text), "array<array<double>>")


def dense_layers(layers: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Dense layers ordered by layer number as (weights [out, in], bias [out])."""
    rows = collect_bounded(layers.select("layer", "unit", "weights", "bias").distinct(), MAX_LAYER_UNITS, "layers")
    by_layer: dict[int, dict[int, tuple]] = {}
    for r in rows:
        by_layer.setdefault(r.layer, {})[r.unit] = (r.weights, r.bias)
    out = []
    for layer in sorted(by_layer):
        units = by_layer[layer]
        n = max(units) + 1
        w = np.stack([np.asarray(units[u][0], dtype=np.float64) for u in range(n)])
        b = np.asarray([units[u][1] for u in range(n)], dtype=np.float64)
        out.append((w, b))
    return out


def mlp_logits(blue: np.ndarray, red: np.ndarray, emb: np.ndarray, layers) -> np.ndarray:
    """Forward pass of the scoring network (ReLU between layers, no dropout)."""
    x = np.concatenate([emb[blue].reshape(len(blue), -1), emb[red].reshape(len(red), -1)], axis=1)
    for k, (w, b) in enumerate(layers):
        x = x @ w.T + b
        if k < len(layers) - 1:
            x = np.maximum(x, 0.0)
    return x[:, 0]


def synergy_scores_np(blue: np.ndarray, red: np.ndarray, emb: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Team synergy ``|sum e|^2 - sum |e|^2`` of both rosters, vectorised over matches."""

    def team(idx):
        e = emb[idx]
        s = e.sum(axis=1)
        return (s * s).sum(axis=1) - (e * e).sum(axis=(1, 2))

    return team(blue), team(red)


def uniform_groups(blue, red):
    """Split two columns of rosters into groups of equal (blue, red) lengths.

    Yields ``(positions, blue [n, lb], red [n, lr])`` so ragged rosters can be
    processed with vectorised NumPy, one shape at a time. Null rosters are skipped.
    """
    groups: dict[tuple[int, int], list[int]] = {}
    for k, (b, r) in enumerate(zip(blue, red)):
        if b is None or r is None:
            continue
        groups.setdefault((len(b), len(r)), []).append(k)
    for (lb, lr), pos in groups.items():
        pos_arr = np.asarray(pos, dtype=np.int64)
        b = np.asarray([blue[k] for k in pos], dtype=np.int64).reshape(len(pos), lb)
        r = np.asarray([red[k] for k in pos], dtype=np.int64).reshape(len(pos), lr)
        yield pos_arr, b, r
