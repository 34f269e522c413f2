"""Scores text quality by pairwise ranking.

A Bradley-Terry model: each text has a score that is linear in its features,
and a text labelled good should beat one labelled bad with probability
``sigmoid(score difference)``. The weights minimise the logistic loss over
preference pairs. The cut between good and bad is a quantile of the scores,
so that as many texts pass as the labels call good.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import codes
from draftwise.session import ship_package
from draftwise.sources.tables import read_table

#: Labelled texts the model is fitted on at most, those with the smallest id hashes.
SAMPLE_ROWS = 20_000
_PAIRS_PER_ROUND, _ROUNDS, _RATE, _DECAY = 8192, 400, 0.05, 1e-4


def _class(*bytes_or_ranges: int | tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for b in bytes_or_ranges:
        low, high = b if isinstance(b, tuple) else (b, b)
        table[low : high + 1] = True
    return table


_CLASSES = {
    "capital": _class((65, 90)),
    "small": _class((97, 122)),
    "digit": _class((48, 57)),
    "space": _class(32),
    "line_end": _class(10),
    "full_stop": _class(46),
    "comma": _class(44),
    "exclamation": _class(33, 63),
    "bar": _class(124),
    "symbol": _class((35, 38), 42, 43, 47, (60, 62), 64, (91, 96), 123, 125, 126),
    "wide": _class((128, 255)),
}
FEATURES = [
    *(f"{name}_share" for name in _CLASSES),
    "log_words",
    "word_length",
    "distinct_words",
    "repeats_last_word",
    "repeats_word_before_last",
    "decorated_words",
    "longest_repeat",
]


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text has zeros."""
    rows = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    out = np.zeros((rows, len(FEATURES)), np.float32)

    def total(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[edges[1:]] - sums[edges[:-1]]

    for i, table in enumerate(_CLASSES.values()):
        out[:, i] = total(table[data], offsets) / size
    at = len(_CLASSES)
    units = codes.words(data, offsets, codes.WHITE_SPACE, lower=True)
    n = np.diff(units.rows)
    some = np.maximum(n, 1)
    row = np.repeat(np.arange(rows), n)
    out[:, at] = np.log1p(n)
    out[:, at + 1] = total(units.ends - units.starts, units.rows) / some
    order = np.lexsort((units.codes, row))
    new = np.ones(len(order), bool)
    new[1:] = (units.codes[order[1:]] != units.codes[order[:-1]]) | (row[order[1:]] != row[order[:-1]])
    out[:, at + 2] = np.bincount(row[order[new]], minlength=rows) / some
    longest = np.zeros(rows)
    for i, step in enumerate((1, 2)):
        same = np.zeros(len(row), bool)
        same[step:] = (units.codes[step:] == units.codes[:-step]) & (row[step:] == row[:-step])
        out[:, at + 3 + i] = total(same, units.rows) / some
        if step == 1 and len(row):
            breaks = np.maximum.accumulate(np.where(same, 0, np.arange(len(row))))
            np.maximum.at(longest, row, np.arange(len(row)) - breaks)
    last = data[units.ends - 1] if len(row) else data[:0]
    out[:, at + 5] = total(_CLASSES["symbol"][last] | _CLASSES["exclamation"][last] | _CLASSES["bar"][last], units.rows) / some
    out[:, at + 6] = np.log1p(longest)
    return out


@dataclass(frozen=True)
class Ranking:
    """Feature means and spreads, one weight per feature, and the score that divides good from bad."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.spread, -5, 5) @ self.weights

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """0 to 1, at least 0.5 from the cut upwards."""
        return 1 / (1 + np.exp(-np.clip(self.scores(features) - self.cut, -30, 30)))


def fit_ranking(features: np.ndarray, good: np.ndarray, seed: int = 0) -> Ranking:
    """Learns from random pairs of a good and a bad text (Adam on the logistic loss).

    Without examples of both kinds there is nothing to compare: every text then
    scores 0.5.
    """
    best, worst = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(best) or not len(worst):
        n = len(FEATURES)
        return Ranking(np.zeros(n), np.ones(n), np.zeros(n), 0.0)
    mean, spread = features.mean(0, np.float64), features.std(0, np.float64) + 1e-6
    z = np.clip((features - mean) / spread, -5, 5)
    rng = np.random.default_rng(seed)
    weights, slope, square = (np.zeros(z.shape[1]) for _ in range(3))
    for step in range(1, _ROUNDS + 1):
        difference = z[rng.choice(best, _PAIRS_PER_ROUND)] - z[rng.choice(worst, _PAIRS_PER_ROUND)]
        lost = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        gradient = _DECAY * weights - (difference * lost[:, None]).mean(0)
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights = weights - _RATE * slope / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    scores = np.sort(z @ weights)
    # Between the two scores around the quantile, so neither is decided by rounding.
    return Ranking(mean, spread, weights, float(scores[len(worst) - 1 : len(worst) + 1].mean()))


_FEATURE_ROWS = "good boolean, features array<float>"


def _featured(batches):
    for batch in batches:
        for first, end, data, offsets in codes.text_blocks(batch.column(1)):
            values = pa.array(text_features(data, offsets).ravel())
            edges = pa.array((np.arange(end - first + 1) * len(FEATURES)).astype(np.int32))
            yield pa.record_batch(
                [batch.column(0).slice(first, end - first), pa.ListArray.from_arrays(edges, values)], names=["good", "features"]
            )


def learn_ranking(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
) -> Ranking:
    """Fits the ranking on labelled texts (1 good, 0 bad; null labels are left out).

    At most ``sample_rows`` labels are used, so their features fit on the Spark
    driver and their ids can be broadcast.
    """
    ship_package(documents.sparkSession)
    sample = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good"))
        .orderBy(F.xxhash64("id"), "id", "good")
        .limit(sample_rows)
    )
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(sample), "id").select("good", "text").mapInArrow(_featured, _FEATURE_ROWS).toArrow()
    if not rows.num_rows:
        return fit_ranking(np.zeros((0, len(FEATURES))), np.zeros(0, bool))
    values = np.concatenate([c.flatten().to_numpy() for c in rows.column("features").chunks]).reshape(-1, len(FEATURES))
    good = rows.column("good").to_numpy()
    order = np.lexsort((*values.T, good))  # the same model whatever order the rows arrive in
    return fit_ranking(values[order], good[order].astype(bool))


def score_quality(documents: DataFrame, ranking: Ranking, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``row, score`` for every document; ``row`` holds its columns named in ``keep``.

    Only the text counts. A null text is scored like an empty one.
    """
    ship_package(documents.sparkSession)

    def run(batches):
        for batch in batches:
            for first, end, data, offsets in codes.text_blocks(batch.column(1)):
                score = ranking.probabilities(text_features(data, offsets))
                yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array(score)], names=["row", "score"])

    rows = documents.select(F.struct(*keep).alias("row"), text_col)
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def keep_good(documents: DataFrame, ranking: Ranking, text_col: str = "text") -> DataFrame:
    """The documents that score 0.5 or more, all columns as they were."""
    return score_quality(documents, ranking, text_col, documents.columns).where("score >= 0.5").select("row.*")


def held_out(doc_id: Column) -> Column:
    """A third of all ids, whose labels the model never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, by a model that learned from the labels not held out."""
    documents, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    ranking = learn_ranking(documents, labels.where(~held_out(F.col("doc_id"))))
    return score_quality(documents, ranking).select(
        "row.doc_id",
        F.coalesce(held_out(F.col("row.doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
