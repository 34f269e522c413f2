"""Each champion's own effect on winning, adjusted for teammates, opponents and the side.

A match's log odds are Blue's advantage plus the strengths of Blue's champions minus those of Red's.
The strengths minimise the cross-entropy plus half the sum of their squares, by Newton's
method: every step is one Spark job that adds up slopes and curvatures over all matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.functions.mathx import logistic_loss
from draftwise.operators.models import MAX_VOCAB, collect_bounded
from draftwise.operators.optim import logistic_loss_np, stable_sigmoid
from draftwise.plans.datasets import union_regions
from draftwise.plans.history import dated_matches
from draftwise.session import scratch_path, ship_package
from draftwise.sources.tables import read_table

MAX_STEPS = 60
#: Newton steps end when no parameter moves by more.
CLOSE = 1e-8


def _designs(blue: pa.Array, red: pa.Array, size: int) -> np.ndarray:
    """One row per match: 1 for the advantage, then how often each champion plays for Blue minus for Red."""
    x = np.zeros((len(blue), size))
    x[:, 0] = 1
    rows = np.repeat(np.arange(len(blue)), 5)
    np.add.at(x, (rows, 1 + blue.flatten().to_numpy()), 1)
    np.add.at(x, (rows, 1 + red.flatten().to_numpy()), -1)
    return x


def _slopes(models: np.ndarray):
    """Per model and parameter: the row of the curvature matrix, the slope, and (in row 0) the loss."""
    count, size = models.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, size, size + 2))
        for batch in batches:
            for part in (batch.slice(first, 4096) for first in range(0, batch.num_rows, 4096)):
                x, y = _designs(part.column(0), part.column(1), size), part.column(2).to_numpy().astype(float)
                first_model = part.column(3).to_numpy()
                for model in range(int(first_model.min()), count):
                    used = first_model <= model
                    own, won = x[used], y[used]
                    z = own @ models[model]
                    p = stable_sigmoid(z)
                    sums[model, :, :size] += (own * (p * (1 - p))[:, None]).T @ own
                    sums[model, :, size] += own.T @ (p - won)
                    sums[model, 0, size + 1] += logistic_loss_np(z, won).sum()
        place = np.arange(count * size)
        numbers = pa.ListArray.from_arrays(pa.array(np.arange(0, (count * size + 1) * (size + 2), size + 2, dtype=np.int32)), pa.array(sums.ravel()))
        yield pa.record_batch([pa.array(place), numbers], names=["place", "numbers"])

    return run


def _add(frame: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"place": frame["place"][:1], "numbers": [np.sum(np.stack(frame["numbers"].to_numpy()), axis=0)]})


def fit_strengths(matches: DataFrame, champions: int, models: int = 1) -> np.ndarray:
    """Fits ``models`` strength models at once; row k holds Blue's advantage, then one strength per champion.

    ``matches`` has rosters of five non-null indices below ``champions``, ``result_binary`` and ``first_model``: a match
    counts for that model and all later ones. The driver gets a square of numbers per model, whatever the number
    of matches. A step that does not lower the objective is halved.
    """
    spark = matches.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "strength-matches")
    matches.select("Blue_champions", "Red_champions", "result_binary", "first_model").write.parquet(path)
    rows, size = spark.read.parquet(path), champions + 1
    now = np.zeros((models, size))
    before, lowest = now.copy(), np.full(models, np.inf)
    for _ in range(MAX_STEPS):
        parts = rows.mapInArrow(_slopes(now), "place bigint, numbers array<double>")
        total = np.zeros((models * size, size + 2))
        for r in parts.groupBy("place").applyInPandas(_add, "place bigint, numbers array<double>").toLocalIterator():
            total[r.place] = r.numbers
        total = total.reshape(models, size, size + 2)
        moved = 0.0
        for k in range(models):
            objective = total[k, 0, size + 1] + 0.5 * now[k] @ now[k]
            if objective > lowest[k] + 1e-9 * abs(lowest[k]):
                now[k] = (now[k] + before[k]) / 2
                moved = max(moved, np.abs(now[k] - before[k]).max())
                continue
            step = np.linalg.solve(total[k, :, :size] + np.eye(size), total[k, :, size] + now[k])
            before[k], lowest[k] = now[k], objective
            now[k] = now[k] - step
            moved = max(moved, np.abs(step).max())
        if moved < CLOSE:
            return now
    raise RuntimeError(f"strengths still moved by {moved:.2g} after {MAX_STEPS} steps")


def full_matches(matches: DataFrame) -> DataFrame:
    """Matches whose rosters both hold exactly five non-null entries."""
    full = lambda side: (F.size(side) == 5) & F.forall(side, lambda c: c.isNotNull())
    return matches.where(full("Blue_champions") & full("Red_champions"))


def _champions(vocab: DataFrame) -> dict[int, str]:
    return {int(r.champion_idx): r.champion for r in collect_bounded(vocab.select("champion_idx", "champion"), MAX_VOCAB, "the vocabulary")}


def strengths_of(matches: DataFrame, vocab: DataFrame) -> DataFrame:
    """``champion, games, odds_factor``: by how much a champion multiplies its team's odds of winning.

    The row without a champion is Blue's side: all matches, and the factor of playing on it.
    """
    spark, names = matches.sparkSession, _champions(vocab)
    path = scratch_path(spark, "full-matches")
    full_matches(matches).select("Blue_champions", "Red_champions", "result_binary").write.parquet(path)
    used = spark.read.parquet(path).withColumn("first_model", F.lit(0))
    fitted = np.exp(fit_strengths(used, max(names) + 1)[0])
    factors = [(None, None, float(fitted[0])), *((i, name, float(fitted[i + 1])) for i, name in names.items())]
    table = spark.createDataFrame(factors, "idx int, champion string, odds_factor double")
    entries = F.concat(F.array(F.lit(None).cast("int")), "Blue_champions", "Red_champions")
    games = used.select(F.explode(entries).alias("played")).groupBy("played").agg(F.count(F.lit(1)).alias("games"))
    joined = table.join(games, table.idx.eqNullSafe(games.played), "left")
    return joined.select("champion", F.coalesce("games", F.lit(0)).cast("bigint").alias("games"), "odds_factor")


def champion_strength(spark: SparkSession, root: str) -> DataFrame:
    """The strengths over the matches of all sources."""
    return strengths_of(union_regions(spark, root), read_table(spark, root, "champion_vocab"))


def backtest(matches: DataFrame, champions: int) -> DataFrame:
    """Predicts the matches of every month but the first by strengths fitted to all earlier months.

    ``matches`` has a ``start``. All months are fitted side by side, so a step reads the matches once.
    """
    spark = matches.sparkSession
    path = scratch_path(spark, "dated-matches")
    full_matches(matches).withColumn("month", F.trunc(F.to_date("start"), "month")).where("month is not null").write.parquet(path)
    dated = spark.read.parquet(path)
    months = [r.month for r in dated.select("month").distinct().orderBy("month").collect()]  # one row per calendar month
    numbers = spark.createDataFrame([(m, i) for i, m in enumerate(months)], "month date, number int")
    dated = dated.join(F.broadcast(numbers), "month")
    models = max(len(months) - 1, 1)
    fitted = fit_strengths(dated.where(F.col("number") < len(months) - 1).withColumn("first_model", F.col("number")), champions, models)

    @F.pandas_udf("double")
    def logit(number: pd.Series, blue: pd.Series, red: pd.Series) -> pd.Series:
        if not len(number):
            return pd.Series([], dtype="float64")
        own, (b, r) = fitted[number.to_numpy() - 1], (1 + np.stack(x.to_numpy()) for x in (blue, red))
        return pd.Series(own[:, 0] + np.take_along_axis(own, b, 1).sum(1) - np.take_along_axis(own, r, 1).sum(1))

    tested = dated.where("number > 0").select("month", "result_binary", logit("number", "Blue_champions", "Red_champions").alias("z"))
    right = ((F.col("z") > 0).cast("int") == F.col("result_binary")).cast("int")
    blue = F.avg("result_binary")
    results = tested.groupBy("month").agg(
        F.count(F.lit(1)).alias("test_matches"),
        F.avg(logistic_loss("z", "result_binary")).alias("loss"),
        (100 * F.avg(right)).alias("accuracy"),
        (100 * F.greatest(blue, 1 - blue)).alias("majority_share"),
    )
    later = dated.groupBy("number").agg(F.count(F.lit(1)).alias("n")).join(numbers.toDF("month", "later"), F.col("number") < F.col("later"))
    earlier = later.groupBy("month").agg(F.sum("n").alias("train_matches"))
    return results.join(earlier, "month").select("month", "train_matches", "test_matches", "loss", "accuracy", "majority_share")


def monthly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well strengths learned from earlier professional matches predict each month's."""
    names = _champions(read_table(spark, root, "champion_vocab"))
    return backtest(dated_matches(spark, root), max(names) + 1)
