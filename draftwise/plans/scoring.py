"""Scoring matches with fixed models: synergy vectors and the dense network.

Synergy scores are JVM expressions over a Gram-matrix literal. The network
runs as a vectorised NumPy kernel in an Arrow-batched pandas UDF, with its
weights broadcast once per executor.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.functions.hashing import hex_prefix_bucket, md5_order_key
from draftwise.functions.mathx import logistic_loss, sigmoid
from draftwise.functions.vectors import flatten_vectors
from draftwise.operators.models import (
    dense_layers,
    embedding_matrix,
    matrix_literal,
    mlp_logits,
    synergy_scores_np,
    uniform_groups,
)
from draftwise.operators.positions import exact_positions
from draftwise.plans.datasets import BUCKET_DIGITS, DATASET_SQL, all_matches, build_dataset
from draftwise.plans.examples import BATCH_SIZE, examples_from, valid_rosters
from draftwise.session import ship_package
from draftwise.sources.tables import read_table

SYNERGY = "synergy"
MLP = "mlp"


# ---------------------------------------------------------------- synergy model


def synergy_score_column(spark: SparkSession, vectors: DataFrame, model: str = SYNERGY):
    """A pandas UDF (blue roster, red roster) -> struct(blue_score, red_score).

    The vectors are broadcast once; each Arrow batch is scored with NumPy.
    Rosters may have any length; a null roster scores null.
    """
    ship_package(spark)
    emb_bc = spark.sparkContext.broadcast(embedding_matrix(vectors, model))

    @F.pandas_udf("blue_score double, red_score double")
    def synergy(blue: pd.Series, red: pd.Series) -> pd.DataFrame:
        emb = emb_bc.value
        out_b = np.full(len(blue), np.nan)
        out_r = np.full(len(red), np.nan)
        for pos, b, r in uniform_groups(blue.to_list(), red.to_list()):
            out_b[pos], out_r[pos] = synergy_scores_np(b, r, emb)
        return pd.DataFrame({"blue_score": out_b, "red_score": out_r})

    return synergy


def synergy_scores_from(matches: DataFrame, vectors: DataFrame, model: str = SYNERGY) -> DataFrame:
    """Blue and Red synergy scores and the Blue logit of every match."""
    udf = synergy_score_column(matches.sparkSession, vectors, model)
    scored = matches.select("gameid", "league", udf("Blue_champions", "Red_champions").alias("s"))
    scored = scored.select("gameid", "league", "s.blue_score", "s.red_score")
    return scored.withColumn("logit", F.col("blue_score") - F.col("red_score"))


def predictions_from(scored: DataFrame, labels: DataFrame, keys=("gameid", "league")) -> DataFrame:
    """Prediction (Blue when the logit is positive), loss and correctness per match."""
    joined = scored.join(labels, list(keys))
    pred = (F.col("logit") > 0).cast("int")
    return joined.select(
        *keys,
        pred.alias("prediction"),
        logistic_loss("logit", "result_binary").alias("loss"),
        (pred == F.col("result_binary")).alias("correct"),
    )


def synergy_scored_dataset(spark: SparkSession, root: str, matches: DataFrame | None = None) -> DataFrame:
    """The dataset (or other ``matches``) with synergy logits, predictions, losses and correctness."""
    ds = build_dataset(spark, root) if matches is None else matches
    udf = synergy_score_column(spark, read_table(spark, root, "model_vectors"))
    scores = udf("Blue_champions", "Red_champions")
    out = ds.withColumn("logit", scores["blue_score"] - scores["red_score"])
    pred = (F.col("logit") > 0).cast("int")
    return out.select(
        "gameid",
        "league",
        *(["split"] if "split" in ds.columns else []),
        "result_binary",
        "logit",
        pred.alias("prediction"),
        logistic_loss("logit", "result_binary").alias("loss"),
        (pred == F.col("result_binary")).alias("correct"),
    )


def synergy_scores(spark: SparkSession, root: str) -> DataFrame:
    """Synergy scores of both teams of every dataset match under the fixed vectors."""
    return synergy_scores_from(all_matches(spark, root), read_table(spark, root, "model_vectors"))


def synergy_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Winner predicted from the fixed synergy vectors, with its two-class cross-entropy."""
    scored = synergy_scored_dataset(spark, root, all_matches(spark, root))
    return scored.select("gameid", "league", "prediction", "loss", "correct")


# ---------------------------------------------------------------- dense network


def feature_vectors_from(examples: DataFrame, vectors: DataFrame) -> DataFrame:
    """640 network inputs per match: Blue slots 1-5 then Red slots 1-5, 64 values each."""
    table = matrix_literal(embedding_matrix(vectors, MLP))
    feats = flatten_vectors(F.concat("Blue_champions", "Red_champions"), table)
    return examples.select("gameid", feats.alias("features"))


def feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The network input of every valid match, in roster order."""
    ex = examples_from(all_matches(spark, root))
    return feature_vectors_from(ex, read_table(spark, root, "model_vectors"))


def mlp_logit_column(spark: SparkSession, vectors: DataFrame, layers: DataFrame):
    """A pandas UDF (blue roster, red roster) -> logit of the fixed network."""
    ship_package(spark)
    params = spark.sparkContext.broadcast((embedding_matrix(vectors, MLP), dense_layers(layers)))

    @F.pandas_udf("double")
    def mlp_logit(blue: pd.Series, red: pd.Series) -> pd.Series:
        emb, dense = params.value
        out = np.full(len(blue), np.nan)
        for pos, b, r in uniform_groups(blue.to_list(), red.to_list()):
            if b.shape[1] == 5 and r.shape[1] == 5:
                out[pos] = mlp_logits(b, r, emb, dense)
        # Rosters that are not five a side have no network input: null.
        return pd.Series(out).where(~np.isnan(out), None)

    return mlp_logit


def mlp_scored_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Valid matches with the network's logit, prediction, loss and correctness."""
    ex = examples_from(all_matches(spark, root))
    udf = mlp_logit_column(spark, read_table(spark, root, "model_vectors"), read_table(spark, root, "model_layers"))
    out = ex.withColumn("logit", udf("Blue_champions", "Red_champions"))
    pred = (F.col("logit") > 0).cast("int")
    return out.select(
        "gameid",
        "league",
        "result_binary",
        "logit",
        pred.alias("prediction"),
        logistic_loss("logit", "result_binary").alias("loss"),
        (pred == F.col("result_binary")).alias("correct"),
    )


def mlp_scores(spark: SparkSession, root: str) -> DataFrame:
    """The fixed network's logit and Blue-win probability for every valid match."""
    m = mlp_scored_dataset(spark, root)
    return m.select("gameid", "logit", sigmoid("logit").alias("probability"))


def mlp_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Winner predicted by the fixed network, with its binary cross-entropy."""
    return mlp_scored_dataset(spark, root).select("gameid", "prediction", "loss", "correct")


# ---------------------------------------------------------------- evaluation


def both_models(spark: SparkSession, root: str, by: str = "split") -> DataFrame:
    """Per-match results of both fixed models with a ``model`` and a ``by`` column (split or league).

    Both models score the same dataset rows in one pass; the network only
    scores matches with valid rosters, as in ``mlp_scored_dataset``.
    """
    ds = build_dataset(spark, root) if by == "split" else all_matches(spark, root)
    vectors, layers = read_table(spark, root, "model_vectors"), read_table(spark, root, "model_layers")
    syn = synergy_score_column(spark, vectors)("Blue_champions", "Red_champions")
    mlp = mlp_logit_column(spark, vectors, layers)("Blue_champions", "Red_champions")
    scored = ds.select(
        "gameid",
        by,
        "result_binary",
        (syn["blue_score"] - syn["red_score"]).alias("_syn"),
        F.when(valid_rosters(), mlp).alias("_mlp"),
    )
    per_model = F.array(
        F.struct(F.lit(SYNERGY).alias("model"), F.col("_syn").alias("logit")),
        F.struct(F.lit(MLP).alias("model"), F.col("_mlp").alias("logit")),
    )
    rows = scored.select("gameid", by, "result_binary", F.explode(per_model).alias("m"))
    rows = rows.where((F.col("m.model") == SYNERGY) | F.col("m.logit").isNotNull())
    pred = (F.col("m.logit") > 0).cast("int")
    return rows.select(
        "gameid",
        by,
        "result_binary",
        F.col("m.logit").alias("logit"),
        pred.alias("prediction"),
        logistic_loss(F.col("m.logit"), F.col("result_binary")).alias("loss"),
        (pred == F.col("result_binary")).alias("correct"),
        F.col("m.model").alias("model"),
    )


def split_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Loss and accuracy of both fixed models on each split."""
    return both_models(spark, root).groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("examples"),
        (100.0 * F.avg(F.col("correct").cast("double"))).alias("accuracy"),
        F.avg("loss").alias("loss"),
    )


def prediction_side_share(spark: SparkSession, root: str) -> DataFrame:
    """How often each model predicts Blue and how often Blue wins, per split."""
    return both_models(spark, root).groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("examples"),
        F.sum("prediction").cast("bigint").alias("predicted_blue"),
        F.sum("result_binary").cast("bigint").alias("actual_blue"),
    )


def accuracy_by_league(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of each fixed model in each league, over both splits."""
    return both_models(spark, root, "league").groupBy("model", "league").agg(
        F.count(F.lit(1)).alias("examples"),
        (100.0 * F.avg(F.col("correct").cast("double"))).alias("accuracy"),
    )


def batch_losses(per_match: DataFrame, seed=0, epoch: int = 0, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch mean and row mean of per-match losses, batches cut per split in epoch order."""
    keyed = per_match.withColumn("_key", md5_order_key(seed, F.lit(epoch), "gameid"))
    ordered = exact_positions(
        keyed,
        order_cols=["_key", "gameid", "league"],
        bucket_col=hex_prefix_bucket(F.col("_key"), BUCKET_DIGITS),
        group_cols=["split"],
    )
    batches = ordered.withColumn("batch_id", F.floor(F.col("pos") / F.lit(batch_size)))
    per_batch = batches.groupBy("split", "batch_id").agg(
        F.avg("loss").alias("batch_loss"), F.sum("loss").alias("loss_sum"), F.count(F.lit(1)).alias("n")
    )
    return per_batch.groupBy("split").agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg("batch_loss").alias("batch_mean"),
        (F.sum("loss_sum") / F.sum("n")).alias("row_mean"),
    )


def epoch_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean synergy loss per split, as a mean of batch means and as a mean over examples."""
    return batch_losses(synergy_scored_dataset(spark, root))


# ---------------------------------------------------------------- one gradient step


def _gradient_partials(emb_bc, vocab_size: int, dims: int):
    """mapInPandas kernel: partial gradient sums of one task, as (idx, dim, value) rows."""

    def run(batches):
        emb = emb_bc.value
        grad = np.zeros((vocab_size, dims))
        n = 0
        for pdf in batches:
            y_all = pdf["result_binary"].to_numpy().astype(np.float64)
            for pos, b, r in uniform_groups(pdf["Blue_champions"].to_list(), pdf["Red_champions"].to_list()):
                y = y_all[pos]
                eb, er = emb[b], emb[r]
                sb, sr = eb.sum(axis=1), er.sum(axis=1)
                z = ((sb * sb).sum(1) - (eb * eb).sum((1, 2))) - ((sr * sr).sum(1) - (er * er).sum((1, 2)))
                resid = 1.0 / (1.0 + np.exp(-np.clip(z, -700, 700))) - y
                cb = 2.0 * resid[:, None, None] * (sb[:, None, :] - eb)
                cr = -2.0 * resid[:, None, None] * (sr[:, None, :] - er)
                np.add.at(grad, b.ravel(), cb.reshape(-1, dims))
                np.add.at(grad, r.ravel(), cr.reshape(-1, dims))
                n += len(pos)
        used = np.nonzero(np.any(grad != 0.0, axis=1))[0]
        idx = np.repeat(used, dims)
        dim = np.tile(np.arange(dims), len(used))
        out = pd.DataFrame({"champion_idx": idx.astype(np.int32), "dim": dim.astype(np.int32),
                            "value": grad[used].ravel()})
        out = pd.concat([out, pd.DataFrame({"champion_idx": [-1], "dim": [-1], "value": [float(n)]})])
        yield out

    return run


def gradient_step_from(train: DataFrame, vocab: DataFrame, vectors: DataFrame, rate: float = 0.001) -> DataFrame:
    """One full-batch gradient-descent step of the synergy model on ``train``.

    Each task sums the gradient of its rows with NumPy; Spark adds the partial
    sums per (champion, dimension). Partials are bounded by tasks x vocabulary
    x dimensions, independent of the number of matches.
    """
    spark = train.sparkSession
    ship_package(spark)
    emb = embedding_matrix(vectors, SYNERGY)
    emb_bc = spark.sparkContext.broadcast(emb)
    parts = train.select("Blue_champions", "Red_champions", "result_binary").mapInPandas(
        _gradient_partials(emb_bc, emb.shape[0], emb.shape[1]), "champion_idx int, dim int, value double"
    )
    sums = parts.groupBy("champion_idx", "dim").agg(F.sum("value").alias("value"))
    # The match count travels as the row (-1, -1); one window over the summed
    # table (at most vocabulary x dimensions + 1 rows) hands it to every row.
    everything = Window.partitionBy()
    sums = sums.withColumn("_n", F.max(F.when(F.col("champion_idx") == -1, F.col("value"))).over(everything))
    grads = (
        sums.where(F.col("champion_idx") >= 0)
        .groupBy("champion_idx")
        .agg(F.array_sort(F.collect_list(F.struct("dim", (F.col("value") / F.col("_n")).alias("value")))).alias("_g"))
        .select("champion_idx", F.transform("_g", lambda s: s["value"]).alias("grad"))
    )
    old = vectors.where(F.col("model") == SYNERGY).select("champion_idx", "vector").distinct()
    idx = vocab.select(F.col("champion_idx").cast("int").alias("champion_idx"))
    base = idx.join(old, "champion_idx", "left").join(grads, "champion_idx", "left")
    new = F.when(F.col("grad").isNull(), F.col("vector")).otherwise(
        F.zip_with("vector", "grad", lambda v, g: v - F.lit(rate) * g)
    )
    return base.select("champion_idx", new.alias("vector"))


def synergy_gradient_step(spark: SparkSession, root: str, rate: float = 0.001) -> DataFrame:
    """The fixed synergy vectors after one full-batch gradient step on the training split."""
    train = build_dataset(spark, root).where(F.col("split") == "train")
    return gradient_step_from(
        train, read_table(spark, root, "champion_vocab"), read_table(spark, root, "model_vectors"), rate
    )


# ---------------------------------------------------------------- initial embeddings


def init_embeddings_from(vocab: DataFrame, dims: int, seed=0, scale: float = 1.0) -> DataFrame:
    """One vector of ``dims`` normal values (mean 0, sd ``scale``) per vocabulary index.

    Box-Muller on two hash-derived uniforms of (seed, index, dimension): the
    values depend only on those three, never on partitioning or retries.
    """
    two_pi = 2.0 * math.pi
    idx = F.col("champion_idx").cast("int")

    def uniform(k, stream):
        h = F.xxhash64(F.lit(str(seed)), idx, k, F.lit(stream))
        return (F.pmod(h, F.lit(1 << 53)).cast("double") + 1.0) / float(1 << 53)

    values = F.transform(
        F.sequence(F.lit(0), F.lit(dims - 1)),
        lambda k: F.lit(scale) * F.sqrt(-2.0 * F.log(uniform(k, 0))) * F.cos(two_pi * uniform(k, 1)),
    )
    return vocab.select(idx.alias("champion_idx"), values.alias("vector"))


def init_embeddings(spark: SparkSession, root: str, dims: int = 125, seed=0, scale: float = 1.0) -> DataFrame:
    """Reproducible standard-normal starting vectors for every vocabulary champion."""
    return init_embeddings_from(read_table(spark, root, "champion_vocab"), dims, seed, scale)


# ---------------------------------------------------------------- the same results as plain SQL (DuckDB dialect)

# Synergy scores of every dataset match, by unnesting both rosters into slot pairs.
_SYNERGY_SCORED = f"""
WITH d AS (SELECT * FROM ({DATASET_SQL})),
v AS (SELECT DISTINCT champion_idx, vector FROM model_vectors WHERE model = 'synergy'),
slots AS (
  SELECT gameid, league, 'B' AS side, generate_subscripts(Blue_champions, 1) AS slot, unnest(Blue_champions) AS idx FROM d
  UNION ALL
  SELECT gameid, league, 'R', generate_subscripts(Red_champions, 1), unnest(Red_champions) FROM d),
pairs AS (
  SELECT a.gameid, a.league, a.side, sum(list_dot_product(va.vector, vb.vector)) AS score
  FROM slots a JOIN slots b ON a.gameid = b.gameid AND a.league = b.league AND a.side = b.side AND a.slot <> b.slot
  JOIN v va ON va.champion_idx = a.idx JOIN v vb ON vb.champion_idx = b.idx
  GROUP BY a.gameid, a.league, a.side),
s AS (
  SELECT d.gameid, d.league, d.split, d.result_binary,
         coalesce(max(CASE WHEN side = 'B' THEN score END), 0.0) AS blue_score,
         coalesce(max(CASE WHEN side = 'R' THEN score END), 0.0) AS red_score
  FROM d LEFT JOIN pairs p ON d.gameid = p.gameid AND d.league = p.league
  GROUP BY d.gameid, d.league, d.split, d.result_binary, d.pos)
SELECT *, blue_score - red_score AS z FROM s
"""

SYNERGY_SCORES_SQL = f"SELECT gameid, league, blue_score, red_score, z AS logit FROM ({_SYNERGY_SCORED})"

SYNERGY_PREDICTIONS_SQL = f"""
SELECT gameid, league, CAST(z > 0 AS INTEGER) AS prediction,
       greatest(z, 0) - z * result_binary + ln(1 + exp(-abs(z))) AS loss,
       CAST(z > 0 AS INTEGER) = result_binary AS correct
FROM ({_SYNERGY_SCORED})
"""
