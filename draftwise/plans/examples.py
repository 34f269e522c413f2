"""Model-ready examples: saved splits, sizes, positions, epoch batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.functions.hashing import hex_prefix_bucket, md5_order_key
from draftwise.operators.positions import exact_positions
from draftwise.plans.datasets import DATASET_SQL, build_dataset, save_dataset
from draftwise.session import scratch_path
from draftwise.sources.splits import SPLITS, check_split, read_split

BATCH_SIZE = 12
EPOCHS = 100
# Buckets per epoch for the epoch orders: 16**2, so the bucket-size table has
# at most epochs x 256 rows whatever the split size.
EPOCH_BUCKET_DIGITS = 2
ROSTER_SIZE = 5


def valid_rosters() -> F.Column:
    """Both rosters hold exactly five non-null entries."""
    def ok(c):
        return (F.size(c) == ROSTER_SIZE) & F.forall(c, lambda x: x.isNotNull())

    return ok(F.col("Blue_champions")) & ok(F.col("Red_champions"))


def examples_from(dataset: DataFrame) -> DataFrame:
    """Rows of the dataset that can be training examples."""
    return dataset.where(valid_rosters())


def training_examples(spark: SparkSession, root: str) -> DataFrame:
    """Valid matches of the dataset with split, rosters and label; invalid ones are refused."""
    ds = build_dataset(spark, root)
    return examples_from(ds).select("gameid", "split", "Blue_champions", "Red_champions", "result_binary")


def refused_examples(spark: SparkSession, root: str) -> int:
    """Number of dataset rows refused as training examples."""
    return build_dataset(spark, root).where(~valid_rosters()).count()


def split_sizes_from(dataset: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Examples and mini-batches per split, both splits listed even when empty."""
    spark = dataset.sparkSession
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    counts = dataset.groupBy("split").agg(F.count(F.lit(1)).alias("examples"))
    out = names.join(counts, "split", "left").select(
        "split", F.coalesce(F.col("examples"), F.lit(0)).cast("bigint").alias("examples")
    )
    return out.withColumn("batches", F.ceil(F.col("examples") / F.lit(batch_size)).cast("bigint"))


def split_sizes(spark: SparkSession, root: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Examples and mini-batches of twelve in each split."""
    return split_sizes_from(build_dataset(spark, root), batch_size)


def saved_dataset(spark: SparkSession, root: str, seed=0, path: str | None = None) -> str:
    """Write the dataset to ``path`` (a new folder under the shared work folder by default)."""
    return save_dataset(spark, root, path or scratch_path(spark, "dataset"), seed)


def load_split(spark: SparkSession, root: str, split: str = "train", path: str | None = None) -> DataFrame:
    """One split of the written dataset, as written (rosters, label and position)."""
    check_split(split)
    path = path or saved_dataset(spark, root)
    out = read_split(spark, path, split)
    return out.select("gameid", "league", "Blue_champions", "Red_champions", "result_binary", "pos")


def example_at_position(
    spark: SparkSession, root: str, split: str = "train", positions=tuple(range(BATCH_SIZE)), path: str | None = None
) -> DataFrame:
    """The examples at the given positions of a saved split, counted from 0 within it."""
    check_split(split)
    rows = load_split(spark, root, split, path)
    # The split's first position is one number, read from a one-row aggregate.
    first = rows.agg(F.min("pos")).first()[0]
    within = rows.withColumn("position", F.col("pos") - F.lit(first if first is not None else 0))
    return within.where(F.col("position").isin(*[int(p) for p in positions])).select(
        "position", "Blue_champions", "Red_champions", "result_binary"
    )


def epoch_batches_from(
    train: DataFrame, seed=0, epochs: int = EPOCHS, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """A fresh seeded order of ``train`` for every epoch, cut into batches of ``batch_size``."""
    per_epoch = train.select("gameid", "league", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    key = md5_order_key(seed, "epoch", "gameid")
    ordered = exact_positions(
        per_epoch,
        order_cols=[F.unhex(key), "gameid", "league"],  # as bytes: the same order in half the space
        bucket_col=hex_prefix_bucket(key, EPOCH_BUCKET_DIGITS),
        group_cols=["epoch"],
    )
    return ordered.select(
        F.col("epoch").cast("int").alias("epoch"),
        "gameid",
        "league",
        "pos",
        F.floor(F.col("pos") / F.lit(batch_size)).cast("bigint").alias("batch_id"),
    )


def epoch_batches(
    spark: SparkSession, root: str, seed=0, epochs: int = EPOCHS, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Epoch orders and batch numbers of the training split, which is saved once and read by every epoch."""
    return epoch_batches_from(load_split(spark, root, "train"), seed, epochs, batch_size)


# ---------------------------------------------------------------- the same results as plain SQL (DuckDB dialect)

# Valid training examples.
TRAINING_EXAMPLES_SQL = f"""
SELECT gameid, split, Blue_champions, Red_champions, result_binary FROM ({DATASET_SQL})
WHERE len(Blue_champions) = 5 AND len(Red_champions) = 5
  AND list_count(Blue_champions) = 5 AND list_count(Red_champions) = 5
"""

# Examples and batches per split.
SPLIT_SIZES_SQL = f"""
WITH s AS (SELECT * FROM (VALUES ('train'), ('test')) t(split)),
c AS (SELECT split, count(*) AS n FROM ({DATASET_SQL}) GROUP BY split)
SELECT s.split, CAST(coalesce(c.n, 0) AS BIGINT) AS examples, CAST(ceil(coalesce(c.n, 0) / 12) AS BIGINT) AS batches
FROM s LEFT JOIN c ON s.split = c.split
"""

# The training split as saved.
LOAD_SPLIT_SQL = f"""
SELECT gameid, league, Blue_champions, Red_champions, result_binary, pos FROM ({DATASET_SQL}) WHERE split = 'train'
"""

# The first twelve training examples.
EXAMPLE_AT_POSITION_SQL = f"""
WITH t AS (SELECT * FROM ({DATASET_SQL}) WHERE split = 'train')
SELECT pos - (SELECT min(pos) FROM t) AS position, Blue_champions, Red_champions, result_binary
FROM t WHERE pos - (SELECT min(pos) FROM t) < 12
"""

# Epoch orders of the training split.
EPOCH_BATCHES_SQL = f"""
WITH t AS (SELECT gameid, league FROM ({DATASET_SQL}) WHERE split = 'train'),
e AS (SELECT CAST(epoch AS INTEGER) AS epoch, gameid, league FROM t, range(100) r(epoch)),
o AS (
  SELECT epoch, gameid, league,
         row_number() OVER (PARTITION BY epoch ORDER BY md5('0:' || epoch || ':' || gameid), gameid, league) - 1 AS pos
  FROM e)
SELECT epoch, gameid, league, CAST(pos AS BIGINT) AS pos, CAST(floor(pos / 12) AS BIGINT) AS batch_id FROM o
"""
