"""Per-batch output folders and the table they describe.

``write_batch`` replaces the folder of one micro-batch, which makes
``foreachBatch`` sinks idempotent. ``read_latest`` keeps, per key, the row of
the newest batch (``max_by``, combined map-side) and drops tombstones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, *by: str) -> None:
    df.write.mode("overwrite").partitionBy(*by).parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")


def read_all(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_latest(spark: SparkSession, path: str, keys, order=(BATCH_COLUMN,), tombstone: str | None = None) -> DataFrame:
    """The newest row of every key; rows whose ``tombstone`` column is true mark deletions."""
    df = read_all(spark, path)
    cols = [c for c in df.columns if c not in keys]
    rank = F.struct(*[F.col(c) for c in order])
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_r"))
    out = latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])
    if tombstone:
        out = out.where(~F.col(tombstone)).drop(tombstone)
    return out.drop(BATCH_COLUMN)
