"""Ladder crawl operators: latest row per participant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys=("matchID", "participantId"), by: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest ``by``, nulls last; all columns unchanged.

    ``max_by`` is combined map-side, so a key crawled many times is reduced in
    every input task before the shuffle.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in df.columns if c not in keys]), F.struct(F.col(by))).alias("_row")
    return df.groupBy(*keys).agg(latest).select(*[F.col(c if c in keys else f"_row.{c}").alias(c) for c in df.columns])
