"""Top-k rows per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys, order, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each ``keys`` group in ``order``, numbered from 1.

    Meant for already-aggregated tables whose groups are small (for example
    the champions of one team or region).
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)
