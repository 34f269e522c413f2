"""Exact, gap-free positions in a global order without a single-partition sort.

Rows are hashed into buckets by an order-preserving prefix of the sort key.
A window numbers the rows inside each bucket; a small table of bucket sizes
gives each bucket its offset, and ``pos = offset + local number - 1``. The
bucket sizes are a map-side-combined count of the same input, whose upstream
shuffle Spark reuses instead of computing it twice. The size table has at most one
row per bucket, a bound fixed by the prefix length rather than by the data, and
adaptive execution broadcasts it back when it is small.

Rows are dealt to their buckets before the order is computed. So an order given as an
expression, such as a hash of the row, is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_col_type(df: DataFrame, col: Column) -> str:
    """Simple type name of ``col`` evaluated over ``df``."""
    return df.select(col.alias("_b")).schema["_b"].dataType.simpleString()


def exact_positions(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    bucket_col: Column,
    group_cols: Sequence[str] = (),
    pos_col: str = "pos",
    total_col: str | None = None,
) -> DataFrame:
    """Add ``pos`` numbering rows 0..n-1 within each group in ``order_cols`` order.

    ``bucket_col`` must be monotone in the order: every row of a smaller
    bucket sorts before every row of a larger one (a key prefix does this).
    ``total_col``, when given, receives the group's row count.
    """
    groups = list(group_cols)
    part = groups + ["_bucket"]
    # A non-null bucket keeps Catalyst from inferring a not-null filter on the
    # join key, which would make the two uses of the input differ and block
    # shuffle reuse.
    bucketed = df.withColumn("_bucket", F.coalesce(bucket_col, F.lit(0).cast(bucket_col_type(df, bucket_col))))
    local = Window.partitionBy(*part).orderBy(*order_cols)
    ranked = bucketed.repartition(*part).withColumn("_local", F.row_number().over(local))

    # Sizes come from a count combined map-side, so the second use of the
    # input needs no sort or window, only the shuffle it shares with the first.
    sizes = bucketed.groupBy(*part).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    keep = part + ["_offset"]
    if total_col:
        offsets = offsets.withColumn("_total", F.sum("_size").over(Window.partitionBy(*groups)))
        keep.append("_total")
    offsets = offsets.select(*keep)
    out = ranked.join(offsets, part)
    out = out.withColumn(pos_col, (F.col("_offset") + F.col("_local") - 1).cast("bigint"))
    if total_col:
        out = out.withColumnRenamed("_total", total_col)
    return out.drop("_bucket", "_local", "_offset")
