"""Champion name encoding: aliases, the fixed vocabulary and a derived one.

Lookups are joined without a broadcast hint: they are tiny, so Catalyst's
size-checked automatic broadcast picks a broadcast hash join (which is immune
to the heavily skewed champion key), and a larger lookup falls back to a
shuffle join instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftwise.operators.positions import exact_positions


def fixed_vocabulary(spark, names) -> DataFrame:
    """Number a caller-supplied ordered list of names from 0, played or not."""
    arr = spark.createDataFrame([(list(names),)], "names array<string>")
    return arr.select(F.posexplode("names").alias("champion_idx", "champion")).select(
        "champion", F.col("champion_idx").cast("int").alias("champion_idx")
    )


def normalize_aliases(df: DataFrame, aliases: DataFrame, col: str = "champion") -> DataFrame:
    """Replace a name that equals an alias exactly by its canonical name; others pass."""
    lut = aliases.select(F.col("alias").alias("_alias"), F.col("champion").alias("_canonical"))
    joined = df.join(lut, df[col] == lut["_alias"], "left")
    return joined.withColumn(col, F.coalesce(F.col("_canonical"), F.col(col))).drop("_alias", "_canonical")


def encode_champions(
    df: DataFrame, vocab: DataFrame, col: str = "champion", idx_col: str = "champion_idx"
) -> DataFrame:
    """Add the vocabulary index of ``col`` (exact match); unknown names get null."""
    lut = vocab.select(F.col("champion").alias("_name"), F.col("champion_idx").cast("int").alias(idx_col))
    return df.join(lut, df[col] == lut["_name"], "left").drop("_name")


def in_vocabulary(df: DataFrame, vocab: DataFrame, col: str = "champion") -> DataFrame:
    """Keep rows whose ``col`` is exactly a vocabulary name."""
    lut = vocab.select(F.col("champion").alias("_name"))
    return df.join(lut, df[col] == lut["_name"], "left_semi")


def derived_vocabulary(names: DataFrame, col: str = "champion") -> DataFrame:
    """Number the distinct non-null names from 0 in ascending byte order, without gaps."""
    distinct = names.where(F.col(col).isNotNull()).select(F.col(col).alias("champion")).distinct()
    ranked = exact_positions(distinct, order_cols=["champion"], bucket_col=F.substring(F.hex(F.col("champion")), 1, 4))
    return ranked.select("champion", F.col("pos").cast("int").alias("champion_idx"))
