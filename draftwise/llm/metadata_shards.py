"""Splits a corpus into shards of nearly equal size, each holding documents that resemble one another.

The documents are points in a space of metadata (source, language, length). A
k-d tree cuts the space: each part is split along its widest dimension at the
weighted median, until every part is one shard. A training job can then
read the shards it needs by source, language or length, in equal portions.

All levels of the tree are DataFrame aggregates over a few numbers per document. No task
and no driver loop sees the documents of one part together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from draftwise.operators.positions import exact_positions
from draftwise.session import scratch_path
from draftwise.sources.tables import read_table

SHARDS = 8
DIMENSIONS = ("source", "lang", "n_chars")
#: A cut is found digit by digit: the place along the dimension, then a text hash, then a document hash.
_DIGITS, _DIGIT_BITS = 4, 12
_PART_BITS = _DIGITS * _DIGIT_BITS // 3


def text_bytes(text_col: str = "text") -> Column:
    """UTF-8 bytes of a text, and one more for its end; a null text has none."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("bigint")


def _coordinate(documents: DataFrame, name: str) -> Column:
    """A dimension as a number from 0 to 1: names by hash, amounts by their logarithm; null is 0."""
    if isinstance(documents.schema[name].dataType, StringType):
        return F.coalesce(F.pmod(F.xxhash64(name), F.lit(1 << 20)) / F.lit(float(1 << 20)), F.lit(0.0))
    return F.coalesce(F.log1p(F.abs(F.col(name).cast("double"))) / F.lit(64.0), F.lit(0.0))


def _digit(number: int) -> Column:
    shift = (_DIGITS - 1 - number) * _DIGIT_BITS
    return F.shiftright("key", shift).bitwiseAND((1 << _DIGIT_BITS) - 1)


def _cuts(keyed: DataFrame, parts: DataFrame) -> DataFrame:
    """``part, cut``: the key at which each part's running weight comes closest to its goal.

    Each pass sums the weights by the next digit of the key, only where the digits before
    are those of the cut. A part has at most 4,096 sums, whatever the number of rows.
    """
    found = parts.select("part", F.lit(0).cast("bigint").alias("prefix"), F.lit(0).cast("bigint").alias("below"), "goal")
    for number in range(_DIGITS):
        shift = (_DIGITS - number) * _DIGIT_BITS
        open_rows = keyed.join(F.broadcast(found), "part").where(F.shiftright("key", shift) == F.col("prefix"))
        sums = open_rows.groupBy("part", "prefix", "below", "goal", _digit(number).alias("digit")).agg(F.sum("weight").alias("weight"))
        running = F.col("below") + F.sum("weight").over(Window.partitionBy("part").orderBy("digit"))
        reached = sums.withColumn("above", running).where("above >= goal")
        first = reached.groupBy("part").agg(F.min_by(F.struct("prefix", "goal", "digit", "above", "weight"), "digit").alias("c"))
        found = first.select(
            "part",
            (F.shiftleft("c.prefix", _DIGIT_BITS) + F.col("c.digit")).alias("prefix"),
            (F.col("c.above") - F.col("c.weight")).alias("below"),
            "c.goal",
            "c.above",
        )
        if number < _DIGITS - 1:
            found = found.drop("above")
    nearer = F.col("above") - F.col("goal") <= F.col("goal") - F.col("below")
    return found.select("part", (F.col("prefix") + F.when(nearer, 1).otherwise(0)).alias("cut"))


def _split(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """One level of the tree: every part that stands for several shards becomes two.

    The tables of parts and cuts have a few numbers per shard, so they are broadcast: a million shards take 50 MB.
    """
    spans = rows.where("shards > 1").groupBy("part", "shards").agg(
        F.sum("weight").alias("total"), *[F.min(n).alias(f"{n}_low") for n in names], *[F.max(n).alias(f"{n}_high") for n in names]
    )
    widths = F.array(*[F.struct((F.col(f"{n}_high") - F.col(f"{n}_low")).alias("width"), F.lit(-i).alias("i"), F.col(f"{n}_low").alias("low")) for i, n in enumerate(names)])
    half = F.floor(F.col("shards") / 2)
    parts = spans.withColumn("w", F.array_max(widths)).select(
        "part", F.col("w.i").alias("axis"), F.col("w.low").alias("low"), F.col("w.width").alias("width"),
        (F.col("total") * half / F.col("shards")).alias("goal"),
    )
    axis = F.coalesce(*[F.when(F.col("axis") == -i, F.col(n)) for i, n in enumerate(names)])
    steps = (1 << _PART_BITS) - 1
    place = F.when(F.col("width") > 0, F.floor((axis - F.col("low")) / F.col("width") * steps)).otherwise(0).cast("bigint")
    key = F.shiftleft(place, 2 * _PART_BITS) + F.shiftleft("text_hash", _PART_BITS) + F.col("own_hash")
    keyed = rows.join(F.broadcast(parts.drop("goal")), "part").select("part", key.alias("key"), "weight")
    cuts = _cuts(keyed, parts)
    placed = rows.join(F.broadcast(parts.drop("goal").join(cuts, "part")), "part", "left")
    right = key >= F.col("cut")
    return placed.select(
        *[c for c in rows.columns if c not in ("part", "shards")],
        (F.col("part") + F.when(right, half).otherwise(0)).cast("int").alias("part"),
        F.when(F.col("cut").isNull(), F.col("shards")).when(right, F.col("shards") - half).otherwise(half).cast("int").alias("shards"),
    )


def assign_shards(
    documents: DataFrame,
    shards: int | None = SHARDS,
    target_bytes: int | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` of every document.

    Give the number of shards, or ``target_bytes`` per shard with ``shards=None``. ``size`` is the text's
    UTF-8 bytes plus one. Shards differ in size by about one document per level of the tree. Copies of
    a text share their metadata and lie side by side, so they land in one shard unless a cut runs through
    their group, as it must when they outweigh a shard. ``slot`` numbers a shard's documents
    from 0 in an order set by hashes, so a shard can be read as it lies.

    Null texts count as empty, null metadata as 0. Rows with the same id are all kept. An empty table gives
    an empty result. With fewer documents than shards some shards stay empty.
    """
    spark = documents.sparkSession
    names = [f"_d{i}" for i in range(len(dimensions))]
    mask = F.lit((1 << _PART_BITS) - 1)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(
        F.col(id_col).alias("id"),
        text_bytes(text_col).alias("weight"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.col(id_col)).bitwiseAND(mask).alias("own_hash"),
        *[_coordinate(documents, d).alias(n) for d, n in zip(dimensions, names, strict=True)],
    ).withColumns({"text_hash": F.xxhash64("text_crc32", "weight").bitwiseAND(mask), "part": F.lit(0)})
    folder = scratch_path(spark, "shards")
    rows.write.parquet(f"{folder}/0")
    rows = spark.read.parquet(f"{folder}/0")
    if shards is None:
        total = rows.agg(F.sum("weight")).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    rows = rows.withColumn("shards", F.lit(shards))
    for level in range(1, max(shards - 1, 0).bit_length() + 1):
        _split(rows, names).write.parquet(f"{folder}/{level}")
        rows = spark.read.parquet(f"{folder}/{level}")
    spread = F.xxhash64("id", F.lit("slot")).bitwiseAND((1 << 63) - 1)
    placed = exact_positions(
        rows.withColumn("_order", spread), ["_order", "id", "text_crc32"], F.shiftright("_order", 51), group_cols=["part"], pos_col="slot"
    )
    return placed.select(F.col("id").alias(id_col), F.col("weight").alias("size"), "text_crc32", F.col("part").alias("shard"), "slot")


def write_shards(documents: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Writes the documents to one folder per shard, ``path/shard=N``, with their slots. Ids must be unique."""
    documents.join(assigned.select(id_col, "shard", "slot"), id_col).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deals the whole ``documents`` table to eight shards of nearly equal size."""
    shards = assign_shards(read_table(spark, sf_dir, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
