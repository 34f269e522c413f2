"""Mixes sources to target weights and deals the mix out to shards.

Each source is cut into blocks of documents by a hash of their ids. A source's
quota is the number of blocks that the mix draws from it: whole passes over
the source, then as many more blocks as its target leaves room for. A binary tree over the
output shards splits the quotas of all sources at once: at every node the left half
draws its blocks without replacement (a multivariate hypergeometric draw), so
every shard gets an exact share with the right random spread. A source's
blocks, in a random order, are then handed to the shards one quota after the
other, and each shard shuffles what it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import codes
from draftwise.session import scratch_path, ship_package
from draftwise.sources.tables import read_table

#: Blocks of documents per source: so many for each shard, that every shard can get some of every source.
BLOCKS_A_SHARD = 16
MAX_REPEATS = 3
#: The plan of a mix (a target and quotas per source) is made on the Spark driver for up to this many sources.
MAX_SOURCES = 100_000
WEIGHTS = (5.0, 2.0, 1.0)
#: Characters per output shard, and shards at least.
SHARD_CHARS, MIN_SHARDS = 60_000_000, 64


def target_sizes(sizes: np.ndarray, weights: np.ndarray, most: float = MAX_REPEATS) -> np.ndarray:
    """Shares the total size by weight, at most ``most`` times each source's own size.

    What a full source can't take is shared again among the others by weight.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, free, left = np.zeros(len(sizes)), weights > 0, sizes.sum()
    while free.any() and left > 0:
        share = np.where(free, left * weights / weights[free].sum(), 0)
        full = free & (share > most * sizes)
        if not full.any():
            return targets + share
        targets[full] = most * sizes[full]
        left -= targets[full].sum()
        free &= ~full
    return targets


def fill(words: np.ndarray, target: float, rng: np.random.Generator) -> np.ndarray:
    """How often to take each block so that the words taken come closest to ``target``."""
    total = words.sum()
    if total == 0:
        return np.ones(len(words), int)
    passes = int(target // total)
    taken, left = np.full(len(words), passes), target - passes * total
    for i in rng.permutation(len(words)):
        if 0 < words[i] <= left:
            taken[i] += 1
            left -= words[i]
    rest = np.flatnonzero(taken == passes)
    if left > 0 and len(rest) and passes < MAX_REPEATS:
        i = rest[np.argmin(np.abs(left - words[rest]))]
        taken[i] += abs(left - words[i]) < left
    return taken


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deals the blocks of each source (``quotas``) out to shards: one row per shard.

    Shards differ by one block at most in total; which source each block comes
    from is drawn at random without replacement, node by node.
    """
    out = np.zeros((shards, len(quotas)), np.int64)
    stack = [(0, shards, np.asarray(quotas, np.int64))]
    while stack:
        low, high, own = stack.pop()
        if high - low == 1:
            out[low] = own
            continue
        middle, total = (low + high) // 2, int(own.sum())
        rng = np.random.default_rng([seed, low, high])
        wanted = total * (middle - low) // (high - low)
        left = _draw(rng, own, wanted)
        stack += [(middle, high, own - left), (low, middle, left)]
    return out


def _draw(rng: np.random.Generator, own: np.ndarray, wanted: int) -> np.ndarray:
    """``wanted`` blocks without replacement, one source after the other."""
    left, rest = np.zeros_like(own), int(own.sum())
    for i, n in enumerate(own.tolist()):
        rest -= n
        left[i] = rng.hypergeometric(n, rest, wanted) if n and wanted and rest else min(n, wanted)
        wanted -= int(left[i])
    return left


def _sized(batches):
    for batch in batches:
        for first, end, data, offsets in codes.text_blocks(batch.column(1)):
            gap = np.ones(len(data) + 1, bool)
            gap[1:] = codes.WHITE_SPACE[data]
            begins = ~gap[1:]
            inner = gap[:-1].copy()
            inner[offsets[:-1][offsets[:-1] < len(data)]] = True
            sums = np.concatenate([[0], np.cumsum(begins & inner)])
            yield pa.record_batch(
                [batch.column(0).slice(first, end - first), pa.array(np.diff(sums[offsets]))], names=["row", "size"]
            )


def _source_key(source: Column) -> Column:
    """A key that sorts like the source names by code point, nulls last, and is never null."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


class Mix:
    """The plan of a mix: ``sources`` (key, size, target) and which block goes where how often."""

    def __init__(
        self,
        documents: DataFrame,
        weights: Sequence[float] | Mapping[str | None, float] = WEIGHTS,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
        shards: int | None = None,
        seed: int = 0,
    ):
        """Measures the documents and plans the mix.

        ``weights`` is a weight per source name, or a sequence that is dealt to the
        sources in order of their names (null last) again and again. The size of
        a text is its number of words between ASCII white space; null has none. Documents
        that share an id stand in one block. A source without words has nothing
        to give: its documents pass once. The same input, weights and seed give
        the same mix. Without ``shards`` their number follows the corpus.
        """
        self.spark, self.seed = documents.sparkSession, seed
        self.id_col, self.text_col, self.source_col = id_col, text_col, source_col
        ship_package(self.spark)
        self.shards = shards or max(MIN_SHARDS, (documents.agg(F.sum(F.length(text_col))).first()[0] or 0) // SHARD_CHARS)
        self.blocks = BLOCKS_A_SHARD * max(MIN_SHARDS, self.shards)
        blocks = (
            self.sized(documents, [id_col, source_col])
            .groupBy("key", "block")
            .agg(F.sum("size").alias("words"))
        )
        folder = scratch_path(self.spark, "mix")
        blocks.write.parquet(f"{folder}/blocks")
        blocks = self.spark.read.parquet(f"{folder}/blocks")
        totals = blocks.groupBy("key").agg(F.sum("words").alias("size")).orderBy("key").limit(MAX_SOURCES + 1).toPandas()
        if len(totals) > MAX_SOURCES:
            raise ValueError(f"more than {MAX_SOURCES} sources; group them first")
        names = [None if k == "1" else k[1:] for k in totals["key"]]
        dealt = [weights[n] if isinstance(weights, Mapping) else weights[i % len(weights)] for i, n in enumerate(names)]
        totals["target"] = target_sizes(totals["size"].to_numpy(float), np.array(dealt, float))
        self.sources = self.spark.createDataFrame(totals, "key string, size bigint, target double")

        def draw(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("block")
            rng = np.random.default_rng([seed, *rows["key"].iloc[0].encode()])
            taken = fill(rows["words"].to_numpy(), rows["target"].iloc[0], rng)
            # Pass by pass, each in an order of its own.
            drawn = [rng.permutation(np.flatnonzero(taken > p)) for p in range(taken.max(initial=0))]
            order = np.concatenate([np.zeros(0, int), *drawn])
            return pd.DataFrame({"key": rows["key"].iloc[0], "block": rows["block"].to_numpy()[order], "turn": np.arange(len(order))})

        blocks.join(self.sources.select("key", "target"), "key").groupBy("key").applyInPandas(
            draw, "key string, block int, turn int"
        ).write.parquet(f"{folder}/draws")
        self.draws = self.spark.read.parquet(f"{folder}/draws")

    def sized(self, documents: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``row, size, key, block`` per document."""
        rows = documents.select(F.struct(*keep).alias("row"), self.text_col)
        sized = rows.mapInArrow(_sized, f"row {rows.schema['row'].dataType.simpleString()}, size bigint")
        block = F.pmod(F.xxhash64(F.col("row")[self.id_col], F.lit(self.seed)), F.lit(self.blocks)).cast("int")
        return sized.withColumns({"key": _source_key(F.col("row")[self.source_col]), "block": block})

    def repeats(self, documents: DataFrame) -> DataFrame:
        """``row, size, source_size, target, repeats`` per document: how often the mix has it."""
        times = self.draws.groupBy("key", "block").agg(F.count(F.lit(1)).alias("repeats"))
        sources = self.sources.withColumnRenamed("size", "source_size")
        return (
            self.sized(documents, [self.id_col, self.source_col])
            .join(times, ["key", "block"], "left")
            .join(F.broadcast(sources), "key")  # at most MAX_SOURCES rows
            .select("row", "size", "source_size", "target", F.coalesce("repeats", F.lit(0)).alias("repeats"))
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """The mix itself: documents as often as drawn, shard by shard, each shard shuffled."""
        quotas = self.draws.groupBy("key").agg(F.count(F.lit(1)).alias("n")).orderBy("key").toPandas()
        edges = np.cumsum(split_quotas(quotas["n"].to_numpy(), self.shards, self.seed), axis=0)
        rows = [(key, edges[:, i].tolist()) for i, key in enumerate(quotas["key"])]
        ends = self.spark.createDataFrame(rows, "key string, ends array<bigint>")
        shard = F.size(F.filter("ends", lambda end: end <= F.col("turn")))
        places = self.draws.join(ends, "key").select("key", "block", "turn", shard.alias("shard"))
        block = F.pmod(F.xxhash64(F.col(self.id_col), F.lit(self.seed)), F.lit(self.blocks)).cast("int")
        rows = documents.select(F.struct("*").alias("row"), _source_key(F.col(self.source_col)).alias("key"), block.alias("block"))
        return (
            rows.join(places, ["key", "block"])
            .repartition(self.shards, "shard")
            .sortWithinPartitions("shard", F.xxhash64(F.col("row")[self.id_col], "turn", F.lit(self.seed)))
            .select("row.*")
        )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of all sources takes of every document, counted in the mix itself."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    mix = Mix(documents)
    places = mix.documents(documents.select("doc_id", "source")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("times"))
    planned = mix.repeats(documents).select("row.doc_id", "size", "source_size", "target")
    taken = F.col("size") * F.coalesce("times", F.lit(0))
    return planned.join(places, "doc_id", "left").select("doc_id", "size", "source_size", "target", taken.alias("taken"))
