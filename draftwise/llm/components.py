"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftwise.session import scratch_path


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (columns ``a``, ``b``): the smallest node it is connected to.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Chains halve
    each time, so long ones take few rounds. A node's smallest neighbour comes from an
    aggregate, so no neighbourhood is ever gathered in one place. The links and each round
    are written to the shared folder: a round reads its input many times, and its plan stays short.
    """
    spark = links.sparkSession
    folder = scratch_path(spark, "components")
    links.where("a is not null and b is not null and a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).write.parquet(f"{folder}/links")
    now = spark.read.parquet(f"{folder}/links")
    before, turn = None, 0
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.where("least < a").select("a", F.col("least").alias("b"))
        large = up.unionByName(own).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        down = large.join(smallest, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = down.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct()
        small.write.parquet(f"{folder}/{turn}")
        now = spark.read.parquet(f"{folder}/{turn}")
        state = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before, turn = state, turn + 1
    roots = now.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("label"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(roots)
