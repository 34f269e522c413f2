"""Approximate statistics: distinct counts, quantiles, heavy hitters and sampled rates.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles use
Spark's Greenwald-Khanna based ``percentile_approx``; both keep fixed-size
state per group, merge map-side and never gather a group's raw values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.functions.hashing import unit_uniform
from draftwise.functions.keys import pool_key
from draftwise.operators.encode import normalize_aliases
from draftwise.operators.picks import picked_champions
from draftwise.operators.ranking import top_n_per_group
from draftwise.plans.datasets import union_regions
from draftwise.sources.tables import read_table

# Log2 of the buckets of the HyperLogLog sketches: a relative error of about 0.6%.
HLL_BUCKETS = 15
# Accuracy of percentile_approx: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct ten-champion matchups over all matches, and the exact match count."""
    m = union_regions(spark, root).select(pool_key("Blue_champions", "Red_champions").alias("k"))
    return m.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("k", HLL_BUCKETS)).cast("bigint").alias("approx_distinct"),
        F.count(F.lit(1)).alias("games"),
    )


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ladder players per region and tier, with exact row counts."""
    rows = read_table(spark, root, "ladder_player_rows")
    return rows.groupBy("region", "tier").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("summonerName", HLL_BUCKETS)).cast("bigint").alias("approx_players"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_gamelength_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of professional game length per league."""
    rows = read_table(spark, root, "pro_player_rows").where(
        F.col("gamelength").isNotNull() & F.col("league").isNotNull()
    )
    games = rows.groupBy("gameid", "league").agg(F.max("gamelength").alias("gamelength"))
    q = F.percentile_approx("gamelength", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = games.groupBy("league").agg(F.count(F.lit(1)).alias("games"), q.alias("q"))
    return g.select(
        "league",
        "games",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_champions(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten most picked ladder champions per region (alias spellings merged).

    The key space (region x champion) is bounded by the vocabulary, so counts
    combined map-side are exact at the cost of a sketch; the ranking is then
    exact too, which satisfies any count-error bound.
    """
    rows = read_table(spark, root, "ladder_player_rows").select("region", "champion")
    rows = normalize_aliases(rows, read_table(spark, root, "champion_aliases"))
    counts = rows.groupBy("region", "champion").agg(F.count(F.lit(1)).alias("approx_picks"))
    top = top_n_per_group(counts, ["region"], [F.desc("approx_picks"), F.asc_nulls_last("champion")], n)
    return top.select("region", "rank", "champion", "approx_picks")


def sampled_games(raw: DataFrame, fraction: float, seed) -> DataFrame:
    """Rows of the games whose hash of (seed, gameid) falls below ``fraction``."""
    return raw.where(unit_uniform(F.lit(str(seed)), F.col("gameid")) < F.lit(fraction))


def approx_pick_rate_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed=0) -> DataFrame:
    """Pick rates estimated from a reproducible sample of whole professional games."""
    raw = sampled_games(read_table(spark, root, "pro_player_rows"), fraction, seed)
    vocab = read_table(spark, root, "champion_vocab")
    games = raw.agg(F.countDistinct("gameid")).scalar()
    counts = picked_champions(raw, vocab).groupBy("champion").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("champion", (F.col("_n") / games).alias("approx_pick_rate"))


# ---------------------------------------------------------------- the same results as plain SQL (DuckDB dialect)

# Exact ladder top ten per region.
TOP_CHAMPIONS_SQL = """
WITH c AS (
  SELECT l.region, coalesce(a.champion, l.champion) AS champion, count(*) AS approx_picks
  FROM ladder_player_rows l LEFT JOIN champion_aliases a ON l.champion = a.alias
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY approx_picks DESC, champion NULLS LAST) AS rank FROM c)
SELECT region, CAST(rank AS INTEGER) AS rank, champion, approx_picks FROM r WHERE rank <= 10
"""
