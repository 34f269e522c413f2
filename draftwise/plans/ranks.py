"""Ladder statistics by region, tier, league points and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.operators.encode import in_vocabulary, normalize_aliases
from draftwise.operators.ladder import latest_rows
from draftwise.plans.stats import LATEST_LADDER
from draftwise.sources.tables import read_table

POINTS_STEP = 200


def points_at(rows: DataFrame, readings: DataFrame, at: str = "gameCreation") -> DataFrame:
    """Adds ``points``: the player's latest league points read at or before ``at``; null without any.

    A player's games and readings go through one window in order of time, so the work grows with their
    number, not with games times readings. Rows without a player find no readings and are spread by time.
    """
    known = readings.where("leaguePoints is not null and region is not null and summonerName is not null and taken_at is not null")
    known = known.select("region", "summonerName", F.col("taken_at").alias(at), F.col("leaguePoints").alias("_read"), F.lit(False).alias("_game"))
    both = rows.withColumn("_game", F.lit(True)).unionByName(known, allowMissingColumns=True)
    nobody = F.when(F.col("summonerName").isNull(), F.col(at))
    in_time = Window.partitionBy("region", "summonerName", nobody).orderBy(at, "_game", "_read")
    points = F.last("_read", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("points", points).where("_game").drop("_game", "_read")


def ladder_rank_stats(spark: SparkSession, root: str, step: int = POINTS_STEP) -> DataFrame:
    """Games and win rate of every ladder champion per region, tier, range of ``step`` points and month."""
    tables = [read_table(spark, root, t) for t in ("ladder_player_rows", "champion_vocab", "champion_aliases", "ladder_ranks")]
    raw, vocab, aliases, readings = tables
    used = ("matchID", "participantId", "region", "summonerName", "tier", "champion", "result", "gameCreation", "ingested_at")
    rows = latest_rows(raw.select(*used)).where(F.col("result").isNotNull())
    rows = points_at(in_vocabulary(normalize_aliases(rows, aliases), vocab), readings)
    keys = [
        "region", "tier", (F.floor(F.col("points") / step) * step).cast("int").alias("points_from"),
        F.trunc(F.to_date("gameCreation"), "month").alias("month"), "champion",
    ]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("result"), 1)).alias("wins"))
    return counts.withColumn("win_rate", F.col("wins") / F.col("games"))


# The same counts as plain SQL (DuckDB dialect).
LADDER_RANK_STATS_SQL = f"""
WITH c AS (
  SELECT l.region, l.tier, l.summonerName, l.gameCreation, coalesce(a.champion, l.champion) AS champion, l.result
  FROM {LATEST_LADDER} l LEFT JOIN champion_aliases a ON l.champion = a.alias WHERE l.result IS NOT NULL),
r AS (SELECT DISTINCT region, summonerName, taken_at, leaguePoints FROM ladder_ranks WHERE leaguePoints IS NOT NULL),
p AS (
  SELECT c.*, r.leaguePoints AS points
  FROM c ASOF LEFT JOIN r ON c.region = r.region AND c.summonerName = r.summonerName AND c.gameCreation >= r.taken_at
  WHERE c.champion IN (SELECT champion FROM champion_vocab))
SELECT region, tier, CAST(floor(points / 200) * 200 AS INTEGER) AS points_from,
       CAST(date_trunc('month', gameCreation) AS DATE) AS month, champion,
       count(*) AS games, count(*) FILTER (WHERE result) AS wins, count(*) FILTER (WHERE result) / count(*) AS win_rate
FROM p GROUP BY ALL
"""
