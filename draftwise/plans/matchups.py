"""Repeated drafts: matchup keys, their cardinality, repeats and train/test leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.functions.keys import exact_key, pool_key, team_key
from draftwise.plans.datasets import DATASET_SQL, all_matches, build_dataset


def with_pool_key(matches: DataFrame, col: str = "matchup_id") -> DataFrame:
    return matches.withColumn(col, pool_key("Blue_champions", "Red_champions"))


def matchup_key_pool(spark: SparkSession, root: str) -> DataFrame:
    """Every match with its side-free key of all ten champions."""
    return with_pool_key(all_matches(spark, root)).select("gameid", "league", "matchup_id")


def matchup_key_teams(spark: SparkSession, root: str) -> DataFrame:
    """Every match with a key that ignores sides but keeps the two teams apart."""
    m = all_matches(spark, root)
    return m.select("gameid", "league", team_key("Blue_champions", "Red_champions").alias("matchup_id"))


def matchup_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct ten-champion matchups beside the number of matches."""
    keyed = with_pool_key(all_matches(spark, root))
    return keyed.agg(
        F.countDistinct("matchup_id").alias("distinct_matchups"), F.count(F.lit(1)).alias("games")
    )


def repeated_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Matchups held by two or more matches, with their count, Blue wins and first game id."""
    keyed = with_pool_key(all_matches(spark, root))
    g = keyed.groupBy("matchup_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("result_binary").cast("bigint").alias("blue_wins"),
        F.min("gameid").alias("first_gameid"),
    )
    return g.where(F.col("games") >= 2)


def split_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Matchups present in both the train and the test split, with their counts in each."""
    keyed = with_pool_key(build_dataset(spark, root))
    g = keyed.groupBy("matchup_id").agg(
        F.count(F.when(F.col("split") == "train", F.lit(1))).alias("train_games"),
        F.count(F.when(F.col("split") == "test", F.lit(1))).alias("test_games"),
    )
    return g.where((F.col("train_games") > 0) & (F.col("test_games") > 0))


def duplicate_drafts_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """How many matches repeat a draft exactly, with sides swapped, or with a traded pick.

    The exact key determines the team key, which determines the pool key, so
    three nested aggregates (exact, then team, then pool) give every count; each
    is combined map-side, so a very common draft never gathers in one task.
    """
    m = all_matches(spark, root).select(
        exact_key("Blue_champions", "Red_champions").alias("ek"),
        team_key("Blue_champions", "Red_champions").alias("tk"),
        pool_key("Blue_champions", "Red_champions").alias("pk"),
    )
    by_exact = m.groupBy("ek", "tk", "pk").agg(F.count(F.lit(1)).alias("ne"))
    by_team = by_exact.groupBy("tk", "pk").agg(
        F.sum("ne").alias("nt"),
        F.sum(F.when(F.col("ne") > 1, F.col("ne")).otherwise(0)).alias("exact"),
        F.count(F.when(F.col("ne") == 1, F.lit(1))).alias("single_exact"),
    )
    by_pool = by_team.groupBy("pk").agg(
        F.sum("nt").alias("np"),
        F.sum("exact").alias("exact"),
        F.sum(F.when(F.col("nt") > 1, F.col("single_exact")).otherwise(0)).alias("swapped"),
        F.count(F.when(F.col("nt") == 1, F.lit(1))).alias("single_team"),
    )
    totals = by_pool.agg(
        F.coalesce(F.sum("exact"), F.lit(0)).cast("bigint").alias("exact"),
        F.coalesce(F.sum("swapped"), F.lit(0)).cast("bigint").alias("swapped"),
        F.coalesce(F.sum(F.when(F.col("np") > 1, F.col("single_team")).otherwise(0)), F.lit(0))
        .cast("bigint")
        .alias("traded"),
    )
    kinds = [F.struct(F.lit(k).alias("kind"), F.col(k).alias("games")) for k in ("exact", "swapped", "traded")]
    return totals.select(F.explode(F.array(*kinds)).alias("k")).select("k.kind", "k.games")


# ---------------------------------------------------------------- the same results as plain SQL (DuckDB dialect)

_KEYED = f"""
SELECT *, array_to_string(list_sort(Blue_champions || Red_champions), '-') AS pk,
       array_to_string(list_sort(Blue_champions), '-') AS kb,
       array_to_string(list_sort(Red_champions), '-') AS kr
FROM ({DATASET_SQL})
"""

# Pool key of every match.
POOL_KEY_SQL = f"SELECT gameid, league, pk AS matchup_id FROM ({_KEYED})"

# Team key of every match.
TEAM_KEY_SQL = f"SELECT gameid, league, least(kb, kr) || '/' || greatest(kb, kr) AS matchup_id FROM ({_KEYED})"

# Distinct pool keys and matches.
MATCHUP_CARDINALITY_SQL = f"SELECT count(DISTINCT pk) AS distinct_matchups, count(*) AS games FROM ({_KEYED})"

# Pool keys held by two or more matches.
REPEATED_MATCHUPS_SQL = f"""
SELECT pk AS matchup_id, count(*) AS games, CAST(sum(result_binary) AS BIGINT) AS blue_wins, min(gameid) AS first_gameid
FROM ({_KEYED}) GROUP BY pk HAVING count(*) >= 2
"""

# Pool keys present in both splits.
SPLIT_LEAKAGE_SQL = f"""
SELECT pk AS matchup_id, count(*) FILTER (WHERE split = 'train') AS train_games,
       count(*) FILTER (WHERE split = 'test') AS test_games
FROM ({_KEYED}) GROUP BY pk
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0
"""

# Repeated drafts by kind.
DRAFT_REPEATS_SQL = f"""
WITH k AS (
  SELECT kb || '/' || kr AS ek, least(kb, kr) || '/' || greatest(kb, kr) AS tk, pk FROM ({_KEYED})),
c AS (
  SELECT count(*) OVER (PARTITION BY ek) AS ne, count(*) OVER (PARTITION BY tk) AS nt,
         count(*) OVER (PARTITION BY pk) AS np FROM k)
SELECT 'exact' AS kind, count(*) FILTER (WHERE ne > 1) AS games FROM c
UNION ALL SELECT 'swapped', count(*) FILTER (WHERE nt > 1 AND ne = 1) FROM c
UNION ALL SELECT 'traded', count(*) FILTER (WHERE np > 1 AND nt = 1) FROM c
"""
