"""League standings kept current from a stream of professional exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftwise.plans.datasets import pro_matches_from
from draftwise.sources.versioned import VersionedTable, newest

STANDING_KEYS = ["league", "teamname"]
#: Micro-batches between two compactions of the game table.
COMPACT_EVERY = 50


def pro_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """Professional rows arriving as Parquet files in ``path``, oldest file first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def game_results(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Every game of ``rows`` with its teams and winner; games without a match row are marked deleted."""
    matches = pro_matches_from(rows, vocab).select("gameid", "league", "result_binary")
    sides = rows.where(F.col("side").isin("Blue", "Red")).groupBy("gameid").agg(
        F.max(F.when(F.col("side") == "Blue", F.col("teamname"))).alias("blue_team"),
        F.max(F.when(F.col("side") == "Red", F.col("teamname"))).alias("red_team"),
    )
    games = rows.select("gameid").distinct().join(matches, "gameid", "left").join(sides, "gameid", "left")
    return games.withColumn("deleted", F.col("result_binary").isNull())


def team_rows(games: DataFrame, sign: int = 1) -> DataFrame:
    """One row per (game, team) with signed game and win counts."""
    blue = games.select("league", F.col("blue_team").alias("teamname"), (F.col("result_binary") == 1).alias("won"))
    red = games.select("league", F.col("red_team").alias("teamname"), (F.col("result_binary") == 0).alias("won"))
    both = blue.unionByName(red).where(F.col("teamname").isNotNull())
    return both.select(*STANDING_KEYS, F.lit(sign).alias("games"), F.when(F.col("won"), sign).otherwise(0).alias("wins"))


def merge_standings(standings: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Add signed counts to the standings (full outer merge on league and team)."""
    d = delta.groupBy(*STANDING_KEYS).agg(F.sum("games").alias("dg"), F.sum("wins").alias("dw"))
    if standings is None:
        merged = d.select(*STANDING_KEYS, F.col("dg").alias("games"), F.col("dw").alias("wins"))
    else:
        j = standings.join(d, STANDING_KEYS, "full_outer")
        merged = j.select(
            *STANDING_KEYS,
            (F.coalesce("games", F.lit(0)) + F.coalesce("dg", F.lit(0))).alias("games"),
            (F.coalesce("wins", F.lit(0)) + F.coalesce("dw", F.lit(0))).alias("wins"),
        )
    merged = merged.where(F.col("games") != 0)
    return merged.select(
        *STANDING_KEYS,
        F.col("games").cast("bigint").alias("games"),
        F.col("wins").cast("bigint").alias("wins"),
        (F.col("games") - F.col("wins")).cast("bigint").alias("losses"),
    )


def start_league_standings(
    stream: DataFrame, vocab: DataFrame, games_path: str, standings_path: str, checkpoint: str, trigger=None
):
    """Keep per-league standings current; a re-exported game replaces its earlier version.

    Each micro-batch adds its games to the game table and merges the change in
    counts (new results minus the ones they replace) into the standings. Earlier games
    are read to find the replaced results, but never written again. A batch that is
    replayed after a restart finds its versions in place and changes nothing.
    """
    spark = stream.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Batch b reads versions up to b of both tables and writes version b + 1. A replay
        # of b reads the same inputs and finds version b + 1 already published.
        games = VersionedTable(spark, games_path)
        table = VersionedTable(spark, standings_path)
        target = batch_id + 1
        if games.has(target) and table.has(target):
            return
        prev_table = table.at_or_before(batch_id)
        new = game_results(batch, vocab).persist()
        try:
            ids = new.select("gameid")
            delta = team_rows(new.where(~F.col("deleted")), 1)
            if games.at_or_before(batch_id) is not None:
                replaced = newest(games.changes(batch_id).join(ids, "gameid", "left_semi"))
                delta = delta.unionByName(team_rows(replaced.where(~F.col("deleted")), -1))
            old_standings = table.read(prev_table) if prev_table is not None else None
            table.write(merge_standings(old_standings, delta), target)
            games.write(new, target)
            if target % COMPACT_EVERY == 0:
                games.compact()
        finally:
            new.unpersist()

    q = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return q.trigger(**(trigger or {"availableNow": True})).start()


def read_standings(spark: SparkSession, standings_path: str) -> DataFrame:
    return VersionedTable(spark, standings_path).read()
