"""Predicts winners from the champions' earlier results alone: the bar for trained models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.plans.datasets import PRO_MATCHES_SQL, pro_matches
from draftwise.sources.tables import read_table

ROSTER_SIZE = 5
# Scores closer than this are equal; Blue must lead by more to be predicted.
TOLERANCE = 1e-9


def _picks(roster: str, side: str, won: Column) -> Column:
    return F.transform(
        roster, lambda c: F.struct(F.lit(side).alias("side"), c.alias("champion"), won.cast("int").alias("won"))
    )


def with_earlier_record(picks: DataFrame) -> DataFrame:
    """Adds ``games`` and ``wins``: the champion's record over all picks with an earlier ``start``.

    Days are added up first. A popular champion's picks are then spread over its
    days, and only the short list of day totals is gathered per champion. Picks
    without a start have no record and are in none.
    """
    picks = picks.withColumn("day", F.to_date("start"))
    days = picks.where(F.col("day").isNotNull()).groupBy("champion", "day")
    days = days.agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"))
    earlier_days = Window.partitionBy("champion").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "champion", "day", *[F.sum(c).over(earlier_days).alias(f"day_{c}") for c in ("games", "wins")]
    )
    today = Window.partitionBy("champion", "day").orderBy("start")
    so_far, at_once = today.rangeBetween(Window.unboundedPreceding, 0), today.rangeBetween(0, 0)

    def before(value: Column) -> Column:
        return F.sum(value).over(so_far) - F.sum(value).over(at_once)

    picks = picks.withColumns({"today_games": before(F.lit(1)), "today_wins": before(F.col("won"))})
    joined = picks.join(days, ["champion", "day"], "left")
    record = {c: F.coalesce(f"day_{c}", F.lit(0)) + F.col(f"today_{c}") for c in ("games", "wins")}
    return joined.withColumns(record).drop("day", "day_games", "day_wins", "today_games", "today_wins")


def dated_matches(spark: SparkSession, root: str) -> DataFrame:
    """Professional matches with two full rosters, each with its ``start``."""
    full = (F.size("Blue_champions") == ROSTER_SIZE) & (F.size("Red_champions") == ROSTER_SIZE)
    starts = read_table(spark, root, "pro_player_rows").groupBy("gameid").agg(F.min("date").alias("start"))
    return pro_matches(spark, root).where(full).join(starts, "gameid")


def history_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Every full professional match with both sides' mean earlier win rate and the winner it predicts."""
    matches = dated_matches(spark, root)
    blue_won = F.col("result_binary") == 1
    both = F.concat(_picks("Blue_champions", "Blue", blue_won), _picks("Red_champions", "Red", ~blue_won))
    picks = matches.select("gameid", "league", "result_binary", "start", F.explode(both).alias("pick"))
    picks = with_earlier_record(picks.select("gameid", "league", "result_binary", "start", "pick.*"))
    rate = F.when(F.col("games") > 0, F.col("wins") / F.col("games")).otherwise(0.5)
    scores = picks.groupBy("gameid", "league", "result_binary").agg(
        F.avg(F.when(F.col("side") == "Blue", rate)).alias("blue_score"),
        F.avg(F.when(F.col("side") == "Red", rate)).alias("red_score"),
    )
    lead = F.col("blue_score") - F.col("red_score")
    return scores.select("gameid", "blue_score", "red_score", (lead > TOLERANCE).cast("int").alias("prediction"), "result_binary")


def baseline_accuracy(scores: DataFrame) -> DataFrame:
    """One row: the share of right predictions beside the share of the more frequent winner."""
    blue = F.avg("result_binary")
    return scores.agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg((F.col("prediction") == F.col("result_binary")).cast("int")).alias("accuracy"),
        F.greatest(blue, 1 - blue).alias("majority_share"),
    )


# The same scores as plain SQL (DuckDB dialect).
HISTORY_BASELINE_SQL = f"""
WITH s AS (SELECT gameid, min(date) AS start FROM pro_player_rows GROUP BY gameid),
m AS (
  SELECT m.*, s.start FROM ({PRO_MATCHES_SQL}) m JOIN s ON m.gameid = s.gameid
  WHERE len(Blue_champions) = 5 AND len(Red_champions) = 5),
e AS (
  SELECT gameid, league, start, result_binary, 'Blue' AS side, unnest(Blue_champions) AS champion, result_binary AS won FROM m
  UNION ALL
  SELECT gameid, league, start, result_binary, 'Red', unnest(Red_champions), 1 - result_binary FROM m),
t AS (SELECT champion, start, count(*) AS games, sum(won) AS wins FROM e GROUP BY champion, start),
c AS (
  SELECT champion, start, sum(games) OVER w AS games, sum(wins) OVER w AS wins
  FROM t WINDOW w AS (PARTITION BY champion ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
r AS (
  SELECT e.gameid, e.league, e.result_binary,
         avg(coalesce(c.wins / c.games, 0.5)) FILTER (WHERE side = 'Blue') AS blue_score,
         avg(coalesce(c.wins / c.games, 0.5)) FILTER (WHERE side = 'Red') AS red_score
  FROM e JOIN c ON e.champion = c.champion AND e.start = c.start GROUP BY ALL)
SELECT gameid, blue_score, red_score, CAST(blue_score - red_score > 1e-9 AS INTEGER) AS prediction, result_binary FROM r
"""
