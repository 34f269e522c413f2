"""Ladder crawl streams: first arrivals, champion win rates, match assembly, predictions, hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftwise.operators.encode import in_vocabulary, normalize_aliases
from draftwise.operators.ladder import latest_rows
from draftwise.operators.matches import game_sheets, pair_sides
from draftwise.plans.datasets import ladder_rows_as_common
from draftwise.plans.scoring import synergy_score_column
from draftwise.session import ship_package
from draftwise.sources.ladder import DEFAULT_LEAGUE_TAG
from draftwise.streaming.changelog import BATCH_COLUMN, read_all, read_latest, write_batch

def ladder_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """Ladder rows arriving as Parquet files in ``path``, oldest file first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_as_instant(col) -> F.Column:
    """A wall-clock timestamp read as UTC, as an instant (watermarks need instants)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), c))


def instant_as_ntz(col) -> F.Column:
    """The inverse of ``ntz_as_instant``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


EVENT = "_event_time"


# Every stream here keeps its progress in tables, not in state: a micro-batch
# writes what it has, reduced to one row per participant, under its own number, and
# replaces that folder when it is run again. So nothing expires, and a row counts
# however late it comes.

_KEYS = ["matchID", "participantId"]


def _start(stream: DataFrame, sink, checkpoint: str, trigger):
    q = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return q.trigger(**(trigger or {"availableNow": True})).start()


# ---------------------------------------------------------------- first arrival of each participant row


def _first_rows(rows: DataFrame, columns: list[str], order: list[str]) -> DataFrame:
    """The first row per participant; the keys are shuffled once, not again inside the row."""
    first = F.min_by(F.struct(*(c for c in columns if c not in _KEYS)), F.struct(*order)).alias("r")
    return rows.groupBy(*_KEYS).agg(first).select(*(c if c in _KEYS else f"r.{c}" for c in columns))


def start_dedupe(stream: DataFrame, out_path: str, checkpoint: str, trigger=None):
    """Write each micro-batch's first row per (matchID, participantId)."""
    columns = stream.columns

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(_first_rows(batch, columns, ["ingested_at"]), out_path, batch_id)

    return _start(stream, sink, checkpoint, trigger)


def read_dedupe(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per (matchID, participantId): its first arrival."""
    rows = read_all(spark, out_path)
    columns = [c for c in rows.columns if c != BATCH_COLUMN]
    return _first_rows(rows, columns, ["ingested_at", BATCH_COLUMN])


# ---------------------------------------------------------------- champion win rates


def start_champion_win_rates(
    stream: DataFrame, vocab: DataFrame, aliases: DataFrame, out_path: str, checkpoint: str, trigger=None
):
    """Collect first arrivals with a result, champions under their vocabulary names."""
    rows = stream.where(F.col("result").isNotNull()).select(*_KEYS, "region", "champion", "result", "ingested_at")

    def sink(batch: DataFrame, batch_id: int) -> None:
        first = F.min_by(F.struct("region", "champion", "result", "ingested_at"), F.struct("ingested_at")).alias("r")
        firsts = batch.groupBy(*_KEYS).agg(first).select(*_KEYS, "r.*")
        # A name outside the vocabulary stays, as null: it still blocks later arrivals.
        known = in_vocabulary(normalize_aliases(firsts, aliases), vocab).select(*_KEYS, F.col("champion").alias("name"))
        write_batch(firsts.join(known, _KEYS, "left").drop("champion"), out_path, batch_id)

    return _start(rows, sink, checkpoint, trigger)


def read_champion_win_rates(spark: SparkSession, out_path: str) -> DataFrame:
    firsts = read_dedupe(spark, out_path).where(F.col("name").isNotNull())
    g = firsts.groupBy("region", F.col("name").alias("champion")).agg(
        F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("result"), F.lit(1))).alias("wins")
    )
    return g.withColumn("win_rate", F.col("wins") / F.col("games"))


# ---------------------------------------------------------------- match assembly


_CURRENT = ["matchID", "region", "participantId", "teamID", "champion", "result", "ingested_at"]


def start_ladder_matches(
    stream: DataFrame,
    vocab: DataFrame,
    aliases: DataFrame,
    vectors: DataFrame,
    out_path: str,
    checkpoint: str,
    league_tag: str = DEFAULT_LEAGUE_TAG,
    trigger=None,
):
    """Keep ladder match rows (and synergy predictions) current as rows arrive.

    Player rows are kept under ``out_path/rows`` by day of play. Every
    micro-batch re-assembles the games it touched from all their rows so far,
    reading only those days, and writes them to ``out_path/matches``, with a
    deletion marker for games that no longer form a match.
    """
    spark = stream.sparkSession
    ship_package(spark)
    score = synergy_score_column(spark, vectors)
    rows = stream.where(F.col("teamID").isNotNull() & F.col("result").isNotNull())
    rows = rows.select(*_CURRENT, F.to_date("gameCreation").alias("day"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # A day's rows go to few tasks, so that a batch over many days does not leave a file per task and day.
        write_batch(latest_rows(batch, _KEYS).hint("rebalance", "day"), f"{out_path}/rows", batch_id, "day")
        new = read_all(spark, f"{out_path}/rows").where(F.col(BATCH_COLUMN) == batch_id)
        days = [r.day for r in new.select("day").distinct().collect()]  # one row per day of play
        so_far = read_all(spark, f"{out_path}/rows").where(F.col("day").isin(days) & (F.col(BATCH_COLUMN) <= batch_id))
        touched = so_far.join(new.select("matchID").distinct(), "matchID", "left_semi")
        current = latest_rows(touched.select(*_CURRENT), _KEYS)
        s = score("Blue_champions", "Red_champions")
        common = ladder_rows_as_common(current, vocab, aliases, league_tag, keep_region=True)
        games = pair_sides(game_sheets(common, [F.max("region").alias("region")]), ["region"], keep_unpaired=True)
        out = games.withColumn("logit", F.when(F.col("result").isNotNull(), s["blue_score"] - s["red_score"])).select(
            "gameid",
            "region",
            "league",
            "result",
            "Blue_champions",
            "Red_champions",
            "result_binary",
            "logit",
            F.col("result").isNull().alias("deleted"),
        )
        write_batch(out, f"{out_path}/matches", batch_id)

    return _start(rows, sink, checkpoint, trigger)


def read_ladder_matches(spark: SparkSession, out_path: str) -> DataFrame:
    latest = read_latest(spark, f"{out_path}/matches", ["gameid"], tombstone="deleted")
    return latest.select("gameid", "region", "league", "result", "Blue_champions", "Red_champions", "result_binary")


def read_match_predictions(spark: SparkSession, out_path: str) -> DataFrame:
    latest = read_latest(spark, f"{out_path}/matches", ["gameid"], tombstone="deleted")
    full = (F.size("Blue_champions") == 5) & (F.size("Red_champions") == 5)
    return latest.where(full).select(
        "gameid", "logit", (F.col("logit") > 0).cast("int").alias("prediction"), "result_binary"
    )


# ---------------------------------------------------------------- hourly game counts


def hourly_windows(stream: DataFrame, allowance_hours: int = 2) -> DataFrame:
    """Rows with their hour window and whether they arrived in time for it."""
    rows = stream.select("region", "matchID", "ingested_at", ntz_as_instant("gameCreation").alias(EVENT))
    rows = rows.withColumn("w", F.window(EVENT, "1 hour"))
    deadline = instant_as_ntz(F.col("w.end")) + F.expr(f"INTERVAL {int(allowance_hours)} HOURS")
    rows = rows.withColumn("accepted", F.col("ingested_at") < deadline)
    return rows.withColumn("window_start", instant_as_ntz(F.col("w.start")))


def start_hourly_games(stream: DataFrame, out_path: str, late_path: str, checkpoint: str, trigger=None):
    """Count games and rows per region and hour; rows later than the allowance are dropped.

    A row counts if it was ingested before its window's end plus the allowance.
    Dropped rows are written to ``late_path`` by a second query.
    """
    rows = hourly_windows(stream)
    accepted = rows.where("accepted").select("region", "window_start", "matchID")

    def sink(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy("region", "window_start", "matchID").agg(F.count(F.lit(1)).alias("rows"))
        write_batch(counted, out_path, batch_id)

    late = rows.where(~F.col("accepted")).select("region", "window_start", "matchID", "ingested_at")
    q2 = late.writeStream.format("parquet").option("checkpointLocation", checkpoint + "/late").outputMode("append")
    q1 = _start(accepted, sink, checkpoint + "/counts", trigger)
    return q1, q2.trigger(**(trigger or {"availableNow": True})).start(late_path)


def read_hourly_games(spark: SparkSession, out_path: str) -> DataFrame:
    games = read_all(spark, out_path).groupBy("region", "window_start", "matchID").agg(F.sum("rows").alias("rows"))
    return games.groupBy("region", "window_start").agg(
        F.count(F.lit(1)).alias("games"), F.sum("rows").cast("bigint").alias("rows")
    )


def read_dropped_rows(spark: SparkSession, late_path: str) -> DataFrame:
    """Report of dropped late rows per region and hour."""
    return spark.read.parquet(late_path).groupBy("region", "window_start").agg(F.count(F.lit(1)).alias("dropped_rows"))
