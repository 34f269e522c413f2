"""Days on which a champion's popularity on a ladder server changed for good."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.session import ship_package
from draftwise.sources.tables import read_table


def _times_log(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.where(x > 0, x, 1.0))


def best_cut(games: np.ndarray, picks: np.ndarray) -> list[int]:
    """First places of the segments whose constant rates explain the picks best, at a price of 2 ln(n) a break.

    Goes through the days and keeps the best cut up to each. A start that is worse than a break at a later day
    can never win again and is dropped, so a series with many breaks takes little more than one pass.
    """
    n = len(games)
    price = 2 * np.log(n) if n else 0.0
    all_games = np.concatenate([[0.0], np.cumsum(games, dtype=float)])
    all_picks = np.concatenate([[0.0], np.cumsum(picks, dtype=float)])
    best, previous = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    best[0] = price
    starts = np.zeros(1, np.int64)
    for end in range(1, n + 1):
        g, k = all_games[end] - all_games[starts], all_picks[end] - all_picks[starts]
        value = best[starts] + _times_log(k) + _times_log(g - k) - _times_log(g)
        winner = int(np.argmax(value))
        best[end], previous[end] = value[winner] - price, starts[winner]
        starts = np.append(starts[value >= best[end]], end)
    cuts, end = [], n
    while end:
        end = int(previous[end])
        cuts.append(end)
    return cuts[::-1]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of every series; days stay in flat arrays, a few bytes each."""
    for batch in batches:
        days = batch.column(2)
        edges, (day, games, picks) = days.offsets.to_numpy(), days.values.flatten()
        games, picks = (x.to_numpy().astype(np.int64) for x in (games, picks))
        series, number, first, last = [], [], [], []
        for place, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
            cuts = np.array([*best_cut(games[start:end], picks[start:end]), end - start]) + start
            series += [place] * (len(cuts) - 1)
            number += range(1, len(cuts))
            first += cuts[:-1].tolist()
            last += (cuts[1:] - 1).tolist()
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (games, picks)]
        starts, ends = np.array(first, np.int64), np.array(last, np.int64) + 1
        columns = [
            *(batch.column(i).take(pa.array(series, pa.int64())) for i in (0, 1)), pa.array(number, pa.int32()),
            *(day.take(pa.array(x, pa.int64())) for x in (first, last)), *(pa.array(x[ends] - x[starts]) for x in sums),
        ]
        yield pa.record_batch(columns, names=["server_id", "champion", "segment", "first_day", "last_day", "games", "picks"])


def popularity_segments(daily: DataFrame) -> DataFrame:
    """Cuts every (server, champion) series of daily counts into stretches of a constant pick rate.

    Days without games or with impossible pick counts are left out; copies of a row count once. A series is
    one array with an entry per day, so its size is bounded by the time span, not by the games.
    """
    ship_package(daily.sparkSession)
    usable = daily.where("games > 0 and picks between 0 and games and day is not null")
    series = usable.groupBy("server_id", "champion").agg(F.array_sort(F.collect_set(F.struct("day", "games", "picks"))).alias("days"))
    kinds = {c: daily.schema[c].dataType.simpleString() for c in ("server_id", "champion")}
    found = series.mapInArrow(
        _segments,
        f"server_id {kinds['server_id']}, champion {kinds['champion']}, segment int, first_day date, last_day date, games bigint, picks bigint",
    )
    return found.withColumn("pick_rate", F.col("picks") / F.col("games"))


def trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of constant popularity of every champion on every ladder server."""
    return popularity_segments(read_table(spark, root, "daily_picks"))
