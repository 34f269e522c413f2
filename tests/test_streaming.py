"""Streaming semantics on made-up crawl files: updates by re-crawl, first arrivals, lateness."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from draftwise.session import scratch_path
from draftwise.streaming import ladder as L

SCHEMA = (
    "matchID string, region string, participantId int, teamID int, summonerName string, tier string, "
    "champion string, result boolean, gameCreation timestamp_ntz, gameDuration int, ingested_at timestamp_ntz"
)
T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _game(mid, champs, blue_won, arrived, created=T0):
    rows = []
    for k, c in enumerate(champs):
        team = 100 if k < 5 else 200
        won = blue_won if k < 5 else not blue_won
        rows.append((mid, "kr", k + 1, team, f"p{k}", "MASTER", c, won, created, 1800, arrived))
    return rows


def _land(spark, folder, batches):
    """Write each batch of rows as one file, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for k, rows in enumerate(batches):
        tmp = scratch_path(spark, "file")
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = os.path.join(folder, f"{k:04d}.parquet")
        os.rename(os.path.join(tmp, part), target)
        os.utime(target, (1_700_000_000 + k, 1_700_000_000 + k))


@pytest.fixture
def lookups(spark):
    vocab = spark.createDataFrame([(i, f"c{i}") for i in range(20)], "champion_idx int, champion string")
    aliases = spark.createDataFrame([("C0", "c0")], "alias string, champion string")
    vectors = spark.createDataFrame(
        [("synergy", i, [float(i % 3) / 64.0, 1.0 / 64.0]) for i in range(20)],
        "model string, champion_idx int, vector array<double>",
    )
    return vocab, aliases, vectors


def test_recrawl_updates_the_match(spark, tmp_path, lookups):
    vocab, aliases, vectors = lookups
    first = _game("KRS_1", [f"c{i}" for i in range(10)], True, T0 + dt.timedelta(minutes=40))
    again = _game("KRS_1", ["C0"] + [f"c{i}" for i in range(11, 20)], False, T0 + dt.timedelta(days=2))
    other = _game("KRS_2", [f"c{i}" for i in range(10)], False, T0 + dt.timedelta(hours=1))
    landing = str(tmp_path / "landing")
    _land(spark, landing, [first, other, again])
    schema = spark.createDataFrame([], SCHEMA).schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    L.start_ladder_matches(L.ladder_stream(spark, landing, schema), vocab, aliases, vectors, out, ckpt).awaitTermination()
    got = {r.gameid: r for r in L.read_ladder_matches(spark, out).collect()}
    assert set(got) == {"KRS_1", "KRS_2"}
    assert list(got["KRS_1"].Blue_champions) == [0, 11, 12, 13, 14] and got["KRS_1"].result == "Red"
    preds = {r.gameid: r for r in L.read_match_predictions(spark, out).collect()}
    assert set(preds) == {"KRS_1", "KRS_2"}


def test_first_arrival_is_kept(spark, tmp_path):
    early = _game("KRS_1", [f"c{i}" for i in range(10)], True, T0 + dt.timedelta(minutes=40))
    late = _game("KRS_1", [f"c{i}" for i in range(10, 20)], True, T0 + dt.timedelta(days=1))
    landing = str(tmp_path / "landing")
    _land(spark, landing, [early + late[:3], late])
    schema = spark.createDataFrame([], SCHEMA).schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    L.start_dedupe(L.ladder_stream(spark, landing, schema), out, ckpt).awaitTermination()
    rows = L.read_dedupe(spark, out).collect()
    assert len(rows) == 10 and {r.champion for r in rows} == {f"c{i}" for i in range(10)}


def test_rows_after_the_allowance_are_dropped_and_reported(spark, tmp_path):
    on_time = _game("KRS_1", [f"c{i}" for i in range(10)], True, T0 + dt.timedelta(minutes=50))
    late = _game("KRS_2", [f"c{i}" for i in range(10)], True, T0 + dt.timedelta(hours=3, minutes=5))
    landing = str(tmp_path / "landing")
    _land(spark, landing, [on_time, late])
    schema = spark.createDataFrame([], SCHEMA).schema
    out, drop, ckpt = str(tmp_path / "out"), str(tmp_path / "late"), str(tmp_path / "ckpt")
    for q in L.start_hourly_games(L.ladder_stream(spark, landing, schema), out, drop, ckpt):
        q.awaitTermination()
    counts = [tuple(r) for r in L.read_hourly_games(spark, out).collect()]
    assert counts == [("kr", T0, 1, 10)]
    dropped = [tuple(r) for r in L.read_dropped_rows(spark, drop).collect()]
    assert dropped == [("kr", T0, 10)]


def test_a_row_that_is_weeks_late_completes_its_game(spark, tmp_path, lookups):
    vocab, aliases, vectors = lookups
    whole = _game("KRS_1", [f"c{i}" for i in range(10)], True, T0 + dt.timedelta(minutes=40))
    later = _game("KRS_2", [f"c{i}" for i in range(10)], True, T0 + dt.timedelta(days=44), T0 + dt.timedelta(days=44))
    last = [(*whole[9][:-1], T0 + dt.timedelta(days=45))]
    landing = str(tmp_path / "landing")
    _land(spark, landing, [whole[:9], later, last])
    schema = spark.createDataFrame([], SCHEMA).schema
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    L.start_ladder_matches(L.ladder_stream(spark, landing, schema), vocab, aliases, vectors, out, ckpt).awaitTermination()
    got = {r.gameid: list(r.Red_champions) for r in L.read_ladder_matches(spark, out).collect()}
    assert got == {"KRS_1": [5, 6, 7, 8, 9], "KRS_2": [5, 6, 7, 8, 9]}
    first, ckpt = str(tmp_path / "first"), str(tmp_path / "first-ckpt")
    L.start_dedupe(L.ladder_stream(spark, landing, schema), first, ckpt).awaitTermination()
    assert L.read_dedupe(spark, first).count() == 20


def test_a_batch_over_many_days_leaves_one_file_per_day(spark, tmp_path, lookups):
    vocab, aliases, vectors = lookups
    days = [T0 + dt.timedelta(days=k) for k in range(6)]
    champions = [f"c{i}" for i in range(10)]
    games = [_game(f"KRM_{k}_{n}", champions, True, day, day) for k, day in enumerate(days) for n in range(5)]
    games.append(_game("KRM_unknown", ["nobody", *champions[1:]], True, T0))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, landing, [[row for game in games for row in game]])
    schema = spark.createDataFrame([], SCHEMA).schema
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with partitions too large to merge
    try:
        stream = L.ladder_stream(spark, landing, schema)
        L.start_ladder_matches(stream, vocab, aliases, vectors, out, str(tmp_path / "ckpt")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [len(list(day.glob("*.parquet"))) for day in (tmp_path / "out/rows/batch_id=0").glob("day=*")] == [1] * 6
    assert L.read_ladder_matches(spark, out).count() == 30
    marked = spark.read.parquet(f"{out}/matches").where("deleted").select("gameid", "region", "logit").collect()
    assert [tuple(r) for r in marked] == [("KRM_unknown", "kr", None)]
