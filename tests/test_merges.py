"""Merging corrected exports into a match table (all games are made up for the test)."""

from pathlib import Path

import pytest

from draftwise.plans import upsert
from draftwise.plans.upsert import read_match_table, upsert_matches, write_match_table
from draftwise.sources.versioned import VersionedTable, newest

ROLES = ["top", "jng", "mid", "bot", "sup"]
SCHEMA = "gameid string, league string, side string, position string, champion string, result int, participantid int"


def _export(spark, winners):
    """Player rows of games with the same ten champions and the given winners."""
    rows = [
        (game, "L1", side, ROLES[k % 5], f"champ {k}", int(side == winner), k + 1)
        for game, winner in winners.items()
        for k in range(10)
        for side in ["Blue" if k < 5 else "Red"]
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_a_merge_writes_only_its_own_games(spark, tmp_path):
    vocab = spark.createDataFrame([(i, f"champ {i}") for i in range(10)], "champion_idx int, champion string")
    first = _export(spark, {f"G{i}": "Blue" for i in range(50)})
    table = write_match_table(spark, first, vocab, str(tmp_path / "matches"))
    before = _files(tmp_path)
    correction = _export(spark, {"G7": "Red", "G50": "Red"})
    for _ in range(2):  # the second merge repeats the first
        version = upsert_matches(table, correction, vocab)
        assert table.read(version).count() == 2
        got = {r.gameid: r.result for r in read_match_table(table).collect()}
        assert got == {f"G{i}": "Red" if i in (7, 50) else "Blue" for i in range(51)}
    assert before.items() <= _files(tmp_path).items()


def test_a_compacted_table_reads_few_versions_and_the_same_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "COMPACT_EVERY", 3)
    table = VersionedTable(spark, str(tmp_path / "matches"))
    with pytest.raises(FileNotFoundError):
        table.changes()
    vocab = spark.createDataFrame([(i, f"champ {i}") for i in range(10)], "champion_idx int, champion string")
    want = {}
    for merge in range(1, 8):
        winners = {f"G{merge}": "Blue", "G1": "Red" if merge % 2 else "Blue"}
        want |= winners
        assert upsert_matches(table, _export(spark, winners), vocab) == merge
        assert {r.gameid: r.result for r in read_match_table(table).collect()} == want
    folders = {Path(f).parent.name for f in table.changes().inputFiles()}
    assert folders == {"upto-6", "v=7"}
    assert {r.gameid for r in newest(table.changes(4)).collect()} == {"G1", "G2", "G3", "G4"}  # earlier states stay readable
    files = _files(tmp_path)
    assert table.compact() == table.compact() == 7
    assert files.items() <= _files(tmp_path).items()
    assert {r.gameid: r.result for r in read_match_table(table).collect()} == want
