"""Champion statistics on small made-up games with gaps: no result, no league, no patch, exact ties."""

import datetime as dt

import pytest

from draftwise.plans import stats
from draftwise.sources.ladder import read_ladder_csv

SCHEMA = (
    "gameid string, league string, patch string, date timestamp_ntz, participantid int, side string, position string, "
    "champion string, result int, ban1 string, ban2 string, ban3 string, ban4 string, ban5 string"
)
DAY = dt.datetime(2026, 4, 1)


def _row(game, player, champion, league="L1", patch="26.01", result=1, ban=None):
    return (game, league, patch, DAY, player, "Blue", "top", champion, result, ban, None, None, None, None)


@pytest.fixture
def tables(spark, tmp_path):
    def write(rows, names="ABC"):
        spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "pro_player_rows.parquet"))
        vocab = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "champion_idx int, champion string")
        vocab.write.parquet(str(tmp_path / "champion_vocab.parquet"))
        leagues = spark.createDataFrame([("L1", "KR", 1, "One")], "league string, region string, tier int, full_name string")
        leagues.write.parquet(str(tmp_path / "leagues.parquet"))
        return str(tmp_path)

    return write


def test_a_pick_without_a_result_is_a_pick(spark, tables):
    root = tables([_row("g1", 1, "A", result=None), _row("g1", 2, "B", ban="A"), _row("g2", 1, "B")])
    got = {r.champion: (r.picks, r.bans, r.presence) for r in stats.champion_pick_ban_rates(spark, root).collect()}
    assert got == {"A": (1, 1, 1), "B": (2, 0, 2), "C": (0, 0, 0)}


def test_a_row_without_a_league_belongs_to_its_game(spark, tables):
    root = tables([_row("g1", 1, "A"), _row("g1", 2, "B", league=None), _row("g2", 1, "C", league="L2")])
    got = {r.champion: (r.games, r.pick_rate) for r in stats.filtered_champion_stats(spark, root).collect()}
    assert got == {"A": (1, 1.0), "B": (1, 1.0)}


def test_equal_rises_go_by_name_and_a_row_without_a_patch_counts(spark, tables):
    # From 1 of 10 to 4 of 10 and from 0 of 10 to 3 of 10: as doubles, the changes differ.
    before = [_row(f"a{i}", 1, "B" if i == 0 else "x") for i in range(10)]
    after = [_row(f"b{i}", 1, "x", patch="26.02") for i in range(10)]
    after += [_row(f"b{i}", 2, "B", patch=None) for i in range(4)] + [_row(f"b{i}", 3, "A", patch="26.02") for i in range(3)]
    got = stats.patch_meta_shift(spark, tables(before + after, "AB")).where("direction = 'up'").orderBy("rank").collect()
    assert [(r.patch, r.champion, round(r.change, 9)) for r in got] == [("26.02", "A", 0.3), ("26.02", "B", 0.3)]


def test_a_ladder_file_with_four_columns_keeps_file_order(spark, tmp_path):
    from draftwise.plans.datasets import ladder_matches_from

    names = [f"c{i}" for i in (3, 1, 2, 0, 4, 9, 8, 7, 6, 5)]
    lines = [f"g1,{100 if i < 5 else 200},{n},{i < 5}" for i, n in enumerate(names)]
    (tmp_path / "kr.csv").write_text("matchID,teamID,champion,result\n" + "\n".join(lines) + "\n")
    vocab = spark.createDataFrame([(i, f"c{i}") for i in range(10)], "champion_idx int, champion string")
    aliases = spark.createDataFrame([], "alias string, champion string")
    (match,) = ladder_matches_from(read_ladder_csv(spark, str(tmp_path), "kr"), vocab, aliases, "kr").collect()
    assert (list(match.Blue_champions), list(match.Red_champions)) == ([3, 1, 2, 0, 4], [9, 8, 7, 6, 5])
