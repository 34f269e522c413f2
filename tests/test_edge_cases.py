"""Hand-made rows for the edge cases of the pipeline (all names and ids are made up for the test)."""

import csv

import pytest

from draftwise.plans import datasets as D
from draftwise.plans import quality as Q
from draftwise.sources.ladder import side_of_team
from draftwise.sources.pro import read_pro_csv, scan_pro_rows

PRO_SCHEMA = (
    "gameid string, league string, side string, position string, champion string, result tinyint, "
    "participantid int, teamname string, playername string, date timestamp_ntz, patch string, "
    "ban1 string, ban2 string, ban3 string, ban4 string, ban5 string, gamelength int"
)
ROLES = ["top", "jng", "mid", "bot", "sup"]


def _vocab(spark, n=20):
    return spark.createDataFrame([(i, f"champ {i:03d}") for i in range(n)], "champion_idx int, champion string")


def _game(gameid, blue, red, blue_result, red_result=None, league="L1"):
    red_result = 1 - blue_result if red_result is None else red_result
    rows = []
    for k, c in enumerate(blue):
        rows.append((gameid, league, "Blue", ROLES[k % 5], c, blue_result, k + 1))
    for k, c in enumerate(red):
        rows.append((gameid, league, "Red", ROLES[k % 5], c, red_result, k + 6))
    rows.append((gameid, league, "Blue", "team", None, blue_result, 100))
    rows.append((gameid, league, "Red", "team", None, red_result, 200))
    return rows


def _names(idx):
    return [f"champ {i:03d}" for i in idx]


def _raw(spark, rows):
    full = [r + ("T", "p", None, "26.01", None, None, None, None, None, 1800) for r in rows]
    return spark.createDataFrame(full, PRO_SCHEMA)


def _write_tables(spark, tmp_path, rows):
    root = str(tmp_path)
    _raw(spark, rows).write.parquet(f"{root}/pro_player_rows.parquet")
    _vocab(spark).write.parquet(f"{root}/champion_vocab.parquet")
    return root


def test_wide_csv_binds_by_name(spark, tmp_path):
    path = tmp_path / "pro.csv"
    header = ["extra1", "result", "gameid", "extra2", "champion", "league", "side", "extra3", "position", "participantid"]
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerow(["x", "1", "G1", "y", "champ 001", "L1", "Blue", "z", "top", "1"])
        w.writerow(["x", "0", "G1", "y", "", "L1", "Red", "z", "team", "200"])
    rows = scan_pro_rows(read_pro_csv(spark, str(path))).collect()
    assert [tuple(r) for r in rows] == [("G1", "L1", "Blue", "top", "champ 001", 1, 1)]


def test_value_that_does_not_fit_its_type_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("gameid,league,side,position,champion,result,participantid\nG1,L1,Blue,top,champ 001,300,1\n")
    with pytest.raises(Exception):
        scan_pro_rows(read_pro_csv(spark, str(path))).collect()


def test_null_role_drops_the_row_and_the_count_check_fails(spark, tmp_path):
    rows = _game("G1", _names(range(5)), _names(range(5, 10)), 1)
    rows[2] = rows[2][:3] + (None,) + rows[2][4:]
    root = _write_tables(spark, tmp_path, rows)
    assert [tuple(r) for r in Q.check_rows_per_game(spark, root).collect()] == [("G1", 9)]
    assert Q.total_rows_check(spark, root) is False


def test_team_ids_map_to_sides(spark):
    df = spark.createDataFrame([(100,), (200,), (300,), (None,)], "t int")
    assert [r.s for r in df.select(side_of_team("t").alias("s")).collect()] == ["Blue", "Red", "Red", None]


def test_result_two_is_a_loss_in_professional_rows(spark):
    rows = _game("G1", _names(range(5)), _names(range(5, 10)), 2, 0)
    m = D.pro_matches_from(_raw(spark, rows), _vocab(spark)).collect()
    # Blue (result 2) names Red; Red (result 0) names Blue: no agreement, no match row.
    assert m == []
    rows = _game("G2", _names(range(5)), _names(range(5, 10)), 2, 1)
    m = D.pro_matches_from(_raw(spark, rows), _vocab(spark)).collect()
    assert [(r.result, r.result_binary) for r in m] == [("Red", 0)]


@pytest.mark.parametrize("name", ["no such champion", "Champ001", "champ 001 "])
def test_unknown_or_alias_name_rejects_the_game(spark, name):
    bad = _game("G1", [name] + _names(range(1, 5)), _names(range(5, 10)), 1)
    good = _game("G2", _names(range(5)), _names(range(5, 10)), 1)
    m = D.pro_matches_from(_raw(spark, bad + good), _vocab(spark)).collect()
    assert [r.gameid for r in m] == ["G2"]


def test_roster_order_follows_participants_under_any_partitioning(spark):
    rows = _game("G1", _names([4, 0, 3, 1, 2]), _names([9, 5, 8, 6, 7]), 1)
    raw = _raw(spark, list(reversed(rows)) * 3).repartition(7)
    (m,) = D.pro_matches_from(raw, _vocab(spark)).collect()
    assert list(m.Blue_champions) == [4, 0, 3, 1, 2] and list(m.Red_champions) == [9, 5, 8, 6, 7]


def test_offsetting_counts_pass_the_total_check_but_are_listed(spark, tmp_path):
    g9 = [r for r in _game("G9", _names(range(5)), _names(range(5, 10)), 1) if r[6] != 10]
    g11 = _game("G11", _names(range(5)), _names(range(5, 10)), 1)
    g11.append(("G11", "L1", "Red", "sup", "champ 011", 0, 11))
    root = _write_tables(spark, tmp_path, g9 + g11)
    assert sorted(tuple(r) for r in Q.check_rows_per_game(spark, root).collect()) == [("G11", 11), ("G9", 9)]
    assert Q.total_rows_check(spark, root) is True


def test_two_winners_and_one_sided_games_are_reported(spark, tmp_path):
    both = _game("GW", _names(range(5)), _names(range(5, 10)), 1, 1)
    blue_only = [r for r in _game("GB", _names(range(5)), _names(range(5, 10)), 1) if r[2] == "Blue"]
    red_only = [r for r in _game("GR", _names(range(5)), _names(range(5, 10)), 1) if r[2] == "Red"]
    root = _write_tables(spark, tmp_path, both + blue_only + red_only)
    problems = {r.gameid: r.problem for r in Q.check_winner_agreement(spark, root).collect()}
    assert problems == {"GW": "disagree", "GB": "missing_red", "GR": "missing_blue"}
    assert D.pro_matches(spark, root).count() == 0
    verdicts = {r.gameid: r.reason for r in Q.quarantine_pro_games(spark, root).collect()}
    assert verdicts == {"GW": "winner", "GB": "row_count", "GR": "row_count"}


def test_repeated_rows_count_once_in_matches_but_not_in_row_counts(spark, tmp_path):
    rows = _game("G1", _names(range(5)), _names(range(5, 10)), 1)
    root = _write_tables(spark, tmp_path, rows + rows[:1])
    assert [tuple(r) for r in Q.check_rows_per_game(spark, root).collect()] == [("G1", 11)]
    (m,) = D.pro_matches(spark, root).collect()
    assert list(m.Blue_champions) == [0, 1, 2, 3, 4]
    assert [r.reason for r in Q.quarantine_pro_games(spark, root).collect()] == [None]


def test_shuffle_is_independent_of_partitioning(spark):
    df = spark.createDataFrame([(f"g{i}", "L") for i in range(200)], "gameid string, league string")
    a = {r.gameid: r.pos for r in D.shuffle_positions(df).collect()}
    b = {r.gameid: r.pos for r in D.shuffle_positions(df.repartition(13)).collect()}
    assert a == b and sorted(a.values()) == list(range(200))


def test_ladder_csv_reads_by_name_and_checks_the_region(spark, tmp_path):
    from draftwise.sources.ladder import read_ladder_csv

    (tmp_path / "kr.csv").write_text(
        "teamID,champion,matchID,result,participantId,ingested_at,gameCreation\n"
        "100,DoRlum,KRS_1,1,1,2026-01-05 01:00:00,2026-01-05 00:20:00\n"
        "200,Kagri,KRS_1,False,6,2026-01-05 01:00:00,2026-01-05 00:20:00\n"
    )
    rows = read_ladder_csv(spark, str(tmp_path), "kr").collect()
    assert [(r.matchID, r.region, r.teamID, r.result) for r in rows] == [("KRS_1", "kr", 100, True), ("KRS_1", "kr", 200, False)]
    with pytest.raises(ValueError):
        read_ladder_csv(spark, str(tmp_path), "KR")


def test_problem_reports_name_the_reason(spark, tmp_path):
    bad_name = _game("GU", ["no such champion"] + _names(range(1, 5)), _names(range(5, 10)), 1)
    both = _game("GW", _names(range(5)), _names(range(5, 10)), 1, 1)
    good = _game("GG", _names(range(5)), _names(range(5, 10)), 0)
    root = _write_tables(spark, tmp_path, bad_name + both + good)
    got = {r.gameid: r.problem for r in Q.pro_match_problems(spark, root).collect()}
    assert got == {"GU": "unknown_champion", "GW": "winner"}


def test_quarantine_writes_clean_and_quarantined_tables(spark, tmp_path):
    bad = _game("GW", _names(range(5)), _names(range(5, 10)), 1, 1)
    good = _game("GG", _names(range(5)), _names(range(5, 10)), 0)
    root = _write_tables(spark, tmp_path / "in", bad + good)
    Q.write_quarantine(spark, root, str(tmp_path / "clean"), str(tmp_path / "held"))
    assert [r.gameid for r in spark.read.parquet(str(tmp_path / "clean")).collect()] == ["GG"]
    held = spark.read.parquet(str(tmp_path / "held")).collect()
    assert {r.gameid for r in held} == {"GW"} and len(held) == 12 and {r.reason for r in held} == {"winner"}


def test_fixed_vocabulary_numbers_names_in_list_order(spark):
    from draftwise.operators.encode import fixed_vocabulary

    rows = fixed_vocabulary(spark, ["b", "a", "c"]).collect()
    assert [(r.champion, r.champion_idx) for r in rows] == [("b", 0), ("a", 1), ("c", 2)]


def test_a_heavily_copied_game_assembles_like_one_copy(spark, tmp_path):
    hot = _game("HOT", _names(range(5)), _names(range(5, 10)), 1)
    others = [r for k in range(300) for r in _game(f"G{k}", _names(range(10, 15)), _names(range(15, 20)), k % 2)]
    rows = hot * 1000 + others
    raw = _raw(spark, rows).repartition(8)
    got = {r.gameid: r for r in D.pro_matches_from(raw, _vocab(spark)).collect()}
    assert len(got) == 301
    assert list(got["HOT"].Blue_champions) == [0, 1, 2, 3, 4] and got["HOT"].result == "Blue"
    root = _write_tables(spark, tmp_path, rows)
    listed = {r.gameid: r.rows for r in Q.check_rows_per_game(spark, root).collect()}
    assert listed == {"HOT": 10_000}
