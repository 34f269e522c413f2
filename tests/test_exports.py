"""From CSV exports to saved splits (all names and games are made up for the test)."""

import csv

from draftwise.plans.exports import dataset_from_exports
from draftwise.sources.pro import read_pro_csv

ROLES = ["top", "jng", "mid", "bot", "sup"]


def _write_csv(path, rows):
    with open(path, "w", newline="") as f:
        csv.writer(f).writerows(rows)


def _exports(folder, games):
    """A professional export with a column in front, and a ladder export with four columns."""
    pro = [["note", "result", "gameid", "champion", "league", "side", "position", "participantid"]]
    ladder = [["matchID", "teamID", "champion", "result"]]
    for g in range(games):
        for k in range(10):
            blue = k < 5
            pro.append(["a, \"b\"\nc", int(blue), f"P{g}", f"champ {k}", "L1", "Blue" if blue else "Red", ROLES[k % 5], k + 1])
            ladder.append([f"K{g}", 100 if blue else 200, "nine" if k == 0 else f"champ {9 - k}", not blue])
    pro.append(["", 1, "P0", "", "L1", "Blue", "team", 100])
    _write_csv(folder / "pro.csv", pro)
    _write_csv(folder / "kr.csv", ladder)


def _build(spark, folder):
    vocab = spark.createDataFrame([(i, f"champ {i}") for i in range(10)], "champion_idx int, champion string")
    aliases = spark.createDataFrame([("nine", "champ 9")], "alias string, champion string")
    return dataset_from_exports(
        spark, str(folder / "pro.csv"), str(folder), vocab, aliases, str(folder / "dataset"), region="kr"
    )


def test_both_exports_become_saved_splits(spark, tmp_path):
    _exports(tmp_path, 5)
    built = _build(spark, tmp_path)
    rows = {r.gameid: r for r in built.matches.collect()}
    assert set(rows) == {f"{source}{g}" for source in "PK" for g in range(5)}
    assert sorted(r.split for r in rows.values()) == ["test"] * 2 + ["train"] * 8
    assert (rows["P0"].Blue_champions, rows["P0"].Red_champions, rows["P0"].result) == ([0, 1, 2, 3, 4], [5, 6, 7, 8, 9], "Blue")
    # Without participant numbers, a roster follows the file.
    assert (rows["K0"].Blue_champions, rows["K0"].Red_champions, rows["K0"].result) == ([9, 8, 7, 6, 5], [4, 3, 2, 1, 0], "Red")
    assert built.vocabulary.count() == 10
    assert built.wrong_row_counts.count() == built.winner_problems.count() == 0


def test_a_second_run_replaces_the_first(spark, tmp_path):
    _exports(tmp_path, 10)
    _build(spark, tmp_path)
    _exports(tmp_path, 3)
    once = sorted(map(repr, _build(spark, tmp_path).matches.collect()))
    assert len(once) == 6
    assert sorted(map(repr, _build(spark, tmp_path).matches.collect())) == once


def test_checks_report_bad_games(spark, tmp_path):
    _exports(tmp_path, 2)
    with open(tmp_path / "pro.csv", "a", newline="") as f:
        csv.writer(f).writerows([["", 1, "P7", "champ 1", "L1", "Blue", "top", 1], ["", 1, "P7", "champ 2", "L1", "Red", "top", 6]])
    built = _build(spark, tmp_path)
    assert [tuple(r) for r in built.wrong_row_counts.collect()] == [("P7", 2)]
    assert [tuple(r) for r in built.winner_problems.collect()] == [("P7", "L1", "disagree")]


def test_quoted_text_survives_and_empty_fields_are_null(spark, tmp_path):
    (tmp_path / "x.csv").write_text('a,b.c,d\n" x, ""y""\nz ","",\n')
    assert [tuple(r) for r in read_pro_csv(spark, str(tmp_path / "x.csv")).collect()] == [(' x, "y"\nz ', None, None)]


def test_a_large_file_is_split_unless_a_value_holds_a_line_break(spark, tmp_path):
    header = ["result", "gameid", "champion", "league", "side", "position", "participantid"]
    rows = [[1, f"G{i}", 'the "great", one', " L ", "Blue", "top", 1] for i in range(3000)]
    _write_csv(tmp_path / "plain.csv", [header, *rows])
    _write_csv(tmp_path / "broken.csv", [header, *rows, [1, "G\n", "x", "L", "Red", "top", 6]])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        plain, broken = (read_pro_csv(spark, str(tmp_path / f"{name}.csv")) for name in ("plain", "broken"))
        assert plain.rdd.getNumPartitions() > 3
        assert broken.where("gameid = 'G\n'").count() == 1
        assert sorted(plain.collect()) == sorted(broken.where("side = 'Blue'").collect())
        assert plain.count() == 3000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
