"""Physical plans of the core jobs keep the shape they are designed for."""

import re

import pytest

from draftwise.plans import datasets, examples, quality, ranks, stats, trends
from draftwise.streaming import ladder as streams
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CLEANING = [datasets.pro_matches, datasets.ladder_matches, datasets.build_dataset, quality.quarantine_pro_games,
            quality.check_winner_agreement, quality.validate_rosters]


@pytest.mark.parametrize("fn", CLEANING, ids=lambda f: f.__name__)
def test_cleaning_runs_without_python(spark, fn):
    plan = _plan(fn(spark, tables_dir("sf0.001")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


def test_professional_matches_shuffle_once_and_prune_the_scan(spark):
    plan = _plan(datasets.pro_matches(spark, tables_dir("sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    scan = next(line for line in plan.splitlines() if "pro_player_rows" in line and "FileScan" in line)
    assert "PushedFilters: [IsNotNull(gameid)" in scan
    read = re.search(r"ReadSchema: struct<([^>]*)", scan).group(1)
    assert "playername" not in read and "ban1" not in read


def test_epoch_orders_are_computed_after_the_shuffle(spark):
    train = spark.createDataFrame([("g1", "L"), ("g2", "L")], "gameid string, league string")
    plan = examples.epoch_batches_from(train, epochs=3)._jdf.queryExecution().optimizedPlan().toString()
    ordered, shuffled = plan.split("RepartitionByExpression", 1)
    assert "unhex(md5(" in ordered and "unhex(md5(" not in shuffled.split("Aggregate", 1)[0]


def test_a_players_games_are_not_compared_with_every_reading(spark):
    rows = spark.createDataFrame([("kr", "a", 3), ("kr", "a", 5), ("kr", "a", 1), ("kr", None, 9)], "region string, summonerName string, gameCreation int")
    readings = spark.createDataFrame(
        [("kr", "a", 3, 30), ("kr", "a", 4, None), ("kr", "a", 2, 20), ("kr", "a", 9, 90), ("eu", "a", 1, 10)],
        "region string, summonerName string, taken_at int, leaguePoints int",
    )
    found = ranks.points_at(rows, readings)
    assert sorted(map(tuple, found.collect()), key=str) == [("kr", "a", 1, None), ("kr", "a", 3, 30), ("kr", "a", 5, 30), ("kr", None, 9, None)]
    assert "collect_set" not in _plan(found) and "Join" not in _plan(found)


def test_daily_series_reach_python_as_flat_arrays(spark):
    plan = _plan(trends.trend_breaks(spark, tables_dir("sf0.001")))
    assert "MapInArrow" in plan and "MapInPandas" not in plan


def test_a_game_is_one_row_while_its_picks_and_bans_are_counted(spark):
    assert "Generate explode(" not in _plan(stats.champion_pick_ban_rates(spark, tables_dir("sf0.001")))


def test_patch_presence_keeps_one_row_per_game(spark):
    plan = _plan(stats.patch_meta_shift(spark, tables_dir("sf0.001")))
    assert "bit_or" in plan and "explode(array(ban1" not in plan


def test_team_bans_are_found_without_a_sort(spark):
    assert "SortAggregate" not in _plan(stats.ban_priority(spark, tables_dir("sf0.001")))


def test_participant_keys_are_shuffled_once(spark):
    rows = spark.createDataFrame([("m", 1, "x", 5)], "matchID string, participantId int, champion string, ingested_at int")
    first = streams._first_rows(rows, rows.columns, ["ingested_at"])
    assert first.columns == rows.columns and [tuple(r) for r in first.collect()] == [("m", 1, "x", 5)]
    for plan in (_plan(first), _plan(quality.dedupe_ladder_rows(spark, tables_dir("sf0.001")))):
        assert re.search(r"m(in|ax)_by\(", plan) and not re.search(r"struct\(matchID", plan)
