"""Matchup keys, dataset splits and epoch batches against plain SQL."""

import pytest
from pyspark.sql import functions as F

from draftwise.functions.keys import pool_key, team_key
from draftwise.plans import examples as E
from draftwise.plans import matchups as M
from tests.conftest import assert_same_as_sql, tables_dir

CASES = [
    (M.matchup_key_pool, M.POOL_KEY_SQL),
    (M.matchup_key_teams, M.TEAM_KEY_SQL),
    (M.matchup_cardinality, M.MATCHUP_CARDINALITY_SQL),
    (M.repeated_matchups, M.REPEATED_MATCHUPS_SQL),
    (M.split_leakage, M.SPLIT_LEAKAGE_SQL),
    (M.duplicate_drafts_by_kind, M.DRAFT_REPEATS_SQL),
    (E.training_examples, E.TRAINING_EXAMPLES_SQL),
    (E.split_sizes, E.SPLIT_SIZES_SQL),
    (E.load_split, E.LOAD_SPLIT_SQL),
    (E.example_at_position, E.EXAMPLE_AT_POSITION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_against_sql(spark, fn, sql, scale):
    assert_same_as_sql(fn(spark, tables_dir(scale)), sql, scale)


def test_epoch_batches(spark):
    assert_same_as_sql(E.epoch_batches(spark, tables_dir("sf0.001")), E.EPOCH_BATCHES_SQL, "sf0.001")


def test_key_laws(spark):
    df = spark.createDataFrame(
        [([2, 3, 4, 5, 6], [10, 11, 12, 13, 14])], "Blue_champions array<int>, Red_champions array<int>"
    )
    row = df.select(
        team_key("Blue_champions", "Red_champions").alias("t"),
        team_key("Red_champions", "Blue_champions").alias("t_swapped"),
        pool_key("Blue_champions", "Red_champions").alias("p"),
        pool_key(F.array(F.lit(10), F.lit(3), F.lit(4), F.lit(5), F.lit(6)),
                 F.array(F.lit(2), F.lit(11), F.lit(12), F.lit(13), F.lit(14))).alias("p_traded"),
    ).first()
    assert row.t == "10-11-12-13-14/2-3-4-5-6" == row.t_swapped
    assert row.p == "2-3-4-5-6-10-11-12-13-14" == row.p_traded


def test_split_sizes_are_exact_for_small_inputs(spark):
    from draftwise.plans.datasets import split_matches

    for n, test_rows in [(4, 0), (5, 1), (14, 2)]:
        df = spark.createDataFrame([(f"g{i}", "L") for i in range(n)], "gameid string, league string")
        counts = {r.split: r["count"] for r in split_matches(df).groupBy("split").count().collect()}
        assert counts.get("test", 0) == test_rows and counts.get("train", 0) == n - test_rows
