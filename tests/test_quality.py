"""Data checks against plain SQL over the same tables, on clean and dirty copies."""

import pytest

from draftwise.plans import quality as Q
from tests.conftest import assert_same_as_sql, tables_dir

CASES = [
    (Q.scan_pro_rows, Q.SCAN_PRO_ROWS_SQL),
    (Q.scan_ladder_rows, Q.SCAN_LADDER_ROWS_SQL),
    (Q.dedupe_ladder_rows, Q.DEDUPE_LADDER_ROWS_SQL),
    (Q.check_rows_per_game, Q.ROWS_PER_GAME_SQL),
    (Q.check_winner_agreement, Q.WINNER_AGREEMENT_SQL),
    (Q.validate_rosters, Q.ROSTER_PROBLEMS_SQL),
    (Q.quarantine_pro_games, Q.QUARANTINE_SQL),
    (Q.unknown_champion_names, Q.UNKNOWN_NAMES_SQL),
    (Q.derived_vocabulary, Q.DERIVED_VOCABULARY_SQL),
    (Q.vocabulary_coverage, Q.VOCABULARY_COVERAGE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_against_sql(spark, fn, sql, scale):
    assert_same_as_sql(fn(spark, tables_dir(scale)), sql, scale)


def test_strict_checks_raise(spark):
    with pytest.raises(Q.CheckFailed):
        Q.check_rows_per_game(spark, tables_dir("odd"), strict=True)
    with pytest.raises(Q.CheckFailed):
        Q.check_winner_agreement(spark, tables_dir("odd"), strict=True)


def test_total_check_is_reported(spark):
    assert isinstance(Q.total_rows_check(spark, tables_dir("odd")), bool)
