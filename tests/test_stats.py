"""Champion statistics against plain SQL over the same tables."""

import pytest

from draftwise.plans import stats as S
from tests.conftest import assert_same_as_sql, tables_dir

CASES = [
    (S.champion_win_rates, S.CHAMPION_WIN_RATES_SQL),
    (S.champion_pick_ban_rates, S.PICK_BAN_RATES_SQL),
    (S.ban_priority, S.BAN_PRIORITY_SQL),
    (S.champion_role_stats, S.ROLE_STATS_SQL),
    (S.side_win_rates, S.SIDE_WIN_RATES_SQL),
    (S.champion_weekly_trends, S.WEEKLY_TRENDS_SQL),
    (S.patch_meta_shift, S.PATCH_META_SHIFT_SQL),
    (S.meta_rollup, S.META_ROLLUP_SQL),
    (S.filtered_champion_stats, S.FILTERED_STATS_SQL),
    (S.ladder_tier_stats, S.LADDER_TIER_STATS_SQL),
    (S.late_arrivals, S.LATE_ARRIVALS_SQL),
    (S.champion_side_stats, S.SIDE_STATS_SQL),
    (S.player_form, S.PLAYER_FORM_SQL),
    (S.pick_order_win_rates, S.PICK_ORDER_SQL),
    (S.counter_pick_timing, S.COUNTER_TIMING_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_against_sql(spark, fn, sql, scale):
    assert_same_as_sql(fn(spark, tables_dir(scale)), sql, scale)
