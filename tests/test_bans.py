"""Ban impact against plain SQL, and the balance that both sides of a game must show."""

import pytest

from draftwise.plans import bans
from tests.conftest import assert_same_as_sql, tables_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ban_impact_equals_a_look_at_every_game(spark, scale):
    assert_same_as_sql(bans.ban_impact(spark, tables_dir(scale)), bans.BAN_IMPACT_SQL, scale)


def test_over_all_teams_both_sides_balance(spark):
    rows = bans.ban_impact(spark, tables_dir("sf0.001")).where("teamname IS NULL").collect()
    got = {(r.champion, r.banned_by): r for r in rows}
    for (champion, banned_by), r in got.items():
        if banned_by == "none":
            assert r.win_rate == 0.5
        else:
            own, other = got[champion, "team"], got[champion, "opponent"]
            assert own.games == other.games == own.wins + other.wins
