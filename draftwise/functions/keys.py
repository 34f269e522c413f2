"""Matchup keys: strings that identify a draft regardless of slot order.

Indices are sorted as numbers before they become text, so 9 sorts before 10.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def roster_key(roster) -> Column:
    """A roster's indices sorted ascending and joined with '-'."""
    return F.array_join(F.transform(F.sort_array(_col(roster)), lambda x: x.cast("string")), "-")


def pool_key(blue, red) -> Column:
    """All ten champions sorted and joined: ignores both sides and teams."""
    return roster_key(F.concat(_col(blue), _col(red)))


def team_key(blue, red) -> Column:
    """The two roster keys joined with '/', the smaller text first: ignores sides only."""
    kb, kr = roster_key(blue), roster_key(red)
    return F.concat_ws("/", F.least(kb, kr), F.greatest(kb, kr))


def exact_key(blue, red) -> Column:
    """Blue's roster key, '/', then Red's: a repeat of the same draft on the same sides."""
    return F.concat_ws("/", roster_key(blue), roster_key(red))
