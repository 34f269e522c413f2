"""Assembly of player rows into one row per game.

Both sources are first brought to one shape of player rows:
``gameid, league, side, result, ord, champion_idx`` where ``result`` is the
team's raw result as an int (1 means this team won) and ``ord`` the roster
order. One aggregate by ``gameid`` collects each game's distinct rows, so
exact copies collapse map-side before the shuffle and a game's group is bounded
by its number of participants. Everything after that aggregate is a per-row
projection with higher-order functions: teams, side pairing, winner agreement
and roster order need no second shuffle and no join.

A team is the rows of one ``(league, side, result)``; Blue and Red teams pair
when they share the league and name the same winner (a team names its own side
if its result is 1, else the other side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDES = ("Blue", "Red")


def entry_struct() -> Column:
    """One player row as a sortable struct; roster order comes first."""
    return F.struct(
        F.col("ord").alias("ord"),
        F.col("league").alias("league"),
        F.col("side").alias("side"),
        F.col("result").cast("int").alias("result"),
        F.col("champion_idx").alias("champion_idx"),
    )


def game_sheets(rows: DataFrame, extra_aggs=(), keys=("gameid",)) -> DataFrame:
    """One row per game: row count (repeats included), distinct entries, unknown flag.

    ``rows`` has ``gameid, league, side, result, ord, champion_idx``; a null
    ``champion_idx`` marks a name that did not encode. ``extra_aggs`` are
    further aggregate columns computed in the same pass; ``keys`` identify a
    game (for example gameid and region when several crawls are combined).
    """
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set(entry_struct())).alias("entries"),
        F.max(F.col("champion_idx").isNull()).alias("has_unknown"),
        *extra_aggs,
    )


def _teams(side: str) -> Column:
    """Distinct (league, result) teams of one side, from the sorted entries."""
    picked = F.filter("entries", lambda e: e["side"] == F.lit(side))
    return F.array_distinct(
        F.transform(picked, lambda e: F.struct(e["league"].alias("league"), e["result"].alias("result")))
    )


def _roster(side: str, league: Column, result: Column) -> Column:
    """Champion indices of one team in roster order (entries are sorted by ord)."""
    members = F.filter(
        "entries",
        lambda e: (e["side"] == F.lit(side)) & (e["league"] == league) & (e["result"] == result),
    )
    return F.transform(members, lambda e: e["champion_idx"])


def team_pairs() -> Column:
    """All (league, blue_result, red_result) pairs of Blue and Red teams that agree.

    Two teams pair when they share the league and name the same winner.
    """
    blue, red = _teams("Blue"), _teams("Red")
    return F.flatten(
        F.transform(
            blue,
            lambda b: F.transform(
                F.filter(
                    red,
                    lambda r: (r["league"] == b["league"]) & ((b["result"] == 1) != (r["result"] == 1)),
                ),
                lambda r: F.struct(
                    b["league"].alias("league"),
                    b["result"].alias("blue_result"),
                    r["result"].alias("red_result"),
                ),
            ),
        )
    )


def full_rosters(pairs: Column, size: int = 5) -> Column:
    """True when every pair in ``pairs`` has two rosters of exactly ``size`` entries."""
    return F.forall(
        pairs,
        lambda p: (F.size(_roster("Blue", p["league"], p["blue_result"])) == size)
        & (F.size(_roster("Red", p["league"], p["red_result"])) == size),
    )


def pair_sides(sheets: DataFrame, extra_keys=(), keep_unpaired: bool = False) -> DataFrame:
    """Pair Blue and Red teams of each game that share the league and the winner.

    Games with an unknown champion are left out. Returns the match rows
    ``gameid, league, result, Blue_champions, Red_champions, result_binary``.
    With ``keep_unpaired``, a game that forms no match has one row, without a result.
    """
    if keep_unpaired:
        pairs = F.explode_outer(F.when(~F.col("has_unknown"), team_pairs()))
    else:
        sheets, pairs = sheets.where(~F.col("has_unknown")), F.explode(team_pairs())
    paired = sheets.select("gameid", *extra_keys, "entries", pairs.alias("p"))
    league, blue_result, red_result = F.col("p.league"), F.col("p.blue_result"), F.col("p.red_result")
    winner = F.when(blue_result == 1, F.lit("Blue")).when(F.col("p").isNotNull(), F.lit("Red"))
    return paired.select(
        "gameid",
        *extra_keys,
        league.alias("league"),
        winner.alias("result"),
        _roster("Blue", league, blue_result).alias("Blue_champions"),
        _roster("Red", league, red_result).alias("Red_champions"),
        (blue_result == 1).cast("int").alias("result_binary"),
    )


def assemble_matches(rows: DataFrame, extra_keys=()) -> DataFrame:
    """Player rows in the common shape to match rows (see the module notes).

    ``extra_keys`` are further columns that identify a game besides gameid;
    they are kept in the output after gameid.
    """
    return pair_sides(game_sheets(rows, keys=("gameid", *extra_keys)), extra_keys)

