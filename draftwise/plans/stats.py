"""Champion statistics of professional and ladder games: win, pick, ban and role rates.

All statistics are aggregates over pick and ban events; each aggregate is
combined map-side, so the heavily picked champions never gather their raw
rows in one task. Lookup tables (vocabulary, leagues) are tiny and joined by
Catalyst's size-checked broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.operators.encode import in_vocabulary, normalize_aliases
from draftwise.operators.ladder import latest_rows
from draftwise.operators.picks import ban_slots, presence_counts, pro_picks, vocabulary_names
from draftwise.plans.datasets import PRO_MATCHES_SQL, pro_matches
from draftwise.sources.tables import read_table


def _tables(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def _win_stats(df: DataFrame, keys, won=None) -> DataFrame:
    won = won if won is not None else (F.col("result") == 1)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(won, F.lit(1))).alias("wins"),
    ).withColumn("win_rate", F.col("wins") / F.col("games"))


def champion_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """Games, wins and win rate of every picked vocabulary champion."""
    raw, vocab = _tables(spark, root, "pro_player_rows", "champion_vocab")
    return _win_stats(pro_picks(raw, vocab), ["champion"])


def champion_pick_ban_rates(spark: SparkSession, root: str) -> DataFrame:
    """Pick, ban and presence counts and rates of every vocabulary champion."""
    raw, vocab = _tables(spark, root, "pro_player_rows", "champion_vocab")
    counts = presence_counts(raw, vocab)
    full = vocab.select("champion").join(counts, "champion", "left").na.fill(0, ["picks", "bans", "presence"])
    full = full.withColumn("_games", raw.agg(F.countDistinct("gameid")).scalar())
    return full.select(
        "champion",
        "picks",
        "bans",
        "presence",
        (F.col("picks") / F.col("_games")).alias("pick_rate"),
        (F.col("bans") / F.col("_games")).alias("ban_rate"),
        (F.col("presence") / F.col("_games")).alias("presence_rate"),
    )


def ban_priority(spark: SparkSession, root: str) -> DataFrame:
    """Share of each champion's team bans made in each of the five ban slots."""
    raw, vocab = _tables(spark, root, "pro_player_rows", "champion_vocab")
    counts = ban_slots(raw, vocab)
    total = F.sum("bans").over(Window.partitionBy("champion"))
    return counts.select("champion", F.col("slot").cast("int").alias("slot"), "bans", (F.col("bans") / total).alias("share"))


def role_picks(raw: DataFrame, vocab: DataFrame) -> DataFrame:
    """Picks with a player role (position not null and not 'team'), with role and side."""
    picks = pro_picks(raw, vocab, extra=("position", "side"))
    return picks.where(F.col("position").isNotNull() & (F.col("position") != "team"))


def champion_role_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each champion's picks and wins broken down by role, with the role's share of its picks."""
    raw, vocab = _tables(spark, root, "pro_player_rows", "champion_vocab")
    stats = _win_stats(role_picks(raw, vocab), ["champion", "position"])
    share = F.col("games") / F.sum("games").over(Window.partitionBy("champion"))
    return stats.select("champion", "position", "games", "wins", "win_rate", share.alias("role_share"))


def side_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """Blue-side win share per league and over all leagues (league null)."""
    m = pro_matches(spark, root)
    g = m.rollup("league").agg(F.count(F.lit(1)).alias("games"), F.sum("result_binary").cast("bigint").alias("blue_wins"))
    return g.withColumn("blue_rate", F.col("blue_wins") / F.col("games"))


def champion_weekly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Weekly picks, wins and pick rate of each champion, with the change from its previous week."""
    raw, vocab = _tables(spark, root, "pro_player_rows", "champion_vocab")
    picks = pro_picks(raw, vocab, extra=("date",)).withColumn("week", F.to_date(F.date_trunc("week", "date")))
    stats = _win_stats(picks, ["champion", "week"])
    weekly_games = picks.groupBy("week").agg(F.countDistinct("gameid").alias("_week_games"))
    out = stats.join(weekly_games, "week").withColumn("pick_rate", F.col("games") / F.col("_week_games"))
    prev = F.lag("pick_rate").over(Window.partitionBy("champion").orderBy("week"))
    return out.select(
        "champion", "week", "games", "wins", "win_rate", "pick_rate", (F.col("pick_rate") - prev).alias("pick_rate_change")
    )


def patch_order(patch: F.Column) -> F.Column:
    """Numeric sort key of a patch name such as '26.04'."""
    parts = F.split(patch, r"\.")
    return F.transform(parts, lambda p: F.coalesce(p.try_cast("int") if hasattr(p, "try_cast") else p.cast("int"), F.lit(0)))


def patch_meta_shift(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Champions whose presence rose or fell most between consecutive patches.

    Every vocabulary champion gets a row per patch (presence 0 when absent);
    the previous patch's rate comes from ``lag`` over each champion's patches,
    and both rankings are taken in one pass over the per-patch changes. A game
    belongs to the patch that any of its rows names. Rises are ranked by whole
    numbers, since equal changes can differ in the last digit of a double.
    """
    raw, vocab = _tables(spark, root, "pro_player_rows", "champion_vocab")
    patches = raw.where(F.col("patch").isNotNull()).select("gameid", "patch").distinct()
    games = patches.groupBy("patch").agg(F.count(F.lit(1)).alias("_games"))
    games = games.withColumn("_order", patch_order(F.col("patch")))
    presence = presence_counts(raw, vocab, patches).select("patch", "champion", "presence")
    grid = games.select("patch", "_order", "_games", F.explode(F.lit(vocabulary_names(vocab))).alias("champion"))
    cur = grid.join(presence, ["patch", "champion"], "left").na.fill(0, ["presence"])
    cur = cur.withColumn("rate", F.col("presence") / F.col("_games"))
    by_champion = Window.partitionBy("champion").orderBy("_order", "patch")
    change = (
        cur.withColumn("_prev_patch", F.lag("patch").over(by_champion))
        .withColumn("change", F.col("rate") - F.lag("rate").over(by_champion))
        .withColumn(
            "_exact",  # the change times both patches' games
            F.col("presence") * F.lag("_games").over(by_champion) - F.lag("presence").over(by_champion) * F.col("_games"),
        )
        .where(F.col("_prev_patch").isNotNull())
    )
    up = F.row_number().over(Window.partitionBy("patch").orderBy(F.desc("_exact"), "champion"))
    down = F.row_number().over(Window.partitionBy("patch").orderBy("_exact", "champion"))
    ranked = change.select("patch", "champion", "change", up.alias("_up"), down.alias("_down"))
    ranked = ranked.where((F.col("_up") <= top) | (F.col("_down") <= top))
    directions = F.array(
        F.when(F.col("_up") <= top, F.struct(F.lit("up").alias("direction"), F.col("_up").alias("rank"))),
        F.when(F.col("_down") <= top, F.struct(F.lit("down").alias("direction"), F.col("_down").alias("rank"))),
    )
    out = ranked.select("patch", "champion", "change", F.explode(directions).alias("d")).where(F.col("d").isNotNull())
    return out.select("patch", "d.direction", F.col("d.rank").cast("int").alias("rank"), "champion", "change")


def meta_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Pick and win counts per (league, patch, champion), per (league, champion) and per champion."""
    raw, vocab = _tables(spark, root, "pro_player_rows", "champion_vocab")
    picks = pro_picks(raw, vocab, extra=("league", "patch")).where(F.col("league").isNotNull())
    g = picks.groupingSets(
        [["league", "patch", "champion"], ["league", "champion"], ["champion"]], "league", "patch", "champion"
    ).agg(
        F.count(F.lit(1)).alias("picks"),
        F.count(F.when(F.col("result") == 1, F.lit(1))).alias("wins"),
        F.grouping("league").alias("_gl"),
        F.grouping("patch").alias("_gp"),
    )
    level = F.when(F.col("_gl") == 1, "all").when(F.col("_gp") == 1, "league").otherwise("league_patch")
    return g.select(level.alias("level"), "league", "patch", "champion", "picks", "wins")


def filtered_champion_stats(
    spark: SparkSession,
    root: str,
    region: str = "KR",
    tier: int = 1,
    start: str = "2026-03-01",
    end: str = "2026-09-01",
) -> DataFrame:
    """Champion win and pick rates within one region, league tier and period [start, end)."""
    raw, vocab, leagues = _tables(spark, root, "pro_player_rows", "champion_vocab", "leagues")
    chosen = leagues.where((F.col("region") == region) & (F.col("tier") == tier)).select("league")
    # Bounds are parsed from text as wall-clock times, independent of any time zone.
    lo = F.lit(dt.datetime.fromisoformat(start).isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(dt.datetime.fromisoformat(end).isoformat(sep=" ")).cast("timestamp_ntz")
    # Games are chosen first: a row without a league still belongs to its game.
    rows = raw.where((F.col("date") >= lo) & (F.col("date") < hi))
    games = rows.join(chosen, "league", "left_semi").select("gameid").distinct()
    stats = _win_stats(pro_picks(raw, vocab).join(games, "gameid", "left_semi"), ["champion"])
    total = games.agg(F.count(F.lit(1))).scalar()
    return stats.select("champion", "games", "wins", "win_rate", (F.col("games") / total).alias("pick_rate"))


def champion_side_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each champion's picks and wins on the Blue and on the Red side, with its side split."""
    raw, vocab = _tables(spark, root, "pro_player_rows", "champion_vocab")
    picks = pro_picks(raw, vocab, extra=("side",)).where(F.col("side").isin("Blue", "Red"))
    stats = _win_stats(picks, ["champion", "side"])
    share = F.col("games") / F.sum("games").over(Window.partitionBy("champion"))
    return stats.select("champion", "side", "games", "wins", "win_rate", share.alias("side_share"))


# Turns of a team's five picks in the draft of both teams.
DRAFT_TURNS = {"Blue": [1, 4, 5, 8, 9], "Red": [2, 3, 6, 7, 10]}


def placed_picks(raw: DataFrame, drafts: DataFrame, vocab: DataFrame, extra=()) -> DataFrame:
    """Picks with their turn in the draft, ``pick_position`` 1 (first pick) to 10 (last pick).

    A pick is looked up in its team's draft by exact name, first place first;
    picks without a draft or a place in it are left out.
    """
    order = F.array(*(F.col(f"pick{k}") for k in range(1, 6))).alias("order")
    drafts = drafts.where(F.col("side").isin(*DRAFT_TURNS)).select("gameid", "side", order).distinct()
    picks = pro_picks(raw, vocab, extra=("side", *extra)).join(drafts, ["gameid", "side"])
    place = F.array_position("order", F.col("champion")).cast("int")
    turns = F.when(F.col("side") == "Blue", F.lit(DRAFT_TURNS["Blue"])).otherwise(F.lit(DRAFT_TURNS["Red"]))
    return picks.where(place > 0).withColumn("pick_position", F.get(turns, place - 1).cast("int"))


def pick_order_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """Each champion's picks and wins by its turn in the draft."""
    tables = _tables(spark, root, "pro_player_rows", "pro_drafts", "champion_vocab")
    return _win_stats(placed_picks(*tables), ["champion", "pick_position"])


def counter_pick_timing(spark: SparkSession, root: str) -> DataFrame:
    """Each champion's wins when picked after its role opponent ('counter') and before it ('blind')."""
    tables = _tables(spark, root, "pro_player_rows", "pro_drafts", "champion_vocab")
    picks = placed_picks(*tables, extra=("position",)).where(F.col("position") != "team")
    other = picks.select("gameid", "position", F.col("side").alias("o_side"), F.col("pick_position").alias("o_turn"))
    faced = picks.join(other, ["gameid", "position"]).where(F.col("side") != F.col("o_side"))
    timing = F.when(F.col("pick_position") > F.col("o_turn"), "counter").otherwise("blind")
    return _win_stats(faced.withColumn("timing", timing), ["champion", "position", "timing"])


FORM_GAMES = 10


def player_form(spark: SparkSession, root: str, games: int = FORM_GAMES) -> DataFrame:
    """Each professional player's win rate over their last ``games`` games, after every game.

    A window per player ordered by date (ties by gameid) with a frame of the
    last ``games`` rows; the frame is bounded, so a prolific player costs time
    in one task but never memory.
    """
    raw, vocab = _tables(spark, root, "pro_player_rows", "champion_vocab")
    picks = pro_picks(raw, vocab, extra=("playername", "date")).where(F.col("playername").isNotNull())
    per_game = picks.groupBy("playername", "gameid").agg(
        F.min("date").alias("date"), F.max((F.col("result") == 1).cast("int")).alias("won")
    )
    w = Window.partitionBy("playername").orderBy("date", "gameid")
    frame = w.rowsBetween(-(games - 1), 0)
    return per_game.select(
        "playername",
        "gameid",
        "date",
        F.row_number().over(w).cast("bigint").alias("game_number"),
        F.count(F.lit(1)).over(frame).alias("window_games"),
        F.sum("won").over(frame).cast("bigint").alias("window_wins"),
        (F.sum("won").over(frame) / F.count(F.lit(1)).over(frame)).alias("form"),
    )


# ---------------------------------------------------------------- ladder


def ladder_tier_stats(spark: SparkSession, root: str) -> DataFrame:
    """Ladder pick counts and win rates per region, tier and champion (latest crawl of each row)."""
    raw, vocab, aliases = _tables(spark, root, "ladder_player_rows", "champion_vocab", "champion_aliases")
    rows = latest_rows(raw).where(F.col("result").isNotNull())
    rows = in_vocabulary(normalize_aliases(rows, aliases), vocab)
    return _win_stats(rows, ["region", "tier", "champion"], won=F.col("result"))


def late_arrivals(spark: SparkSession, root: str, late_after_s: int = 3600) -> DataFrame:
    """How late ladder rows arrive after their game ends, per region and day of play."""
    rows = latest_rows(read_table(spark, root, "ladder_player_rows"))
    end = F.timestamp_add("SECOND", F.col("gameDuration"), F.col("gameCreation"))
    micros = F.timestamp_diff("MICROSECOND", end, F.col("ingested_at"))
    delay = ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")
    d = rows.select("region", F.to_date("gameCreation").alias("day"), delay.alias("delay"))
    return d.groupBy("region", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > late_after_s, F.lit(1))).alias("late_rows"),
        F.max("delay").alias("max_delay_s"),
    )


# ---------------------------------------------------------------- the same results as plain SQL (DuckDB dialect)

_IN_VOCAB = "champion IN (SELECT champion FROM champion_vocab)"


def picks_sql(source: str = "pro_player_rows") -> str:
    """Distinct vocabulary picks of ``source`` as a SQL subquery."""
    return f"""(
  SELECT DISTINCT ON (gameid, participantid) * FROM {source}
  WHERE participantid BETWEEN 1 AND 10 AND champion IS NOT NULL AND result IS NOT NULL AND {_IN_VOCAB})"""


def bans_sql(source: str = "pro_player_rows", keys: str = "") -> str:
    """Distinct (keys, gameid, champion) game bans of ``source`` as a SQL subquery."""
    return f"""(
  SELECT DISTINCT {keys} gameid, b AS champion
  FROM (SELECT {keys} gameid, unnest([ban1, ban2, ban3, ban4, ban5]) AS b FROM {source})
  WHERE b IN (SELECT champion FROM champion_vocab))"""


# Distinct champions named by the player rows of a game, with or without a result.
PICKED_SQL = f"""(
  SELECT DISTINCT gameid, champion FROM pro_player_rows WHERE participantid BETWEEN 1 AND 10 AND {_IN_VOCAB})"""

# Games, wins and win rate per champion.
CHAMPION_WIN_RATES_SQL = f"""
SELECT champion, count(*) AS games, count(*) FILTER (WHERE result = 1) AS wins,
       count(*) FILTER (WHERE result = 1) / count(*) AS win_rate
FROM {picks_sql()} GROUP BY champion
"""

# Pick, ban and presence rates per vocabulary champion.
PICK_BAN_RATES_SQL = f"""
WITH ev AS (
  SELECT gameid, champion, 1 AS p, 0 AS b FROM {PICKED_SQL}
  UNION ALL SELECT gameid, champion, 0, 1 FROM {bans_sql()}),
g AS (SELECT gameid, champion, max(p) AS p, max(b) AS b FROM ev GROUP BY gameid, champion),
c AS (SELECT champion, sum(p) AS picks, sum(b) AS bans, count(*) AS presence FROM g GROUP BY champion),
n AS (SELECT count(DISTINCT gameid) AS games FROM pro_player_rows)
SELECT v.champion, CAST(coalesce(c.picks, 0) AS BIGINT) AS picks, CAST(coalesce(c.bans, 0) AS BIGINT) AS bans,
       CAST(coalesce(c.presence, 0) AS BIGINT) AS presence,
       coalesce(c.picks, 0) / n.games AS pick_rate, coalesce(c.bans, 0) / n.games AS ban_rate,
       coalesce(c.presence, 0) / n.games AS presence_rate
FROM champion_vocab v LEFT JOIN c ON v.champion = c.champion CROSS JOIN n
"""

# Share of each champion's team bans per ban slot.
BAN_PRIORITY_SQL = f"""
WITH t AS (
  SELECT gameid, side, arg_min([ban1, ban2, ban3, ban4, ban5], participantid) AS bans
  FROM pro_player_rows GROUP BY gameid, side),
s AS (SELECT unnest(bans) AS champion, unnest(range(1, 6)) AS slot FROM t),
c AS (SELECT champion, slot, count(*) AS bans FROM s WHERE {_IN_VOCAB} GROUP BY champion, slot)
SELECT champion, CAST(slot AS INTEGER) AS slot, bans, bans / sum(bans) OVER (PARTITION BY champion) AS share FROM c
"""

# Picks and wins per champion and role.
ROLE_STATS_SQL = f"""
WITH c AS (
  SELECT champion, position, count(*) AS games, count(*) FILTER (WHERE result = 1) AS wins
  FROM {picks_sql()} WHERE position IS NOT NULL AND position <> 'team' GROUP BY champion, position)
SELECT champion, position, games, wins, wins / games AS win_rate,
       games / sum(games) OVER (PARTITION BY champion) AS role_share
FROM c
"""

# Blue win share per league and overall.
SIDE_WIN_RATES_SQL = f"""
SELECT league, count(*) AS games, CAST(sum(result_binary) AS BIGINT) AS blue_wins,
       sum(result_binary) / count(*) AS blue_rate
FROM ({PRO_MATCHES_SQL}) GROUP BY ROLLUP (league)
"""

# Weekly champion picks with the change of pick rate.
WEEKLY_TRENDS_SQL = f"""
WITH w AS (SELECT *, CAST(date_trunc('week', date) AS DATE) AS week FROM {picks_sql()}),
c AS (SELECT champion, week, count(*) AS games, count(*) FILTER (WHERE result = 1) AS wins FROM w GROUP BY champion, week),
g AS (SELECT week, count(DISTINCT gameid) AS n FROM w GROUP BY week),
r AS (SELECT c.*, c.wins / c.games AS win_rate, c.games / g.n AS pick_rate FROM c JOIN g ON c.week = g.week)
SELECT champion, week, games, wins, win_rate, pick_rate,
       pick_rate - lag(pick_rate) OVER (PARTITION BY champion ORDER BY week) AS pick_rate_change
FROM r
"""

# Largest rises and falls of presence between consecutive patches.
PATCH_META_SHIFT_SQL = f"""
WITH pr AS (SELECT DISTINCT gameid, patch FROM pro_player_rows WHERE patch IS NOT NULL),
ev AS (
  SELECT patch, gameid, champion
  FROM (SELECT * FROM {PICKED_SQL} UNION SELECT gameid, champion FROM {bans_sql()}) JOIN pr USING (gameid)),
pres AS (SELECT patch, champion, count(*) AS presence FROM ev GROUP BY patch, champion),
games AS (SELECT patch, count(DISTINCT gameid) AS n FROM pr GROUP BY patch),
ord AS (
  SELECT patch, n, lag(patch) OVER (
    ORDER BY CAST(split_part(patch, '.', 1) AS INTEGER), CAST(split_part(patch, '.', 2) AS INTEGER), patch) AS prev
  FROM games),
grid AS (SELECT o.patch, o.prev, o.n, v.champion FROM ord o CROSS JOIN (SELECT DISTINCT champion FROM champion_vocab) v),
cur AS (
  SELECT g.patch, g.prev, g.champion, g.n, coalesce(p.presence, 0) AS presence, coalesce(p.presence, 0) / g.n AS rate
  FROM grid g LEFT JOIN pres p ON p.patch = g.patch AND p.champion = g.champion),
ch AS (
  SELECT c.patch, c.champion, c.rate - b.rate AS change, c.presence * b.n - b.presence * c.n AS exact
  FROM cur c JOIN cur b ON b.patch = c.prev AND b.champion = c.champion),
r AS (
  SELECT patch, 'up' AS direction, row_number() OVER (PARTITION BY patch ORDER BY exact DESC, champion) AS rank,
         champion, change FROM ch
  UNION ALL
  SELECT patch, 'down', row_number() OVER (PARTITION BY patch ORDER BY exact ASC, champion), champion, change FROM ch)
SELECT patch, direction, CAST(rank AS INTEGER) AS rank, champion, change FROM r WHERE rank <= 5
"""

# Picks and wins per champion and turn in the draft.
PICK_ORDER_SQL = f"""
WITH d AS (SELECT DISTINCT gameid, side, [pick1, pick2, pick3, pick4, pick5] AS picks FROM pro_drafts),
p AS (
  SELECT p.champion, p.result, p.side, list_position(d.picks, p.champion) AS place
  FROM {picks_sql()} p JOIN d ON p.gameid = d.gameid AND p.side = d.side WHERE p.side IN ('Blue', 'Red'))
SELECT champion, CAST(CASE side WHEN 'Blue' THEN [1, 4, 5, 8, 9][place] ELSE [2, 3, 6, 7, 10][place] END AS INTEGER) AS pick_position,
       count(*) AS games, count(*) FILTER (WHERE result = 1) AS wins, count(*) FILTER (WHERE result = 1) / count(*) AS win_rate
FROM p WHERE place > 0 GROUP BY ALL
"""

# Picks and wins at three levels of detail.
META_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(league) = 1 THEN 'all' WHEN grouping(patch) = 1 THEN 'league' ELSE 'league_patch' END AS level,
       league, patch, champion, count(*) AS picks, count(*) FILTER (WHERE result = 1) AS wins
FROM (SELECT * FROM {picks_sql()} WHERE league IS NOT NULL)
GROUP BY GROUPING SETS ((league, patch, champion), (league, champion), (champion))
"""

# Champion stats within region KR, tier 1 and the default period.
FILTERED_STATS_SQL = f"""
WITH chosen AS (
  SELECT DISTINCT gameid FROM pro_player_rows
  WHERE date >= TIMESTAMP '2026-03-01' AND date < TIMESTAMP '2026-09-01'
    AND league IN (SELECT league FROM leagues WHERE region = 'KR' AND tier = 1)),
n AS (SELECT count(*) AS n FROM chosen)
SELECT champion, count(*) AS games, count(*) FILTER (WHERE result = 1) AS wins,
       count(*) FILTER (WHERE result = 1) / count(*) AS win_rate, count(*) / max(n.n) AS pick_rate
FROM {picks_sql()} CROSS JOIN n WHERE gameid IN (SELECT gameid FROM chosen) GROUP BY champion
"""

LATEST_LADDER = """(
  SELECT * FROM ladder_player_rows
  QUALIFY row_number() OVER (PARTITION BY matchID, participantId ORDER BY ingested_at DESC) = 1)"""

# Ladder picks and win rates per region, tier and champion.
LADDER_TIER_STATS_SQL = f"""
WITH c AS (
  SELECT l.region, l.tier, coalesce(a.champion, l.champion) AS champion, l.result
  FROM {LATEST_LADDER} l LEFT JOIN champion_aliases a ON l.champion = a.alias WHERE l.result IS NOT NULL)
SELECT region, tier, champion, count(*) AS games, count(*) FILTER (WHERE result) AS wins,
       count(*) FILTER (WHERE result) / count(*) AS win_rate
FROM c WHERE {_IN_VOCAB} GROUP BY region, tier, champion
"""

# Arrival delays per region and day.
LATE_ARRIVALS_SQL = f"""
WITH d AS (
  SELECT region, CAST(gameCreation AS DATE) AS day,
         CAST(floor(date_diff('microsecond', gameCreation + to_seconds(gameDuration), ingested_at) / 1000000.0) AS BIGINT)
           AS delay
  FROM {LATEST_LADDER})
SELECT region, day, count(*) AS rows, count(*) FILTER (WHERE delay > 3600) AS late_rows, max(delay) AS max_delay_s
FROM d GROUP BY region, day
"""

# Picks and wins per champion and side.
SIDE_STATS_SQL = f"""
WITH c AS (
  SELECT champion, side, count(*) AS games, count(*) FILTER (WHERE result = 1) AS wins
  FROM {picks_sql()} WHERE side IN ('Blue', 'Red') GROUP BY champion, side)
SELECT champion, side, games, wins, wins / games AS win_rate, games / sum(games) OVER (PARTITION BY champion) AS side_share
FROM c
"""

# Rolling ten-game form of every player.
PLAYER_FORM_SQL = f"""
WITH g AS (
  SELECT playername, gameid, min(date) AS date, max(CAST(result = 1 AS INTEGER)) AS won
  FROM {picks_sql()} WHERE playername IS NOT NULL GROUP BY playername, gameid)
SELECT playername, gameid, date,
       row_number() OVER (PARTITION BY playername ORDER BY date, gameid) AS game_number,
       count(*) OVER w AS window_games, CAST(sum(won) OVER w AS BIGINT) AS window_wins,
       sum(won) OVER w / count(*) OVER w AS form
FROM g
WINDOW w AS (PARTITION BY playername ORDER BY date, gameid ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

# Wins of each champion when picked after or before its role opponent.
COUNTER_TIMING_SQL = f"""
WITH d AS (SELECT DISTINCT gameid, side, [pick1, pick2, pick3, pick4, pick5] AS picks FROM pro_drafts),
p AS (
  SELECT p.gameid, p.position, p.champion, p.result, p.side,
         CASE p.side WHEN 'Blue' THEN [1, 4, 5, 8, 9] ELSE [2, 3, 6, 7, 10] END[list_position(d.picks, p.champion)] AS turn
  FROM {picks_sql()} p JOIN d ON p.gameid = d.gameid AND p.side = d.side
  WHERE p.side IN ('Blue', 'Red') AND p.position <> 'team' AND list_position(d.picks, p.champion) > 0)
SELECT a.champion, a.position, CASE WHEN a.turn > b.turn THEN 'counter' ELSE 'blind' END AS timing, count(*) AS games,
       count(*) FILTER (WHERE a.result = 1) AS wins, count(*) FILTER (WHERE a.result = 1) / count(*) AS win_rate
FROM p a JOIN p b ON a.gameid = b.gameid AND a.position = b.position AND a.side <> b.side GROUP BY ALL
"""
