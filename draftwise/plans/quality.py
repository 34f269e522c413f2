"""Data checks on the raw exports: row counts, winners, rosters, names, vocabularies.

Every check returns its violations as a DataFrame, so a lazy plan cannot prune
it away; ``strict=True`` runs the check and raises when anything is listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.operators.encode import derived_vocabulary as number_names
from draftwise.operators.encode import encode_champions, normalize_aliases
from draftwise.operators.ladder import latest_rows
from draftwise.operators.matches import entry_struct, full_rosters, game_sheets, team_pairs
from draftwise.plans.datasets import (
    LADDER_MATCHES_SQL,
    PRO_MATCHES_SQL,
    all_matches,
    ladder_common_rows,
    pro_game_sheets,
    pro_matches,
)
from draftwise.sources.ladder import DEFAULT_LEAGUE_TAG, check_region
from draftwise.sources.ladder import scan_ladder_rows as ladder_shape
from draftwise.sources.pro import PRO_COLUMNS, complete, scan_pro_rows as pro_shape
from draftwise.sources.tables import read_table

ROWS_PER_GAME = 10


class CheckFailed(AssertionError):
    """A strict check found violations."""


def _strict(df: DataFrame, strict: bool, what: str) -> DataFrame:
    if strict:
        bad = df.limit(1).count()
        if bad:
            raise CheckFailed(f"{what}: violations found")
    return df


# ---------------------------------------------------------------- scans


def scan_pro_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete professional rows: the six columns by name with their types, plus participantid."""
    return pro_shape(read_table(spark, root, "pro_player_rows"))


def scan_ladder_rows(spark: SparkSession, root: str, region: str = "europe") -> DataFrame:
    """One region's ladder rows in the professional shape (game, league tag, side, champion, won)."""
    check_region(region)
    return ladder_shape(read_table(spark, root, "ladder_player_rows"), region, DEFAULT_LEAGUE_TAG)


def dedupe_ladder_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ladder crawl reduced to the latest arrival of each (matchID, participantId)."""
    return latest_rows(read_table(spark, root, "ladder_player_rows"))


# ---------------------------------------------------------------- professional checks


def rows_per_game(rows: DataFrame) -> DataFrame:
    """Complete rows per game, repeats included."""
    return rows.groupBy("gameid").agg(F.count(F.lit(1)).alias("rows"))


def wrong_row_counts(rows: DataFrame) -> DataFrame:
    """Games whose complete row count is not ten, with that count."""
    return rows_per_game(rows).where(F.col("rows") != ROWS_PER_GAME)


def check_rows_per_game(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Games of the professional table whose complete row count is not ten, with that count."""
    return _strict(wrong_row_counts(scan_pro_rows(spark, root)), strict, "games without ten complete rows")


def total_rows_check(spark: SparkSession, root: str) -> bool:
    """The whole-table check: complete rows equal ten times the distinct games among them."""
    games = rows_per_game(scan_pro_rows(spark, root))
    row = games.agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("g")).first()
    return (row["n"] or 0) == ROWS_PER_GAME * row["g"]


def winner_problems(rows: DataFrame) -> DataFrame:
    """(gameid, league) pairs whose teams disagree on the winner, lack a side, or mix results."""
    rows = rows.where(F.col("side").isin("Blue", "Red"))
    blue, red = F.col("side") == "Blue", F.col("side") == "Red"
    won = F.col("result") == 1
    g = rows.groupBy("gameid", "league").agg(
        F.max(blue).alias("has_blue"),
        F.max(red).alias("has_red"),
        F.max(F.when(blue, won)).alias("blue_won"),
        F.max(F.when(red, won)).alias("red_won"),
        F.max(F.when(blue, F.col("result"))).alias("blue_max"),
        F.min(F.when(blue, F.col("result"))).alias("blue_min"),
        F.max(F.when(red, F.col("result"))).alias("red_max"),
        F.min(F.when(red, F.col("result"))).alias("red_min"),
    )
    mixed = (F.col("blue_max") != F.col("blue_min")) | (F.col("red_max") != F.col("red_min"))
    # Blue names Blue when it won; Red names Blue when it did not win.
    disagree = F.col("blue_won") == F.col("red_won")
    problem = (
        F.when(F.coalesce(mixed, F.lit(False)), F.lit("mixed_result"))
        .when(~F.col("has_blue"), F.lit("missing_blue"))
        .when(~F.col("has_red"), F.lit("missing_red"))
        .when(disagree, F.lit("disagree"))
    )
    return g.select("gameid", "league", problem.alias("problem")).where(F.col("problem").isNotNull())


def check_winner_agreement(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Games of the professional table whose teams do not agree on the winner (see ``winner_problems``)."""
    return _strict(winner_problems(scan_pro_rows(spark, root)), strict, "games whose teams do not agree on the winner")


def quarantine_pro_games(spark: SparkSession, root: str) -> DataFrame:
    """Every professional game with the reason it cannot feed the match table (null if clean).

    One aggregate by game over the raw rows gives the raw and complete row
    counts, the distinct complete entries, unknown names and foreign sides.
    """
    raw = read_table(spark, root, "pro_player_rows")
    vocab = read_table(spark, root, "champion_vocab")
    rows = raw.select(
        *[F.col(c).cast(t).alias(c) for c, t in PRO_COLUMNS.items()],
        F.col("participantid").alias("ord"),
        complete().alias("_complete"),
    )
    rows = encode_champions(rows, vocab)
    ok = F.col("_complete")
    sheets = rows.groupBy("gameid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ok, F.lit(1))).alias("complete_rows"),
        F.array_sort(F.collect_set(F.when(ok, entry_struct()))).alias("entries"),
        F.coalesce(F.max(F.when(ok, F.col("champion_idx").isNull())), F.lit(False)).alias("has_unknown"),
        F.coalesce(F.max(F.when(ok, ~F.col("side").isin("Blue", "Red"))), F.lit(False)).alias("bad_side"),
    )
    pairs = team_pairs()
    clean = (~F.col("has_unknown")) & (F.size(pairs) > 0) & full_rosters(pairs)
    reason = (
        F.when(clean, F.lit(None).cast("string"))
        .when(F.col("complete_rows") != ROWS_PER_GAME, F.lit("row_count"))
        .when(F.col("has_unknown"), F.lit("unknown_champion"))
        .when(F.col("bad_side"), F.lit("side"))
        .when(F.size(pairs) == 0, F.lit("winner"))
        .otherwise(F.lit("roster"))
    )
    return sheets.select("gameid", reason.alias("reason"), F.col("rows").cast("bigint").alias("rows"))


def write_quarantine(spark: SparkSession, root: str, clean_path: str, quarantine_path: str) -> None:
    """Write the match rows of clean games and the raw rows of quarantined games."""
    verdicts = quarantine_pro_games(spark, root)
    clean_ids = verdicts.where(F.col("reason").isNull()).select("gameid")
    bad = verdicts.where(F.col("reason").isNotNull()).select("gameid", "reason")
    pro_matches(spark, root).join(clean_ids, "gameid", "left_semi").write.mode("overwrite").parquet(clean_path)
    raw = read_table(spark, root, "pro_player_rows")
    raw.join(bad, "gameid", "inner").write.mode("overwrite").parquet(quarantine_path)


def game_problems(sheets: DataFrame, keys=("gameid",)) -> DataFrame:
    """Games that produce no match row, with the reason: an unknown name or no agreeing teams."""
    problem = F.when(F.col("has_unknown"), F.lit("unknown_champion")).when(
        F.size(team_pairs()) == 0, F.lit("winner")
    )
    return sheets.select(*keys, problem.alias("problem")).where(F.col("problem").isNotNull())


def pro_match_problems(spark: SparkSession, root: str) -> DataFrame:
    """Professional games left out of the match table because of unknown names or winners."""
    return game_problems(pro_game_sheets(spark, root))


def ladder_match_problems(spark: SparkSession, root: str, region: str = "europe") -> DataFrame:
    """Ladder games of one region left out of the match table, with the reason."""
    check_region(region)
    rows = ladder_common_rows(
        read_table(spark, root, "ladder_player_rows"),
        read_table(spark, root, "champion_vocab"),
        read_table(spark, root, "champion_aliases"),
        region,
    )
    return game_problems(game_sheets(rows))


def validate_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Matches whose rosters cannot become examples: wrong size, null entry, repeated champion."""
    m = all_matches(spark, root)
    both = F.concat("Blue_champions", "Red_champions")
    has_null = F.exists(both, lambda x: x.isNull())
    problem = (
        F.when((F.size("Blue_champions") != 5) | (F.size("Red_champions") != 5), F.lit("size"))
        .when(has_null, F.lit("null"))
        .when(F.size(F.array_distinct(both)) < F.size(both), F.lit("repeat"))
    )
    return m.select("gameid", problem.alias("problem")).where(F.col("problem").isNotNull())


# ---------------------------------------------------------------- names and vocabularies


def _ladder_names(spark: SparkSession, root: str) -> DataFrame:
    """Ladder rows with the raw name and the name after alias replacement."""
    ladder = read_table(spark, root, "ladder_player_rows").where(F.col("champion").isNotNull())
    ladder = ladder.select("matchID", F.col("champion").alias("raw"), F.col("champion"))
    return normalize_aliases(ladder, read_table(spark, root, "champion_aliases"))


def unknown_champion_names(spark: SparkSession, root: str) -> DataFrame:
    """Champion names that do not encode, per source, with row and game counts."""
    vocab = read_table(spark, root, "champion_vocab")
    pro = read_table(spark, root, "pro_player_rows").where(F.col("champion").isNotNull())
    pro = encode_champions(pro.select("gameid", "champion"), vocab).where(F.col("champion_idx").isNull())
    pro = pro.select(F.lit("pro").alias("source"), F.col("champion").alias("name"), "gameid")
    ladder = encode_champions(_ladder_names(spark, root), vocab).where(F.col("champion_idx").isNull())
    ladder = ladder.select(F.lit("ladder").alias("source"), F.col("raw").alias("name"), F.col("matchID").alias("gameid"))
    return (
        pro.unionByName(ladder)
        .groupBy("source", "name")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("gameid").alias("games"))
    )


def derived_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The distinct names of complete professional rows, numbered in byte order."""
    return number_names(scan_pro_rows(spark, root).select("champion"))


def vocabulary_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Fixed vocabulary against played names: which are listed, and how often each is played."""
    vocab = read_table(spark, root, "champion_vocab").select("champion", F.lit(True).alias("in_vocab"))
    pro = (
        read_table(spark, root, "pro_player_rows")
        .where(F.col("participantid").between(1, 10) & F.col("champion").isNotNull())
        .groupBy("champion")
        .agg(F.count(F.lit(1)).alias("pro_picks"))
    )
    ladder = _ladder_names(spark, root).groupBy("champion").agg(F.count(F.lit(1)).alias("ladder_picks"))
    out = vocab.join(pro, "champion", "full_outer").join(ladder, "champion", "full_outer")
    return out.select(
        "champion",
        F.coalesce(F.col("in_vocab"), F.lit(False)).alias("in_vocab"),
        F.coalesce(F.col("pro_picks"), F.lit(0)).cast("bigint").alias("pro_picks"),
        F.coalesce(F.col("ladder_picks"), F.lit(0)).cast("bigint").alias("ladder_picks"),
    )


# ---------------------------------------------------------------- the same results as plain SQL (DuckDB dialect)

COMPLETE_PRO_ROW = """gameid IS NOT NULL AND league IS NOT NULL AND side IS NOT NULL
  AND position IS NOT NULL AND champion IS NOT NULL AND result IS NOT NULL"""

# Complete professional rows with their roster-order column.
SCAN_PRO_ROWS_SQL = f"""
SELECT gameid, league, side, position, champion, CAST(result AS TINYINT) AS result, participantid
FROM pro_player_rows WHERE {COMPLETE_PRO_ROW}
"""

# Europe ladder rows in the professional shape.
SCAN_LADDER_ROWS_SQL = """
SELECT matchID AS gameid, 'KRChallenger' AS league,
       CASE WHEN teamID = 100 THEN 'Blue' WHEN teamID IS NOT NULL THEN 'Red' END AS side,
       champion, result AS won, participantId
FROM ladder_player_rows WHERE region = 'europe'
"""

# Latest arrival of every ladder participant row.
DEDUPE_LADDER_ROWS_SQL = """
SELECT * FROM ladder_player_rows
QUALIFY row_number() OVER (PARTITION BY matchID, participantId ORDER BY ingested_at DESC) = 1
"""

# Games without exactly ten complete rows.
ROWS_PER_GAME_SQL = f"""
SELECT gameid, count(*) AS rows FROM pro_player_rows WHERE {COMPLETE_PRO_ROW}
GROUP BY gameid HAVING count(*) <> 10
"""

# Games whose two teams do not name one winner.
WINNER_AGREEMENT_SQL = f"""
WITH t AS (
  SELECT gameid, league, side, max(CASE WHEN result = 1 THEN 1 ELSE 0 END) AS won,
         min(result) AS lo, max(result) AS hi
  FROM pro_player_rows WHERE {COMPLETE_PRO_ROW} AND side IN ('Blue', 'Red')
  GROUP BY gameid, league, side),
g AS (
  SELECT gameid, league,
         max(CASE WHEN side = 'Blue' THEN 1 ELSE 0 END) AS has_blue,
         max(CASE WHEN side = 'Red' THEN 1 ELSE 0 END) AS has_red,
         max(CASE WHEN side = 'Blue' THEN won END) AS blue_won,
         max(CASE WHEN side = 'Red' THEN won END) AS red_won,
         max(CASE WHEN lo <> hi THEN 1 ELSE 0 END) AS mixed
  FROM t GROUP BY gameid, league)
SELECT gameid, league,
       CASE WHEN mixed = 1 THEN 'mixed_result' WHEN has_blue = 0 THEN 'missing_blue'
            WHEN has_red = 0 THEN 'missing_red' ELSE 'disagree' END AS problem
FROM g WHERE mixed = 1 OR has_blue = 0 OR has_red = 0 OR blue_won = red_won
"""

# Matches whose rosters cannot be training examples.
ROSTER_PROBLEMS_SQL = f"""
WITH m AS (SELECT * FROM ({PRO_MATCHES_SQL}) UNION ALL SELECT * FROM ({LADDER_MATCHES_SQL})),
p AS (
  SELECT gameid,
         CASE WHEN len(Blue_champions) <> 5 OR len(Red_champions) <> 5 THEN 'size'
              WHEN list_count(Blue_champions || Red_champions) < len(Blue_champions || Red_champions) THEN 'null'
              WHEN len(list_distinct(Blue_champions || Red_champions)) < len(Blue_champions || Red_champions)
                THEN 'repeat' END AS problem
  FROM m)
SELECT * FROM p WHERE problem IS NOT NULL
"""

# Verdict for every professional game.
QUARANTINE_SQL = f"""
WITH raw AS (SELECT gameid, count(*) AS rows FROM pro_player_rows GROUP BY gameid),
cnt AS (
  SELECT c.gameid, count(*) AS n,
         max(CASE WHEN v.champion IS NULL THEN 1 ELSE 0 END) AS unknown,
         max(CASE WHEN c.side NOT IN ('Blue', 'Red') THEN 1 ELSE 0 END) AS bad_side
  FROM pro_player_rows c LEFT JOIN champion_vocab v ON c.champion = v.champion
  WHERE {COMPLETE_PRO_ROW.replace("champion IS", "c.champion IS")}
  GROUP BY c.gameid),
m AS (
  SELECT gameid, bool_and(len(Blue_champions) = 5 AND len(Red_champions) = 5) AS full
  FROM ({PRO_MATCHES_SQL}) GROUP BY gameid)
SELECT raw.gameid,
       CASE WHEN m.full THEN NULL
            WHEN coalesce(cnt.n, 0) <> 10 THEN 'row_count'
            WHEN cnt.unknown = 1 THEN 'unknown_champion'
            WHEN cnt.bad_side = 1 THEN 'side'
            WHEN m.gameid IS NULL THEN 'winner'
            ELSE 'roster' END AS reason,
       raw.rows
FROM raw LEFT JOIN cnt USING (gameid) LEFT JOIN m USING (gameid)
"""

# Names that match no vocabulary entry, per source.
UNKNOWN_NAMES_SQL = """
SELECT 'pro' AS source, p.champion AS name, count(*) AS occurrences, count(DISTINCT p.gameid) AS games
FROM pro_player_rows p LEFT JOIN champion_vocab v ON p.champion = v.champion
WHERE p.champion IS NOT NULL AND v.champion IS NULL GROUP BY p.champion
UNION ALL
SELECT 'ladder', l.champion, count(*), count(DISTINCT l.matchID)
FROM ladder_player_rows l
LEFT JOIN champion_aliases a ON l.champion = a.alias
LEFT JOIN champion_vocab v ON coalesce(a.champion, l.champion) = v.champion
WHERE l.champion IS NOT NULL AND v.champion IS NULL GROUP BY l.champion
"""

# Distinct complete-row names numbered in byte order.
DERIVED_VOCABULARY_SQL = f"""
SELECT champion, CAST(row_number() OVER (ORDER BY champion) - 1 AS INTEGER) AS champion_idx
FROM (SELECT DISTINCT champion FROM pro_player_rows WHERE {COMPLETE_PRO_ROW})
"""

# Vocabulary names and played names with their pick counts.
VOCABULARY_COVERAGE_SQL = """
WITH pro AS (
  SELECT champion, count(*) AS n FROM pro_player_rows
  WHERE participantid BETWEEN 1 AND 10 AND champion IS NOT NULL GROUP BY champion),
lad AS (
  SELECT coalesce(a.champion, l.champion) AS champion, count(*) AS n
  FROM ladder_player_rows l LEFT JOIN champion_aliases a ON l.champion = a.alias
  WHERE l.champion IS NOT NULL GROUP BY 1),
names AS (SELECT champion FROM champion_vocab UNION SELECT champion FROM pro UNION SELECT champion FROM lad)
SELECT n.champion, v.champion IS NOT NULL AS in_vocab,
       coalesce(pro.n, 0) AS pro_picks, coalesce(lad.n, 0) AS ladder_picks
FROM names n LEFT JOIN champion_vocab v ON n.champion = v.champion
LEFT JOIN pro ON n.champion = pro.champion LEFT JOIN lad ON n.champion = lad.champion
"""
