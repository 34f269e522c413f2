"""Match tables and the train/test dataset.

``pro_matches`` and ``ladder_matches`` bring their sources to one player-row
shape and share ``operators.matches.assemble_matches``. ``build_dataset``
appends them, orders them by a seeded md5 and cuts an exact 80/20 split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.functions.hashing import hex_prefix_bucket, md5_order_key
from draftwise.operators.encode import encode_champions, normalize_aliases
from draftwise.operators.ladder import latest_rows
from draftwise.operators.matches import assemble_matches, game_sheets
from draftwise.operators.positions import exact_positions
from draftwise.sources.ladder import DEFAULT_LEAGUE_TAG, REGIONS, check_region, side_of_team
from draftwise.sources.pro import scan_pro_rows
from draftwise.sources.splits import write_splits
from draftwise.sources.tables import read_table

MATCH_COLUMNS = ["gameid", "league", "result", "Blue_champions", "Red_champions", "result_binary"]
TEST_PERCENT = 20
# Hex digits of the md5 key used as order-preserving buckets; 65,536 buckets at most.
BUCKET_DIGITS = 4


# ---------------------------------------------------------------- player rows


def pro_common_rows(raw: DataFrame, vocab: DataFrame) -> DataFrame:
    """Complete professional rows, encoded, in the common player-row shape."""
    clean = scan_pro_rows(raw)
    enc = encode_champions(clean, vocab)
    return enc.select(
        "gameid",
        "league",
        "side",
        F.col("result").cast("int").alias("result"),
        F.col("participantid").alias("ord"),
        "champion_idx",
    )


def ladder_rows_as_common(
    rows: DataFrame, vocab: DataFrame, aliases: DataFrame, league_tag: str = DEFAULT_LEAGUE_TAG, keep_region: bool = False
) -> DataFrame:
    """Already de-duplicated ladder rows, alias-normalised and encoded, in the common shape."""
    rows = encode_champions(normalize_aliases(rows, aliases), vocab)
    cols = [
        F.col("matchID").alias("gameid"),
        F.lit(league_tag).alias("league"),
        side_of_team("teamID").alias("side"),
        F.col("result").cast("int").alias("result"),
        F.col("participantId").alias("ord"),
        "champion_idx",
    ]
    if keep_region:
        cols.append("region")
    return rows.select(*cols)


def ladder_common_rows(
    raw: DataFrame,
    vocab: DataFrame,
    aliases: DataFrame,
    region: str | None,
    league_tag: str = DEFAULT_LEAGUE_TAG,
    keep_region: bool = False,
) -> DataFrame:
    """Ladder rows of ``region`` (all regions when None) in the common shape.

    Rows need a team id and a result; the latest crawl of each participant
    wins; aliases are replaced before the exact vocabulary match.
    """
    rows = raw
    if region is not None:
        rows = rows.where(F.col("region") == F.lit(check_region(region)))
    rows = rows.where(F.col("teamID").isNotNull() & F.col("result").isNotNull())
    rows = latest_rows(
        rows.select("matchID", "region", "participantId", "teamID", "champion", "result", "ingested_at"),
        keys=("matchID", "region", "participantId") if keep_region else ("matchID", "participantId"),
    )
    return ladder_rows_as_common(rows, vocab, aliases, league_tag, keep_region)


# ---------------------------------------------------------------- match tables


def pro_matches_from(raw: DataFrame, vocab: DataFrame) -> DataFrame:
    """Professional player rows to one row per game."""
    return assemble_matches(pro_common_rows(raw, vocab))


def ladder_matches_from(
    raw: DataFrame, vocab: DataFrame, aliases: DataFrame, region: str = "europe", league_tag: str = DEFAULT_LEAGUE_TAG
) -> DataFrame:
    """One region's ladder rows to one row per game."""
    check_region(region)
    return assemble_matches(ladder_common_rows(raw, vocab, aliases, region, league_tag))


def pro_matches(spark: SparkSession, root: str) -> DataFrame:
    """Professional games as match rows: two rosters of indices, winner and label."""
    return pro_matches_from(read_table(spark, root, "pro_player_rows"), read_table(spark, root, "champion_vocab"))


def ladder_matches(
    spark: SparkSession, root: str, region: str = "europe", league_tag: str = DEFAULT_LEAGUE_TAG
) -> DataFrame:
    """One region's ladder games as match rows; an unknown region fails before reading."""
    check_region(region)
    return ladder_matches_from(
        read_table(spark, root, "ladder_player_rows"),
        read_table(spark, root, "champion_vocab"),
        read_table(spark, root, "champion_aliases"),
        region,
        league_tag,
    )


def ladder_matches_by_region(
    raw: DataFrame, vocab: DataFrame, aliases: DataFrame, regions=REGIONS, league_tag: str = DEFAULT_LEAGUE_TAG
) -> DataFrame:
    """Ladder match rows of several regions in one pass, with a region column.

    A game is identified by (gameid, region), so the result equals running
    ``ladder_matches`` once per region, at the cost of one scan and one shuffle.
    """
    for r in regions:
        check_region(r)
    rows = raw.where(F.col("region").isin(*regions))
    common = ladder_common_rows(rows, vocab, aliases, None, league_tag, keep_region=True)
    return assemble_matches(common, extra_keys=("region",))


def union_regions(spark: SparkSession, root: str, regions=REGIONS) -> DataFrame:
    """Professional matches plus the ladder matches of every region, with a source column."""
    pro = pro_matches(spark, root).withColumn("source", F.lit("pro"))
    ladder = ladder_matches_by_region(
        read_table(spark, root, "ladder_player_rows"),
        read_table(spark, root, "champion_vocab"),
        read_table(spark, root, "champion_aliases"),
        regions,
    ).withColumnRenamed("region", "source")
    return pro.select("source", *MATCH_COLUMNS).unionByName(ladder.select("source", *MATCH_COLUMNS))


def all_matches(spark: SparkSession, root: str, region: str = "europe") -> DataFrame:
    """Professional matches followed by one region's ladder matches, repeats kept."""
    return pro_matches(spark, root).unionByName(ladder_matches(spark, root, region))


# ---------------------------------------------------------------- ordering and splits


def shuffle_positions(matches: DataFrame, seed=0, pos_col: str = "pos", total_col: str | None = None) -> DataFrame:
    """Number matches 0..n-1 by md5(seed:gameid), ties by gameid then league."""
    key = md5_order_key(seed, "gameid")
    return exact_positions(
        matches,
        order_cols=[F.unhex(key), "gameid", "league"],
        bucket_col=hex_prefix_bucket(key, BUCKET_DIGITS),
        pos_col=pos_col,
        total_col=total_col,
    )


def split_matches(matches: DataFrame, seed=0, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Shuffle and split: the first floor(test_percent * n / 100) positions are test."""
    ordered = shuffle_positions(matches, seed, total_col="_n")
    test_rows = F.floor(F.col("_n") * test_percent / 100)
    split = F.when(F.col("pos") < test_rows, F.lit("test")).otherwise(F.lit("train"))
    return ordered.withColumn("split", split).drop("_n")


def dataset_from(matches: DataFrame, seed=0) -> DataFrame:
    """The dataset rows: gameid, league, rosters, label, split and position."""
    out = split_matches(matches, seed)
    return out.select("gameid", "league", "Blue_champions", "Red_champions", "result_binary", "split", "pos")


def build_dataset(spark: SparkSession, root: str, seed=0, region: str = "europe") -> DataFrame:
    """Professional and ladder matches, shuffled reproducibly, with an exact 80/20 split."""
    return dataset_from(all_matches(spark, root, region), seed)


def save_dataset(spark: SparkSession, root: str, path: str, seed=0) -> str:
    """Build the dataset and write both splits under ``path``, partitioned by split."""
    return write_splits(build_dataset(spark, root, seed), path)


def write_matches(matches: DataFrame, path: str) -> str:
    """Write a match table, replacing earlier output at ``path``."""
    matches.write.mode("overwrite").parquet(path)
    return path


def shuffle_matches(spark: SparkSession, root: str, seed=0) -> DataFrame:
    """Every match with its position in the seeded shuffle."""
    return shuffle_positions(all_matches(spark, root), seed).select("gameid", "league", "pos")


def pro_game_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Per-game summary of the complete professional rows (see ``game_sheets``)."""
    raw = read_table(spark, root, "pro_player_rows")
    return game_sheets(pro_common_rows(raw, read_table(spark, root, "champion_vocab")))


# ---------------------------------------------------------------- the same results as plain SQL (DuckDB dialect)

# Professional match rows over the raw tables, as plain SQL.
PRO_MATCHES_SQL = """
WITH clean AS (
  SELECT DISTINCT gameid, league, side, CAST(result AS INT) AS result, participantid, champion
  FROM pro_player_rows
  WHERE gameid IS NOT NULL AND league IS NOT NULL AND side IS NOT NULL
    AND position IS NOT NULL AND champion IS NOT NULL AND result IS NOT NULL),
enc AS (
  SELECT c.*, v.champion_idx FROM clean c LEFT JOIN champion_vocab v ON c.champion = v.champion),
known AS (
  SELECT gameid FROM enc GROUP BY gameid HAVING count(*) = count(champion_idx)),
teams AS (
  SELECT gameid, league, side, result, list(champion_idx ORDER BY participantid) AS champions
  FROM enc WHERE side IN ('Blue', 'Red') AND gameid IN (SELECT gameid FROM known)
  GROUP BY gameid, league, side, result)
SELECT b.gameid, b.league, CASE WHEN b.result = 1 THEN 'Blue' ELSE 'Red' END AS result,
       b.champions AS Blue_champions, r.champions AS Red_champions,
       CAST(b.result = 1 AS INT) AS result_binary
FROM teams b JOIN teams r
  ON b.gameid = r.gameid AND b.league = r.league AND (b.result = 1) <> (r.result = 1)
WHERE b.side = 'Blue' AND r.side = 'Red'
"""


def ladder_matches_sql(region: str = "europe", league_tag: str = DEFAULT_LEAGUE_TAG) -> str:
    """Ladder match rows of one region over the raw tables, as plain SQL."""
    check_region(region)
    return f"""
WITH src AS (
  SELECT * FROM ladder_player_rows
  WHERE region = '{region}' AND teamID IS NOT NULL AND result IS NOT NULL),
latest AS (
  SELECT * FROM src
  QUALIFY row_number() OVER (PARTITION BY matchID, participantId ORDER BY ingested_at DESC) = 1),
enc AS (
  SELECT l.matchID AS gameid, CASE WHEN l.teamID = 100 THEN 'Blue' ELSE 'Red' END AS side,
         CAST(l.result AS INT) AS result, l.participantId, v.champion_idx
  FROM latest l
  LEFT JOIN champion_aliases a ON l.champion = a.alias
  LEFT JOIN champion_vocab v ON coalesce(a.champion, l.champion) = v.champion),
known AS (
  SELECT gameid FROM enc GROUP BY gameid HAVING count(*) = count(champion_idx)),
teams AS (
  SELECT gameid, side, result, list(champion_idx ORDER BY participantId) AS champions
  FROM enc WHERE gameid IN (SELECT gameid FROM known)
  GROUP BY gameid, side, result)
SELECT b.gameid, '{league_tag}' AS league, CASE WHEN b.result = 1 THEN 'Blue' ELSE 'Red' END AS result,
       b.champions AS Blue_champions, r.champions AS Red_champions,
       CAST(b.result = 1 AS INT) AS result_binary
FROM teams b JOIN teams r ON b.gameid = r.gameid AND (b.result = 1) <> (r.result = 1)
WHERE b.side = 'Blue' AND r.side = 'Red'
"""


LADDER_MATCHES_SQL = ladder_matches_sql()

UNION_REGIONS_SQL = " UNION ALL ".join(
    [f"SELECT 'pro' AS source, * FROM ({PRO_MATCHES_SQL})"]
    + [f"SELECT '{r}' AS source, * FROM ({ladder_matches_sql(r)})" for r in REGIONS]
)

# Matches of both sources with their seeded md5 position and split.
DATASET_SQL = f"""
WITH m AS (SELECT * FROM ({PRO_MATCHES_SQL}) UNION ALL SELECT * FROM ({LADDER_MATCHES_SQL})),
o AS (
  SELECT *, row_number() OVER (ORDER BY md5('0:' || gameid), gameid, league) - 1 AS pos,
         count(*) OVER () AS n
  FROM m)
SELECT gameid, league, Blue_champions, Red_champions, result_binary,
       CASE WHEN pos < floor(20 * n / 100) THEN 'test' ELSE 'train' END AS split,
       CAST(pos AS BIGINT) AS pos
FROM o
"""

SHUFFLE_MATCHES_SQL = f"SELECT gameid, league, pos FROM ({DATASET_SQL})"
