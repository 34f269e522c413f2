"""Ranked-ladder player rows, one crawl per region, in the professional row shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.sources.text import field, open_csv

# Regions with a ladder crawl.
REGIONS = ("kr", "na", "eu", "europe")

# League tag that every ladder row receives unless the caller names another.
DEFAULT_LEAGUE_TAG = "KRChallenger"

BLUE_TEAM_ID = 100


def check_region(region: str) -> str:
    """Fail before any read when ``region`` is not a known crawl (case counts)."""
    if region not in REGIONS:
        raise ValueError(f"unknown region {region!r}; expected one of {REGIONS}")
    return region


def side_of_team(team_id) -> F.Column:
    """100 is Blue, any other id is Red, and a null id belongs to neither side."""
    t = F.col(team_id) if isinstance(team_id, str) else team_id
    return F.when(t == BLUE_TEAM_ID, F.lit("Blue")).when(t.isNotNull(), F.lit("Red"))


def region_rows(raw: DataFrame, region: str) -> DataFrame:
    """Rows of one region, after the region name is checked."""
    check_region(region)
    return raw.where(F.col("region") == F.lit(region))


def scan_ladder_rows(raw: DataFrame, region: str, league_tag: str = DEFAULT_LEAGUE_TAG) -> DataFrame:
    """One row per input row of ``region`` in the professional shape, repeats kept."""
    rows = region_rows(raw, region)
    return rows.select(
        F.col("matchID").alias("gameid"),
        F.lit(league_tag).alias("league"),
        side_of_team("teamID").alias("side"),
        F.col("champion"),
        F.col("result").cast("boolean").alias("won"),
        F.col("participantId"),
    )


# Declared types of the ladder crawl columns the jobs use.
LADDER_COLUMNS: dict[str, str] = {
    "matchID": "string",
    "region": "string",
    "participantId": "int",
    "teamID": "int",
    "summonerName": "string",
    "tier": "string",
    "champion": "string",
    "result": "boolean",
    "gameCreation": "timestamp_ntz",
    "gameDuration": "int",
    "ingested_at": "timestamp_ntz",
}


def read_ladder_csv(spark: SparkSession, folder: str, region: str) -> DataFrame:
    """Read one region's crawl, ``<folder>/<region>.csv``, checking the region first.

    Columns are read as text and cast by name (no schema-inference pass);
    columns missing from the file come back null, and a result written as
    0/1 or true/false both become booleans. Without participant numbers, a
    game's players are numbered as they stand in the file.
    """
    check_region(region)
    opened = open_csv(spark, f"{folder.rstrip('/')}/{region}.csv")
    # Where a row stands: tasks may take the files, and the parts of a file, in any order.
    place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("row"))
    raw = opened.select(*[field(c) for c in opened.columns], place.alias("_place"))
    cols = []
    for name, typ in LADDER_COLUMNS.items():
        if name not in raw.columns:
            cols.append(F.lit(None).cast(typ).alias(name))
        elif name == "result":
            text = F.lower(F.trim(F.col(name)))
            as_int = text.try_cast("int") if hasattr(text, "try_cast") else None
            won = F.when(text.isin("true", "false"), text == "true").otherwise(as_int != 0)
            cols.append(won.alias(name))
        else:
            cols.append(F.col(name).cast(typ).alias(name))
    if "region" not in raw.columns:
        cols[1] = F.lit(region).alias("region")
    if "participantId" not in raw.columns:
        in_file = Window.partitionBy("matchID").orderBy("_place")
        cols[2] = F.row_number().over(in_file).alias("participantId")
    return raw.select(*cols)
