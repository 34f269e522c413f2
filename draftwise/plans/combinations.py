"""Champions that win together, and champions that replace each other, over the games of every team."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.plans.datasets import UNION_REGIONS_SQL, union_regions
from draftwise.sources.tables import read_table

TEAM_SIZE = 5
# Combinations in fewer team-games say little about winning.
MIN_GAMES = 5


def team_games(matches: DataFrame) -> DataFrame:
    """``team, games, wins`` for every set of five different champions that played as one team.

    A team's champions are sorted. Equal teams are added up here, map-side combined, so a draft that is played over and
    over weighs as much as any other in what follows.
    """
    side = lambda name: F.struct(F.array_sort(f"{name}_champions").alias("team"), (F.col("result") == name).cast("bigint").alias("won"))
    teams = matches.select(F.explode(F.array(side("Blue"), side("Red"))).alias("t")).select("t.*")
    full = (F.size("team") == TEAM_SIZE) & (F.size(F.array_distinct("team")) == TEAM_SIZE) & F.forall("team", lambda c: c.isNotNull())
    return teams.where(full).groupBy("team").agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"))


def _names(vocab: DataFrame) -> DataFrame:
    return vocab.select(F.col("champion_idx").cast("int").alias("champion_idx"), "champion")


def combinations_of(teams: DataFrame, vocab: DataFrame, min_games: int = MIN_GAMES, sizes=(3, 4, 5)) -> DataFrame:
    """All parts of ``sizes`` champions found in at least ``min_games`` team-games, with their results.

    A team has 16 parts of three to five champions, whatever the size of the data.
    """
    parts = F.array(*[F.array(*[F.get("team", F.lit(i)) for i in places]) for n in sizes for places in combinations(range(TEAM_SIZE), n)])
    counts = teams.select(F.explode(parts).alias("part"), "games", "wins").groupBy("part").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
    found = counts.where(F.col("games") >= min_games)
    # The vocabulary as one map, so that a combination finds its names without being taken apart.
    names = vocab.agg(F.map_from_entries(F.collect_list(F.struct(F.col("champion_idx").cast("int"), "champion"))))
    return found.withColumn("names", names.scalar()).select(
        F.array_join("part", "-").alias("combination"),
        F.transform("part", lambda c: F.element_at("names", c)).alias("champions"),
        F.size("part").alias("size"),
        "games",
        "wins",
        (F.col("wins") / F.col("games")).alias("win_rate"),
    )


def winning_combinations(spark: SparkSession, root: str, min_games: int = MIN_GAMES) -> DataFrame:
    """Three to five champions that teams play together repeatedly, with how often they win."""
    return combinations_of(team_games(union_regions(spark, root)), read_table(spark, root, "champion_vocab"), min_games)


def swaps_of(teams: DataFrame, vocab: DataFrame) -> DataFrame:
    """For every two champions, the results of teams that differ in these two only.

    Each team is filed under its five sets of four teammates. A set has one row per champion that was
    the fifth, so what meets under it is bounded by the vocabulary, not by the number of games.
    """
    slots = F.array(*[
        F.struct(F.array(*[F.get("team", F.lit(i)) for i in range(TEAM_SIZE) if i != out]).alias("four"), F.get("team", F.lit(out)).alias("fifth"))
        for out in range(TEAM_SIZE)
    ])
    filed = teams.select(F.explode(slots).alias("s"), "games", "wins").select("s.four", "s.fifth", "games", "wins")
    # Teams are distinct already, so a set and its fifth champion name one row.
    fifths = filed.groupBy("four").agg(F.collect_list(F.struct("fifth", "games", "wins")).alias("f")).where(F.size("f") > 1)
    one = fifths.select("f", F.explode("f").alias("a"))
    both = one.select("a", F.explode(F.filter("f", lambda b: b["fifth"] > F.col("a.fifth"))).alias("b"))
    lost = lambda x: F.col(f"{x}.games") - F.col(f"{x}.wins")
    sums = both.groupBy(F.col("a.fifth").alias("one"), F.col("b.fifth").alias("other")).agg(
        F.sum(F.col("a.games") * F.col("b.games")).alias("pairs"),
        F.sum(F.col("a.wins") * lost("b")).alias("one_better"),
        F.sum(lost("a") * F.col("b.wins")).alias("other_better"),
    )
    names = _names(vocab)
    named = sums.join(names.toDF("one", "one_name"), "one").join(names.toDF("other", "other_name"), "other")
    ordered = F.col("one_name") < F.col("other_name")
    pick = lambda x, y: F.when(ordered, F.col(x)).otherwise(F.col(y))
    out = named.select(
        pick("one_name", "other_name").alias("champion_a"), pick("other_name", "one_name").alias("champion_b"), "pairs",
        pick("one_better", "other_better").alias("a_better"), pick("other_better", "one_better").alias("b_better"),
    )
    return out.withColumn("edge", (F.col("a_better") - F.col("b_better")) / F.col("pairs"))


def champion_swaps(spark: SparkSession, root: str) -> DataFrame:
    """Which of two champions wins more often beside the same four teammates."""
    return swaps_of(team_games(union_regions(spark, root)), read_table(spark, root, "champion_vocab"))


# ---------------------------------------------------------------- the same results as plain SQL (DuckDB dialect)

_TEAM_GAMES = f"""
u AS (SELECT * FROM ({UNION_REGIONS_SQL})),
t AS (
  SELECT list_sort(Blue_champions) AS team, result = 'Blue' AS won FROM u
  UNION ALL SELECT list_sort(Red_champions), result = 'Red' FROM u),
g AS (
  SELECT row_number() OVER () AS id, team, won FROM t
  WHERE len(team) = 5 AND list_unique(team) = 5 AND list_count(team) = 5)"""

# Subsets of three to five champions, each as the members that a bit mask names.
WINNING_COMBINATIONS_SQL = f"""
WITH {_TEAM_GAMES},
m AS (SELECT mask FROM range(32) r(mask) WHERE bit_count(mask) >= 3),
c AS (
  SELECT list_transform(list_filter([1, 2, 3, 4, 5], lambda i: (mask >> (i - 1)) % 2 = 1), lambda i: team[i]) AS part, won FROM g, m),
n AS (SELECT part, count(*) AS games, count(*) FILTER (WHERE won) AS wins FROM c GROUP BY part HAVING count(*) >= 5),
v AS (SELECT map_from_entries(list((champion_idx, champion))) AS names FROM champion_vocab)
SELECT array_to_string(part, '-') AS combination, list_transform(part, lambda i: names[i]) AS champions,
       CAST(len(part) AS INTEGER) AS size, games, wins, wins / games AS win_rate
FROM n, v
"""

# Every two team-games with four champions in common.
CHAMPION_SWAPS_SQL = f"""
WITH {_TEAM_GAMES},
f AS (
  SELECT id, won, list_filter(team, lambda c: c <> fifth) AS four, v.champion
  FROM (SELECT *, unnest(team) AS fifth FROM g) JOIN champion_vocab v ON v.champion_idx = fifth)
SELECT a.champion AS champion_a, b.champion AS champion_b, count(*) AS pairs,
       count(*) FILTER (WHERE a.won AND NOT b.won) AS a_better, count(*) FILTER (WHERE b.won AND NOT a.won) AS b_better,
       (count(*) FILTER (WHERE a.won AND NOT b.won) - count(*) FILTER (WHERE b.won AND NOT a.won)) / count(*) AS edge
FROM f a JOIN f b ON a.four = b.four AND a.champion < b.champion
GROUP BY a.champion, b.champion
"""
