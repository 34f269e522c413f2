"""What ladder players pick: against the professionals' picks, and as substitutes for each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.operators.encode import in_vocabulary, normalize_aliases
from draftwise.operators.ladder import latest_rows
from draftwise.operators.picks import picked_champions
from draftwise.plans.stats import LATEST_LADDER, PICKED_SQL, patch_order
from draftwise.sources.tables import read_table


def ladder_vs_pro_picks(spark: SparkSession, root: str) -> DataFrame:
    """Each champion's ladder pick and win rates beside its professional pick rate, per patch.

    A ladder game has no patch of its own: it gets the one that professionals had started
    last by then. The list of patches is short, so every row looks its patch up in one array.
    """
    raw, ladder = read_table(spark, root, "pro_player_rows"), read_table(spark, root, "ladder_player_rows")
    vocab, aliases = read_table(spark, root, "champion_vocab"), read_table(spark, root, "champion_aliases")

    games = raw.groupBy("gameid").agg(F.max("patch").alias("patch"), F.min("date").alias("date"))
    games = games.where(F.col("patch").isNotNull())
    patches = games.groupBy("patch").agg(F.min("date").alias("start"), F.count(F.lit(1)).alias("pro_total"))
    by_start = F.struct("start", patch_order(F.col("patch")).alias("number"), "patch")
    starts = patches.agg(F.collect_list(by_start)).scalar()
    begun = F.filter("starts", lambda p: p["start"] <= F.col("gameCreation"))

    rows = latest_rows(ladder.select("matchID", "participantId", "champion", "result", "gameCreation", "ingested_at"))
    rows = rows.withColumn("starts", starts).withColumn("patch", F.array_max(begun)["patch"]).drop("starts")
    rows = rows.where(F.col("patch").isNotNull())
    ladder_totals = rows.groupBy("patch").agg(F.countDistinct("matchID").alias("ladder_total"))
    on_ladder = (
        in_vocabulary(normalize_aliases(rows, aliases), vocab)
        .groupBy("patch", "champion")
        .agg(F.countDistinct("matchID").alias("ladder_games"), F.avg(F.col("result").cast("int")).alias("ladder_win_rate"))
    )
    by_pros = picked_champions(raw, vocab).join(games, "gameid").groupBy("patch", "champion")
    both = on_ladder.join(by_pros.agg(F.count(F.lit(1)).alias("pro_games")), ["patch", "champion"], "full_outer")
    both = both.join(ladder_totals, "patch", "left").join(patches, "patch").na.fill(0, ["ladder_games", "pro_games"])
    return both.select(
        "patch",
        "champion",
        "ladder_games",
        "pro_games",
        F.coalesce(F.col("ladder_games") / F.col("ladder_total"), F.lit(0.0)).alias("ladder_pick_rate"),
        (F.col("pro_games") / F.col("pro_total")).alias("pro_pick_rate"),
        "ladder_win_rate",
    )


def substitute_champions(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """For each champion, the champions that its ladder players also play, most similar first.

    Similarity is the share of players of either champion who play both. A player's
    champions are gathered as a set, so neither a busy player nor a popular champion makes
    a group larger than the vocabulary.
    """
    ladder = read_table(spark, root, "ladder_player_rows")
    rows = latest_rows(ladder.select("matchID", "participantId", "region", "summonerName", "champion", "ingested_at"))
    rows = rows.where(F.col("summonerName").isNotNull()).select("region", "summonerName", "champion")
    named = normalize_aliases(rows, read_table(spark, root, "champion_aliases"))
    played = in_vocabulary(named, read_table(spark, root, "champion_vocab"))
    pools = played.groupBy("region", "summonerName").agg(F.collect_set("champion").alias("pool"))
    pairs = (
        pools.select("pool", F.explode("pool").alias("champion"))
        .select("champion", F.explode("pool").alias("substitute"))
        .groupBy("champion", "substitute")
        .agg(F.count(F.lit(1)).alias("shared_players"))
    )
    # A champion paired with itself has the number of its players.
    players = F.when(F.col("champion") == F.col("substitute"), F.col("shared_players"))
    either = (
        F.max(players).over(Window.partitionBy("champion"))
        + F.max(players).over(Window.partitionBy("substitute"))
        - F.col("shared_players")
    )
    similar = pairs.withColumn("similarity", F.col("shared_players") / either)
    similar = similar.where(F.col("champion") != F.col("substitute"))
    rank = F.row_number().over(Window.partitionBy("champion").orderBy(F.desc("similarity"), "substitute"))
    return similar.select("champion", rank.alias("rank"), "substitute", "shared_players", "similarity").where(
        F.col("rank") <= top
    )


# ---------------------------------------------------------------- the same results as plain SQL (DuckDB dialect)

_IN_VOCAB = "IN (SELECT champion FROM champion_vocab)"

# Ladder and professional picks per patch and champion.
LADDER_VS_PRO_SQL = f"""
WITH g AS (
  SELECT gameid, max(patch) AS patch, min(date) AS date FROM pro_player_rows
  WHERE gameid IS NOT NULL GROUP BY gameid HAVING max(patch) IS NOT NULL),
p AS (SELECT patch, min(date) AS start, count(*) AS n FROM g GROUP BY patch),
l AS (
  SELECT l.matchID, l.champion, l.result, p.patch
  FROM {LATEST_LADDER} l JOIN p ON p.start <= l.gameCreation
  QUALIFY row_number() OVER (
    PARTITION BY l.matchID, l.participantId
    ORDER BY p.start DESC, CAST(split_part(p.patch, '.', 1) AS INTEGER) DESC, CAST(split_part(p.patch, '.', 2) AS INTEGER) DESC
  ) = 1),
ln AS (SELECT patch, count(DISTINCT matchID) AS n FROM l GROUP BY patch),
lc AS (
  SELECT l.patch, coalesce(a.champion, l.champion) AS champion, count(DISTINCT l.matchID) AS games,
         avg(CAST(l.result AS INTEGER)) AS win_rate
  FROM l LEFT JOIN champion_aliases a ON l.champion = a.alias
  WHERE coalesce(a.champion, l.champion) {_IN_VOCAB} GROUP BY ALL),
pc AS (SELECT g.patch, k.champion, count(*) AS games FROM {PICKED_SQL} k JOIN g ON k.gameid = g.gameid GROUP BY ALL)
SELECT patch, champion, coalesce(lc.games, 0) AS ladder_games, coalesce(pc.games, 0) AS pro_games,
       coalesce(lc.games / ln.n, 0) AS ladder_pick_rate, coalesce(pc.games, 0) / p.n AS pro_pick_rate,
       lc.win_rate AS ladder_win_rate
FROM lc FULL JOIN pc USING (patch, champion) LEFT JOIN ln USING (patch) JOIN p USING (patch)
"""

# The five champions that share most players with each champion.
SUBSTITUTES_SQL = f"""
WITH u AS (
  SELECT DISTINCT coalesce(l.region, '') || chr(1) || l.summonerName AS player, coalesce(a.champion, l.champion) AS champion
  FROM {LATEST_LADDER} l LEFT JOIN champion_aliases a ON l.champion = a.alias
  WHERE l.summonerName IS NOT NULL AND coalesce(a.champion, l.champion) {_IN_VOCAB}),
n AS (SELECT champion, count(*) AS players FROM u GROUP BY champion),
s AS (
  SELECT a.champion, b.champion AS substitute, count(*) AS shared
  FROM u a JOIN u b ON a.player = b.player AND a.champion <> b.champion GROUP BY ALL),
r AS (
  SELECT s.*, shared / (n.players + m.players - shared) AS similarity
  FROM s JOIN n ON s.champion = n.champion JOIN n m ON s.substitute = m.champion)
SELECT champion, CAST(row_number() OVER (PARTITION BY champion ORDER BY similarity DESC, substitute) AS INTEGER) AS rank,
       substitute, shared AS shared_players, similarity
FROM r QUALIFY rank <= 5
"""
