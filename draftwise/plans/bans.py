"""What bans are worth: teams' win rates by who banned a champion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.operators.encode import in_vocabulary
from draftwise.operators.picks import BAN_COLUMNS
from draftwise.plans.advice import side_teams
from draftwise.plans.datasets import PRO_MATCHES_SQL, pro_matches
from draftwise.sources.tables import read_table


def ban_impact(spark: SparkSession, root: str) -> DataFrame:
    """Each team's games and wins when a champion is banned by it, by its opponent or by neither.

    A game in which both sides ban the champion counts for both. Rows without
    a team name cover all teams. Games without a ban are a team's total less its
    games with one, so no row is made for a champion that a game leaves alone.
    """
    raw, vocab = read_table(spark, root, "pro_player_rows"), read_table(spark, root, "champion_vocab")
    matches = pro_matches(spark, root).select("gameid", "result_binary").join(side_teams(raw), "gameid")
    banned = raw.select("gameid", "side", F.explode(F.array(*BAN_COLUMNS)).alias("champion"))
    banned = in_vocabulary(banned.where(F.col("side").isin("Blue", "Red")), vocab)
    banned = banned.groupBy("gameid", "champion").agg(
        F.max(F.col("side") == "Blue").alias("by_blue"), F.max(F.col("side") == "Red").alias("by_red")
    )

    def view(team: str, own, other, won: int):
        won = (F.col("result_binary") == won).cast("long")
        return F.struct(F.col(team).alias("teamname"), own.alias("own"), other.alias("other"), won.alias("won"))

    blue, red = F.col("by_blue"), F.col("by_red")
    seen = matches.join(banned, "gameid").select(
        "champion", F.inline(F.array(view("blue_team", blue, red, 1), view("red_team", red, blue, 0)))
    )
    with_ban = seen.groupBy("teamname", "champion").agg(
        *[F.sum(F.col(by).cast("long")).alias(f"{by}_games") for by in ("own", "other")],
        *[F.sum(F.when(F.col(by), F.col("won")).otherwise(0)).alias(f"{by}_wins") for by in ("own", "other")],
        F.count(F.lit(1)).alias("games"),
        F.sum("won").alias("wins"),
    )

    def count(banned_by: str, games, wins):
        return F.struct(F.lit(banned_by).alias("banned_by"), games.alias("games"), wins.alias("wins"))

    counts = with_ban.select("teamname", "champion", F.inline(F.array(
        count("team", F.col("own_games"), F.col("own_wins")),
        count("opponent", F.col("other_games"), F.col("other_wins")),
        count("none", -F.col("games"), -F.col("wins")),
    )))
    nobody = F.lit(False)
    played = matches.select(F.inline(F.array(view("blue_team", nobody, nobody, 1), view("red_team", nobody, nobody, 0))))
    totals = played.groupBy("teamname").agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"))
    names = vocab.agg(F.collect_set("champion").alias("names")).scalar()
    totals = totals.withColumn("champion", F.explode(names)).withColumn("banned_by", F.lit("none"))
    each_and_all = F.explode(F.array_distinct(F.array(F.col("teamname"), F.lit(None).cast("string"))))
    summed = (
        counts.unionByName(totals)
        .select(each_and_all.alias("teamname"), "champion", "banned_by", "games", "wins")
        .groupBy("teamname", "champion", "banned_by")
        .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
    )
    return summed.where(F.col("games") > 0).withColumn("win_rate", F.col("wins") / F.col("games"))


# The same result by looking at every team, game and champion (DuckDB dialect).
BAN_IMPACT_SQL = f"""
WITH m AS (SELECT gameid, result_binary FROM ({PRO_MATCHES_SQL})),
t AS (SELECT gameid, side, max(teamname) AS teamname FROM pro_player_rows WHERE side IN ('Blue', 'Red') GROUP BY ALL),
b AS (SELECT DISTINCT gameid, side, unnest([ban1, ban2, ban3, ban4, ban5]) AS champion FROM pro_player_rows),
v AS (
  SELECT t.teamname, v.champion, (m.result_binary = 1) = (t.side = 'Blue') AS won, o.side IS NOT NULL AS own, x.side IS NOT NULL AS other
  FROM m JOIN t USING (gameid) CROSS JOIN champion_vocab v
  LEFT JOIN b o ON o.gameid = t.gameid AND o.side = t.side AND o.champion = v.champion
  LEFT JOIN b x ON x.gameid = t.gameid AND x.side = CASE t.side WHEN 'Blue' THEN 'Red' ELSE 'Blue' END AND x.champion = v.champion),
k AS (
  SELECT *, 'team' AS banned_by FROM v WHERE own
  UNION ALL SELECT *, 'opponent' FROM v WHERE other
  UNION ALL SELECT *, 'none' FROM v WHERE NOT own AND NOT other),
a AS (SELECT * FROM k WHERE teamname IS NOT NULL UNION ALL SELECT * REPLACE (NULL AS teamname) FROM k)
SELECT teamname, champion, banned_by, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE won) / count(*) AS win_rate
FROM a GROUP BY teamname, champion, banned_by
"""
