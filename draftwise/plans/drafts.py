"""Advice for drafts in progress, and how such advice would have done in past drafts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.operators.models import MAX_VOCAB, collect_bounded, embedding_matrix
from draftwise.operators.picks import game_bans
from draftwise.plans.datasets import PRO_MATCHES_SQL, pro_matches
from draftwise.session import ship_package
from draftwise.sources.tables import read_table

TEAM_SIZE = 5
ADVISED = 5
_LISTS = ("blue_picks", "red_picks", "bans")
#: Drafts scored at a time; each takes a few numbers per champion.
_BLOCK = 1024


def _encoder(names: dict[str, int]):
    """``mapInArrow`` function: the three lists as vocabulary indices, and why a draft is refused (null: it is not)."""
    known, indices = pa.array(list(names)), np.array([*names.values(), -1], np.int32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, counts, lists = batch.num_rows, [], []
            unknown = np.zeros(rows, bool)
            for column in batch.columns[1:]:
                row = pc.list_parent_indices(column).to_numpy()
                flat = column.flatten()
                named = flat.is_valid().to_numpy(zero_copy_only=False)
                place = pc.fill_null(pc.index_in(flat, known), -1).to_numpy(zero_copy_only=False)
                row, champion = row[named], indices[place][named]
                unknown[row[champion < 0]] = True
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]).astype(np.int32)
                lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(champion)))
                table = np.zeros((rows, len(indices)), np.int16)  # the last column takes unknown names
                np.add.at(table, (row, champion), 1)
                counts.append(table)
            blue, red, bans = (c[:, :-1] for c in counts)
            reasons = {
                "unknown champion": unknown,
                "more than five picks": np.maximum(counts[0].sum(1), counts[1].sum(1)) > TEAM_SIZE,
                "champion picked twice": (blue + red > 1).any(1),
                "champion picked and banned": ((blue + red > 0) & (bans > 0)).any(1),
            }
            problem = np.select(list(reasons.values()), list(reasons), "")
            yield pa.record_batch([batch.column(0), *lists, pa.array([p or None for p in problem.tolist()], pa.string())], names=["draft_id", *_LISTS, "problem"])

    return run


def encoded_drafts(drafts: DataFrame, vocab: DataFrame, aliases: DataFrame) -> DataFrame:
    """Drafts with their champions as indices and a ``problem``, null if the draft can be advised.

    An alias stands for its champion; other names must be in the vocabulary exactly. Null lists are empty and null entries
    are ignored. Refused are drafts with an unknown name, more than five picks on a side, a champion picked
    twice, or one both picked and banned; a draft with several problems names the first of these.
    """
    ship_package(drafts.sparkSession)
    index = {r.champion: int(r.champion_idx) for r in collect_bounded(vocab.select("champion_idx", "champion"), MAX_VOCAB, "the vocabulary")}
    other = collect_bounded(aliases.select("alias", "champion"), MAX_VOCAB, "the aliases")
    names = index | {r.alias: index.get(r.champion, -1) for r in other}
    lists = [F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in _LISTS]
    kind = drafts.schema["draft_id"].dataType.simpleString()
    columns = ", ".join(f"{c} array<int>" for c in _LISTS)
    return drafts.select("draft_id", *lists).mapInArrow(_encoder(names), f"draft_id {kind}, {columns}, problem string")


def _members(column: pa.Array, champions: int) -> np.ndarray:
    table = np.zeros((len(column), champions))
    table[pc.list_parent_indices(column).to_numpy(), column.flatten().to_numpy()] = 1
    return table


def best_picks(own: np.ndarray, other: np.ndarray, free: np.ndarray, vectors: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """The ``n`` best next picks of one side in many drafts: champion, value and the opponent's reply (-1: none).

    ``own`` and ``other`` mark the teams' champions and ``free`` those left, one row per draft. A pick adds twice
    its product with the team's sum to the team's score. So only the opponent's two best replies matter:
    the second one counts where the first is the very champion that was picked.
    """
    own_sum, other_sum = own @ vectors, other @ vectors
    squares = (vectors**2).sum(1)
    score = (own_sum**2).sum(1) - own @ squares
    other_score = (other_sum**2).sum(1) - other @ squares
    gains = np.where(free, 2 * own_sum @ vectors.T, -np.inf)
    replies = np.where(free & (other.sum(1) < TEAM_SIZE)[:, None], 2 * other_sum @ vectors.T, -np.inf)
    rows = np.arange(len(own))
    first = replies.argmax(1)
    first_gain = replies[rows, first]
    replies[rows, first] = -np.inf
    second = replies.argmax(1)
    second_gain = replies[rows, second]
    taken = np.arange(len(vectors)) == first[:, None]
    reply = np.where(taken, second[:, None], first[:, None])
    reply_gain = np.where(taken, second_gain[:, None], first_gain[:, None])
    none = np.isneginf(reply_gain)
    value = score[:, None] + gains - other_score[:, None] - np.where(none, 0, reply_gain)
    best = np.argsort(-value, axis=1, kind="stable")[:, :n]  # equal values go by index
    at = rows[:, None]
    return best, value[at, best], np.where(none, -1, reply)[at, best]


def _adviser(vectors: np.ndarray, listed: np.ndarray, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, _BLOCK):
                batch = whole.slice(first, _BLOCK)
                blue, red, bans = (_members(c, len(vectors)) for c in batch.columns[1:4])
                free = listed & (blue + red + bans == 0)
                for side, own, other in (("Blue", blue, red), ("Red", red, blue)):
                    champion, value, reply = best_picks(own, other, free, vectors, n)
                    row, rank = np.nonzero(np.isfinite(value) & (own.sum(1) < TEAM_SIZE)[:, None])
                    columns = [
                        batch.column(0).take(pa.array(row)), pa.array([side] * len(row), pa.string()), pa.array((rank + 1).astype(np.int32)),
                        pa.array(champion[row, rank].astype(np.int32)), pa.array(value[row, rank]), pa.array(reply[row, rank].astype(np.int32)),
                    ]
                    yield pa.record_batch(columns, names=["draft_id", "side", "rank", "champion", "value", "reply"])

    return run


def advise(drafts: DataFrame, vocab: DataFrame, aliases: DataFrame, vectors: DataFrame, n: int = ADVISED) -> DataFrame:
    """The ``n`` best next picks for each side of every draft that still has one to make.

    ``value`` is the own team's synergy score after the pick, minus the opponent's after its best reply to it.
    ``drafts`` has ``draft_id`` and the lists ``blue_picks``, ``red_picks`` and ``bans``, in any order.
    """
    encoded = encoded_drafts(drafts, vocab, aliases).where("problem is null").drop("problem")
    names = vocab.select(F.col("champion_idx").cast("int").alias("idx"), "champion")
    known = [r.idx for r in collect_bounded(names, MAX_VOCAB, "the vocabulary")]
    matrix = embedding_matrix(vectors, "synergy")
    padded = np.zeros((max([len(matrix) - 1, *known]) + 1, matrix.shape[1]))
    padded[: len(matrix)] = matrix
    listed = np.isin(np.arange(len(padded)), known)
    kind = drafts.schema["draft_id"].dataType.simpleString()
    found = encoded.mapInArrow(_adviser(padded, listed, n), f"draft_id {kind}, side string, rank int, champion int, value double, reply int")
    picked, replied = names.toDF("champion", "pick_name"), names.toDF("reply", "reply_name")
    return found.join(picked, "champion").join(replied, "reply", "left").select(
        "draft_id", "side", "rank", F.col("pick_name").alias("champion"), "value", F.col("reply_name").alias("reply")
    )


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def draft_advice(spark: SparkSession, root: str) -> DataFrame:
    """Advice on every draft in progress that can be advised."""
    return advise(*_tables(spark, root, "open_drafts", "champion_vocab", "champion_aliases", "model_vectors"))


def refused_drafts(spark: SparkSession, root: str) -> DataFrame:
    """Drafts that get no advice, each with the reason."""
    encoded = encoded_drafts(*_tables(spark, root, "open_drafts", "champion_vocab", "champion_aliases"))
    return encoded.where("problem is not null").select("draft_id", "problem")


def last_pick_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How often Red won by the rank that its last pick had among all champions it could have picked.

    Red's fifth pick closes a draft, so everything else is known by then. Rank 1 is the pick that adds most to
    the synergy of Red's other four. Only games whose last pick is on record are counted.
    """
    raw, vocab, turns, vectors = _tables(spark, root, "pro_player_rows", "champion_vocab", "pro_drafts", "model_vectors")
    index = vocab.select(F.col("champion_idx").cast("int").alias("idx"), "champion")
    last = turns.where("side = 'Red' and pick5 is not null").select("gameid", F.col("pick5").alias("champion")).distinct()
    last = last.join(index, "champion").select("gameid", F.col("idx").alias("pick"))
    banned = game_bans(raw, vocab).join(index, "champion").groupBy("gameid").agg(F.collect_set("idx").alias("bans"))
    both = F.concat("Blue_champions", "Red_champions")
    whole = (F.size("Blue_champions") == TEAM_SIZE) & (F.size("Red_champions") == TEAM_SIZE) & (F.size(F.array_distinct(both)) == 2 * TEAM_SIZE)
    games = pro_matches(spark, root).where(whole).join(last, "gameid").where(F.array_contains("Red_champions", F.col("pick")))
    games = games.join(banned, "gameid", "left")
    out = F.array_union(both, F.coalesce("bans", F.array().cast("array<int>")))
    matrix = embedding_matrix(vectors, "synergy")
    known = np.array(sorted(r.idx for r in collect_bounded(index, MAX_VOCAB, "the vocabulary")))

    @F.pandas_udf("int")
    def rank(red: pd.Series, pick: pd.Series, gone: pd.Series) -> pd.Series:
        if not len(red):
            return pd.Series([], dtype="int32")
        chosen = pick.to_numpy()
        rest = matrix[np.stack(red.to_numpy())].sum(1) - matrix[chosen]
        gains = 2 * rest @ matrix.T
        own = gains[np.arange(len(chosen)), chosen]
        free = np.zeros(gains.shape, bool)
        free[:, known] = True
        free[np.repeat(np.arange(len(gone)), gone.str.len()), np.concatenate(gone.to_numpy())] = False
        return pd.Series(1 + ((gains > own[:, None]) & free).sum(1), dtype="int32")

    ranked = games.select(rank("Red_champions", "pick", out).alias("advice_rank"), (F.col("result_binary") == 0).cast("bigint").alias("won"))
    counts = ranked.groupBy("advice_rank").agg(F.count(F.lit(1)).alias("games"), F.sum("won").alias("wins"))
    return counts.withColumn("win_rate", F.col("wins") / F.col("games"))


# The last-pick backtest as plain SQL (DuckDB dialect).
LAST_PICK_BACKTEST_SQL = f"""
WITH v AS (SELECT champion_idx AS idx, vector FROM model_vectors WHERE model = 'synergy'),
b AS (
  SELECT DISTINCT gameid, champion_idx AS idx
  FROM (SELECT gameid, unnest([ban1, ban2, ban3, ban4, ban5]) AS champion FROM pro_player_rows) JOIN champion_vocab USING (champion)),
d AS (
  SELECT DISTINCT gameid, champion_idx AS pick
  FROM pro_drafts JOIN champion_vocab ON pick5 = champion WHERE side = 'Red'),
m AS (
  SELECT row_number() OVER () AS id, m.*, pick FROM ({PRO_MATCHES_SQL}) m JOIN d USING (gameid)
  WHERE len(Blue_champions) = 5 AND len(Red_champions) = 5
    AND list_unique(Blue_champions || Red_champions) = 10 AND list_contains(Red_champions, pick)),
g AS (
  SELECT m.id, m.gameid, m.pick, m.result_binary, c.idx,
         (SELECT sum(list_dot_product(c.vector, o.vector)) FROM v o WHERE list_contains(m.Red_champions, o.idx) AND o.idx <> m.pick) AS gain
  FROM m, v c
  WHERE c.idx = m.pick OR NOT list_contains(m.Blue_champions || m.Red_champions, c.idx)
    AND NOT EXISTS (FROM b WHERE b.gameid = m.gameid AND b.idx = c.idx)),
r AS (
  SELECT id, any_value(result_binary) AS lost, 1 + count(*) FILTER (WHERE gain > own) AS advice_rank
  FROM (SELECT *, max(CASE WHEN idx = pick THEN gain END) OVER (PARTITION BY id) AS own FROM g) GROUP BY id)
SELECT CAST(advice_rank AS INTEGER) AS advice_rank, count(*) AS games, count(*) FILTER (WHERE lost = 0) AS wins,
       count(*) FILTER (WHERE lost = 0) / count(*) AS win_rate
FROM r GROUP BY advice_rank
"""
