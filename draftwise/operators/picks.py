"""Pick and ban events of professional games, the inputs of every champion statistic.

A pick is a player row (participantid 1-10) with a champion and a result; rows
repeated with the same gameid and participantid are copies and count once.
Copies are equal, so ``distinct`` removes them in a hash aggregate that is
combined map-side. Names must equal a vocabulary
name exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftwise.operators.encode import encode_champions, fixed_vocabulary, in_vocabulary
from draftwise.operators.models import collect_bounded
from draftwise.session import ship_package

BAN_COLUMNS = ("ban1", "ban2", "ban3", "ban4", "ban5")


def pro_picks(raw: DataFrame, vocab: DataFrame, extra=()) -> DataFrame:
    """Distinct player picks with a vocabulary name: gameid, participantid, champion, result, ..."""
    cols = ["gameid", "participantid", "champion", "result", *extra]
    rows = raw.where(
        F.col("participantid").between(1, 10) & F.col("champion").isNotNull() & F.col("result").isNotNull()
    ).select(*cols)
    return in_vocabulary(rows.distinct(), vocab)


def picked_champions(raw: DataFrame, vocab: DataFrame) -> DataFrame:
    """Distinct (gameid, champion) pairs where a player row names the champion, with or without a result."""
    rows = raw.where(F.col("participantid").between(1, 10)).select("gameid", "champion")
    return in_vocabulary(rows.distinct(), vocab)


def team_bans(raw: DataFrame, vocab: DataFrame | None = None, extra=()) -> DataFrame:
    """One row per (gameid, side, slot, champion): a team's bans, read from its first row.

    The first row is the one with the smallest participantid; null bans are dropped.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in (*BAN_COLUMNS, *extra)]), F.col("participantid"))
    teams = raw.groupBy("gameid", "side").agg(first.alias("_t"))
    slots = F.array(*[F.struct(F.lit(k + 1).alias("slot"), F.col(f"_t.{c}").alias("champion"))
                      for k, c in enumerate(BAN_COLUMNS)])
    out = teams.select("gameid", "side", *[F.col(f"_t.{c}").alias(c) for c in extra], F.explode(slots).alias("_b"))
    out = out.select("gameid", "side", *extra, "_b.slot", "_b.champion").where(F.col("champion").isNotNull())
    return in_vocabulary(out, vocab) if vocab is not None else out


def game_bans(raw: DataFrame, vocab: DataFrame) -> DataFrame:
    """Distinct (gameid, champion) pairs where any row of the game bans the champion."""
    arr = F.array(*[F.col(c) for c in BAN_COLUMNS])
    rows = raw.select("gameid", F.explode(arr).alias("champion")).where(F.col("champion").isNotNull())
    return in_vocabulary(rows.distinct(), vocab)


def vocabulary_names(vocab: DataFrame) -> list[str]:
    """The distinct names of the vocabulary, in order."""
    return sorted(r.champion for r in collect_bounded(vocab.select("champion").distinct(), 100_000, "vocabulary"))


def _numbered(raw: DataFrame, names: DataFrame, columns) -> DataFrame:
    """Replaces the names in ``columns`` by their numbers; unknown names become null."""
    for c in columns:
        raw = encode_champions(raw, names, c, "_number").drop(c).withColumnRenamed("_number", c)
    return raw


def ban_slots(raw: DataFrame, vocab: DataFrame) -> DataFrame:
    """Team bans per (champion, slot), read as in ``team_bans``.

    A team's row holds five numbers, so that its group takes little memory and needs no sort.
    """
    names = fixed_vocabulary(raw.sparkSession, vocabulary_names(vocab))
    rows = _numbered(raw.select("gameid", "side", "participantid", *BAN_COLUMNS), names, BAN_COLUMNS)
    teams = rows.groupBy("gameid", "side").agg(*(F.min_by(c, "participantid").alias(c) for c in BAN_COLUMNS))
    slots = F.array(*(F.struct(F.lit(k).alias("slot"), F.col(c).alias("champion_idx")) for k, c in enumerate(BAN_COLUMNS, 1)))
    bans = teams.select(F.explode(slots).alias("b")).select("b.*").where("champion_idx is not null")
    counts = bans.groupBy("champion_idx", "slot").agg(F.count(F.lit(1)).alias("bans"))
    return counts.join(names, "champion_idx").select("champion", "slot", "bans")


def _count_marks(words: int):
    """Adds up, per group and champion, the games marked for a pick, a ban and either."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            groups = batch.column(0).dictionary_encode("encode")
            marks = np.stack([batch.column(i).to_numpy() for i in range(1, 2 * words + 1)], axis=1).astype("<i8")
            picks, bans = marks[:, :words], marks[:, words:]
            for code, group in enumerate(groups.dictionary.to_pylist()):
                own = groups.indices.to_numpy() == code
                bits = [np.unpackbits(np.ascontiguousarray(x[own]).view(np.uint8), axis=1, bitorder="little") for x in (picks, bans, picks | bans)]
                sums[group] = sums.get(group, 0) + np.stack([b.sum(axis=0, dtype=np.int64) for b in bits])
        for group, counts in sums.items():
            found = np.flatnonzero(counts[2])
            columns = [pa.array([group] * len(found), batch.schema.field(0).type), pa.array(found.astype(np.int32)), *(pa.array(c[found]) for c in counts)]
            yield pa.record_batch(columns, names=["group", "champion_idx", "picks", "bans", "presence"])

    return run


def presence_counts(raw: DataFrame, vocab: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Per champion: games with a pick, with a ban, and with either.

    ``groups`` (gameid and one more column) counts them per group of games. A game is one row with a
    bit per champion for its picks and one for its bans, not a row for each of them.
    """
    spark = raw.sparkSession
    ship_package(spark)
    listed = vocabulary_names(vocab)
    names, words = fixed_vocabulary(spark, listed), max(1, -(-len(listed) // 64))
    rows = _numbered(raw.select("gameid", "participantid", "champion", *BAN_COLUMNS), names, ("champion", *BAN_COLUMNS))
    rows = rows.withColumn("champion", F.when(F.col("participantid").between(1, 10), F.col("champion")))

    def mark(column: str, word: int) -> F.Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(column) % 64)
        return F.when(F.floor(F.col(column) / 64) == word, bit).otherwise(F.lit(0).cast("bigint"))

    marks = []
    for kind, columns in (("p", ["champion"]), ("b", BAN_COLUMNS)):
        for word in range(words):
            bits = mark(columns[0], word)
            for c in columns[1:]:
                bits = bits.bitwiseOR(mark(c, word))
            marks.append(F.bit_or(bits).alias(f"{kind}{word}"))
    games = rows.groupBy("gameid").agg(*marks)
    key = "group" if groups is None else next(c for c in groups.columns if c != "gameid")
    games = games.withColumn(key, F.lit("")) if groups is None else games.join(groups, "gameid")
    kind = games.schema[key].dataType.simpleString()
    parts = games.select(key, *(f"{k}{w}" for k in "pb" for w in range(words))).mapInArrow(
        _count_marks(words), f"`group` {kind}, champion_idx int, picks bigint, bans bigint, presence bigint"
    )
    sums = [F.sum(c).alias(c) for c in ("picks", "bans", "presence")]
    counts = parts.withColumnRenamed("group", key).groupBy(key, "champion_idx").agg(*sums).join(names, "champion_idx")
    return counts.select(*([] if groups is None else [key]), "champion", "picks", "bans", "presence")
