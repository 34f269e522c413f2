"""Finds every long passage that also stands elsewhere in a corpus, exactly.

1. Seeds. Each window of the wanted length picks one short span inside it by
   content alone (winnowing), so equal windows pick equal seeds. Neighbouring
   windows mostly share a seed; together they are a stretch.
2. Seeds that occur once are dropped. What is left is grouped by seed and by
   the fingerprint of the whole stretch: equal stretches are repeats as they
   stand, and thousands of copies shrink to one row with a count.
3. Stretches that share a seed but differ around it are fetched as text, one
   per distinct stretch, and compared outwards from the seed.
4. A seed with very many different surroundings is settled window by window
   with a count per window fingerprint, which Spark combines map-side, so no
   group has to fit into one task.

No step pairs up the members of a group across tasks, and no seed is skipped
however common it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftwise.llm import codes
from draftwise.session import scratch_path, ship_package

#: Different surroundings of one seed that are compared in one task.
CROWD = 16
_CONTEXT_BASE = 0xC2B2AE3D27D4EB4F
_WINDOW_BASE = 0xFF51AFD7ED558CCD

STRETCH = "seed bigint, context bigint, start int, count int, lead int"


@dataclass(frozen=True)
class Passage:
    """What counts as a repeat.

    ``window`` units (words or bytes) in a row; ``gram`` units make a seed.
    With ``earlier`` a window counts only if it also stands in a document with
    a smaller id; without, any other place counts, the same document included.
    ``compare`` settles a group of stretches around one seed. Texts are read ``block_bytes`` at a time;
    a unit takes about a hundred bytes of memory, so bytes need smaller blocks than words.
    """

    window: int
    gram: int
    earlier: bool
    units: Callable[[np.ndarray, np.ndarray], codes.Units]
    compare: Callable[[Passage, list[dict]], list[tuple[int, list[tuple[int, int]]]]]
    block_bytes: int = codes.BLOCK_BYTES


def _seeds(passage: Passage) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for first, _, data, offsets in codes.text_blocks(batch.column(1), passage.block_bytes):
                units = passage.units(data, offsets)
                row, start, count, seed, code = codes.winnow(units, passage.window, passage.gram)
                context = codes.span_codes(units.codes, start, start + count + passage.window - 1, _CONTEXT_BASE)
                yield pa.record_batch(
                    [
                        ids.take(pa.array(row + first)),
                        pa.array(codes.signed(code)),
                        pa.array(codes.signed(context)),
                        pa.array((start - units.rows[row]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array((seed - start).astype(np.int32)),
                    ],
                    names=["id", "seed", "context", "start", "count", "lead"],
                )

    return run


def _bodies(passage: Passage) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts the wanted stretches out of their texts."""

    def run(batches):
        for batch in batches:
            wanted = batch.column(2)
            for first, end, data, offsets in codes.text_blocks(batch.column(1), passage.block_bytes):
                units = passage.units(data, offsets)
                part = wanted.slice(first, end - first)
                asked = part.flatten()
                row = np.repeat(np.arange(end - first), np.diff(part.offsets.to_numpy()))
                begin = units.rows[row] + asked.field("start").to_numpy()
                last = begin + asked.field("count").to_numpy() + passage.window - 2
                if not (fits := last < units.rows[row + 1]).all():  # another text under the same id
                    row, begin, last, asked = row[fits], begin[fits], last[fits], asked.filter(pa.array(fits))
                raw = data.tobytes()
                body = [raw[a:b] for a, b in zip(units.starts[begin].tolist(), units.ends[last].tolist(), strict=True)]
                fields = ["seed", "context", "count", "lead", "copies", "crowded"]
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(row + first)), *(asked.field(f) for f in fields), pa.array(body, pa.binary())],
                    names=["id", *fields, "body"],
                )

    return run


def _compared(passage: Passage) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in batches:
            out = []
            for seed, members in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                out += [
                    {"seed": seed, "context": context, "windows": [{"low": a, "high": b} for a, b in found]}
                    for context, found in passage.compare(passage, members.as_py())
                    if found
                ]
            yield pa.RecordBatch.from_pylist(out, schema=_FOUND)

    return run


_FOUND = pa.schema(
    [
        ("seed", pa.int64()),
        ("context", pa.int64()),
        ("windows", pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))),
    ]
)


def _single_windows(passage: Passage) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every window of the given stretches with its fingerprint."""

    def run(batches):
        for batch in batches:
            for first, end, data, offsets in codes.text_blocks(batch.column(3), passage.block_bytes):
                units = passage.units(data, offsets)
                counts = np.diff(units.rows) - passage.window + 1
                row = np.repeat(np.arange(end - first), counts)
                at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                begin = units.rows[row] + at
                digest = codes.span_codes(units.codes, begin, begin + passage.window, _WINDOW_BASE)
                rows = pa.array(row + first)
                yield pa.record_batch(
                    [
                        *(batch.column(i).take(rows) for i in (0, 1, 2, 4)),
                        pa.array(at.astype(np.int32)),
                        pa.array(codes.signed(digest)),
                    ],
                    names=["id", "seed", "context", "copies", "low", "digest"],
                )

    return run


def repeated_spans(documents: DataFrame, id_col: str, text: Column, passage: Passage) -> DataFrame:
    """``id, text, spans``: every document with its repeated unit ranges.

    ``spans`` is an array of ``(low, high)`` unit numbers, high exclusive,
    possibly overlapping and in no order; null where nothing repeats.
    Documents with a null id are compared with nothing. Rows that share an id
    are taken for copies of one document.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_col).alias("id"), text.alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    seeds = texts.where("id is not null").mapInArrow(_seeds(passage), f"id {id_type}, {STRETCH}")

    # Most seeds stand in one place only and are dropped here.
    if passage.earlier:
        shared = seeds.groupBy("seed").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    else:
        shared = seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    folder = scratch_path(spark, "repeats")
    seeds.join(shared.select("seed"), "seed", "left_semi").write.parquet(folder)
    hits = spark.read.parquet(folder)

    contexts = hits.groupBy("seed", "context").agg(
        F.min(F.struct("id", "start", "count", "lead")).alias("at"), F.count(F.lit(1)).alias("copies")
    )
    crowds = contexts.groupBy("seed").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    unlike = contexts.join(crowds, "seed").select(
        "at.id",
        F.struct(
            "seed", "context", "at.start", "at.count", "at.lead", "copies", (F.col("kinds") > CROWD).alias("crowded")
        ).alias("one"),
    )
    bodies = (
        texts.join(unlike.groupBy("id").agg(F.collect_list("one").alias("wanted")), "id")
        .select("id", "text", "wanted")
        .mapInArrow(
            _bodies(passage),
            f"id {id_type}, seed bigint, context bigint, count int, lead int, copies bigint, crowded boolean, body binary",
        )
    )
    few = (
        bodies.where("not crowded")
        .groupBy("seed")
        .agg(F.collect_list(F.struct("id", "context", "count", "lead", "copies", "body")).alias("members"))
        .mapInArrow(_compared(passage), "seed bigint, context bigint, windows array<struct<low:int,high:int>>")
    )
    single = (
        bodies.where("crowded")
        .select("id", "seed", "context", "body", "copies")
        .mapInArrow(
            _single_windows(passage), f"id {id_type}, seed bigint, context bigint, copies bigint, low int, digest bigint"
        )
    )
    known = single.groupBy("seed", "digest").agg(F.min("id").alias("first"), F.sum("copies").alias("places"))
    again = F.col("first") < F.col("id") if passage.earlier else F.col("places") > 1
    many = (
        single.join(known, ["seed", "digest"])
        .where(again)
        .groupBy("seed", "context")
        .agg(F.collect_list(F.struct("low", F.col("low").alias("high"))).alias("windows"))
    )

    spans = (
        hits.join(contexts.select("seed", "context", "at.id", "copies").withColumnRenamed("id", "first"), ["seed", "context"])
        .join(few.unionByName(many), ["seed", "context"], "left")
        .select(
            "id",
            F.when(
                F.col("first") < F.col("id") if passage.earlier else F.col("copies") > 1,
                F.array(F.struct(F.col("start").alias("low"), (F.col("start") + F.col("count") + passage.window - 1).alias("high"))),
            )
            .otherwise(
                F.transform(
                    "windows",
                    lambda w: F.struct(
                        (F.col("start") + w["low"]).alias("low"),
                        (F.col("start") + w["high"] + passage.window).alias("high"),
                    ),
                )
            )
            .alias("spans"),
        )
        .where("spans is not null")
        .groupBy("id")
        .agg(F.flatten(F.collect_list("spans")).alias("spans"))
    )
    return texts.join(spans, "id", "left").select("id", "text", "spans")
