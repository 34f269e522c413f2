"""Removes every byte run of 400 or more that stands more than once in a corpus.

A sparse suffix array, ordered deep and shallow: suffixes are sampled by
content, Spark brings those with the same first 200 bytes together, and each
group is put in order by multikey quicksort for a few bytes and by blind tries
beyond. Neighbours in that order share the longest prefixes, so a walk outward
from a suffix meets its repeats first. See ``repeats`` for the sampling and
for suffixes with very many neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import codes
from draftwise.llm.repeats import Passage, repeated_spans
from draftwise.llm.substring_dedup import covered
from draftwise.llm.suffixes import common, order_strings
from draftwise.sources.tables import read_table

WINDOW_BYTES = 400
SEED_BYTES = 200
BLOCK_BYTES = 1 << 17


def neighbours(passage: Passage, members: list[dict]) -> list[tuple[int, list[tuple[int, int]]]]:
    """Windows of each member that another member has too, as (context, [(first, last)]).

    All members agree on the seed's bytes; their suffixes are ordered by what
    follows it.
    """
    suffixes = [m["body"][m["lead"] + passage.gram :] for m in members]
    before = [m["body"][: m["lead"]][::-1] for m in members]
    order = order_strings(suffixes)
    shared = [common(suffixes[a], suffixes[b]) for a, b in zip(order, order[1:], strict=False)]
    out = []
    for place, i in enumerate(order):
        if members[i]["copies"] > 1:
            continue  # repeated as a whole
        found = set()
        for step in (-1, 1):
            at, after = place, len(suffixes[i])
            while 0 <= at + step < len(order):
                after = min(after, shared[min(at, at + step)])
                at += step
                high = members[i]["lead"] + passage.gram + after - passage.window
                if high < 0:
                    break  # suffixes further on share even less
                low = members[i]["lead"] - common(before[i], before[order[at]])
                if low <= high:
                    found.add((low, high))
        out.append((members[i]["context"], sorted(found)))
    return out


def _cut_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, gone, kept = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            runs = covered(spans.as_py(), len(data)) if spans.is_valid else []
            total.append(len(data))
            gone.append([{"low": a, "high": b} for a, b in runs])
            edges = [0, *(x for run in runs for x in run), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        yield pa.record_batch(
            [
                batch.column(0),
                pa.array(total, pa.int64()),
                pa.array(gone, pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))),
                pa.array(kept, pa.binary()),
            ],
            names=["id", "n_bytes", "removed", "kept"],
        )


def remove_repeated_bytes(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_BYTES, seed: int = SEED_BYTES
) -> DataFrame:
    """``id_col, n_bytes, removed, kept`` for every document.

    A byte of the UTF-8 text goes if it lies in a ``window``-byte string that
    also starts at another place, in the same document or any other. Strings
    are judged on the texts as given. ``removed`` lists the maximal removed
    runs; ``kept`` is binary, since a cut can fall inside a character. A null
    text counts as empty; documents with a null id stay whole.
    """
    passage = Passage(window, seed, False, codes.single_bytes, neighbours, BLOCK_BYTES)
    found = repeated_spans(documents, id_col, F.col(text_col), passage)
    id_type = found.schema["id"].dataType.simpleString()
    out = found.mapInArrow(_cut_bytes, f"id {id_type}, n_bytes bigint, removed array<struct<low:bigint,high:bigint>>, kept binary")
    return out.withColumnRenamed("id", id_col)


def deduplicated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte counts, removed runs and the digest of the kept bytes of every document."""
    out = remove_repeated_bytes(read_table(spark, sf_dir, "documents"))
    return out.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["high"] - r["low"]).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
