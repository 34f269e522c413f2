"""Removes passages of 50 or more words that an earlier document already has.

Seed and extend: documents are joined on winnowed seeds, each match is extended
word by word to both sides, and matches that reach the wanted length are cut
from the later document. See ``repeats`` for how common seeds are handled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import codes
from draftwise.llm.repeats import Passage, repeated_spans
from draftwise.llm.suffixes import common
from draftwise.sources.tables import read_table

WINDOW_WORDS = 50
SEED_WORDS = 12


def white_space_words(data, offsets) -> codes.Units:
    return codes.words(data, offsets, codes.WHITE_SPACE)


def extend(passage: Passage, members: list[dict]) -> list[tuple[int, list[tuple[int, int]]]]:
    """Extends every match to both sides of the seed that ``members`` share.

    Returns ``(context, [(first, last window)])``: windows that also stand in a
    member with a smaller id.
    """
    members = sorted(members, key=lambda m: m["id"])
    split = [m["body"].split() for m in members]
    right = [w[m["lead"] :] for w, m in zip(split, members, strict=True)]
    left = [w[: m["lead"]][::-1] for w, m in zip(split, members, strict=True)]
    out = []
    for i, later in enumerate(members):
        found = set()
        for j in range(i):
            if members[j]["id"] == later["id"]:
                break
            low = later["lead"] - common(left[i], left[j])
            high = later["lead"] + common(right[i], right[j]) - passage.window
            if low <= high:
                found.add((low, high))
        out.append((later["context"], sorted(found)))
    return out


def covered(spans: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Merges overlapping ``low``/``high`` spans and clips them to ``length``."""
    out: list[list[int]] = []
    for low, high in sorted((s["low"], min(s["high"], length)) for s in spans or ()):
        if low >= high:
            continue
        if out and low <= out[-1][1]:
            out[-1][1] = max(out[-1][1], high)
        else:
            out.append([low, high])
    return [(a, b) for a, b in out]


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
            gone = covered(spans.as_py(), len(words)) if spans.is_valid else []
            total.append(len(words))
            removed.append(sum(b - a for a, b in gone))
            for a, b in reversed(gone):
                del words[a:b]
            kept.append(b" ".join(words))
        yield pa.record_batch(
            [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=["id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS, seed: int = SEED_WORDS
) -> DataFrame:
    """``id_col, n_words, n_removed, kept_text`` for every document.

    A word goes if it lies in ``window`` consecutive words that also start in a
    document with a smaller id. Windows are judged on the texts as given, so
    the result doesn't depend on the order of removal. Kept words are joined by
    single spaces. A null text has no words and gives an empty kept text;
    shorter texts than the window stay whole, as do documents with a null id.
    Other columns are not read.
    """
    passage = Passage(window, seed, True, white_space_words, extend)
    found = repeated_spans(documents, id_col, F.col(text_col), passage)
    id_type = found.schema["id"].dataType.simpleString()
    out = found.mapInArrow(_cut_words, f"id {id_type}, n_words bigint, n_removed bigint, kept_text string")
    return out.withColumnRenamed("id", id_col)


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and the digest of the kept text of every document."""
    out = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
