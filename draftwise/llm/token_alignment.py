"""Aligns the tokens of two tokenizers over a corpus and counts which ids go together.

Both tokenizers cut the same bytes. Where both end a token, a group ends; all
tokens of a group are linked with each other. Most groups hold one token of
each with the same bytes. Such a pair is known from the vocabularies alone, so it is
counted in a vector with one place per id. Only the other pairs are shuffled.
The counts say which id of B stands for an id of A best, for example to carry
embeddings or labels from one vocabulary to the other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import codes
from draftwise.llm.bpe import Encoder
from draftwise.session import scratch_path, ship_package
from draftwise.sources.tables import read_table

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
_SPACE = 0x20


def _byte_characters() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: visible ones as they are, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _without_ends(ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and their number per text, without the id that the encoder puts after each text."""
    keep = np.ones(len(ids), bool)
    keep[ends[1:] - 1] = False
    return ids[keep].astype(np.int64), np.diff(ends) - 1


class ByteLevelTokens:
    """Vocabulary A: ids of texts with a space before each; the strings of special tokens are plain text."""

    def __init__(self, path: str):
        self.encoder = Encoder(path)
        tokenizer = self.encoder.tokenizer
        tokenizer.encode_special_tokens = True
        byte_of = _byte_characters()
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self.bytes = [bytes(byte_of.get(c, _SPACE) for c in name) for name in names]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _without_ends(*self.encoder.encode(data, offsets, 0))


class _PieceCache(Encoder):
    """Ids of a piece vocabulary, each distinct word encoded once per worker.

    Every word comes with the white space before it, and the tokenizer puts a space before what it
    gets. So a word's own space is left to the tokenizer, and the extra one before a line end is dropped.
    """

    def __init__(self, model):
        self.model, self.space = model, model.piece_to_id("▁")
        self.dtype = np.dtype(np.uint16 if model.get_piece_size() <= 1 << 16 else np.uint32)
        self.forget()

    def _learn(self, new: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray, alone: np.ndarray) -> None:
        words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        spaced = [w[0] == _SPACE for w in words]
        got = self.model.encode([w[s:].decode() for w, s in zip(words, spaced, strict=True)], num_threads=1)
        got = [(ids or [self.space]) if s else ids[1:] for ids, s in zip(got, spaced, strict=True)]
        sizes = np.fromiter(map(len, got), np.int32, len(got))
        at = len(self.pool) + np.cumsum(sizes) - sizes
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(got), self.dtype, int(sizes.sum()))])
        place = np.searchsorted(self.codes, new)
        self.codes, self.at, self.size = (np.insert(x, place, y) for x, y in ((self.codes, new), (self.at, at), (self.size, sizes)))


class PieceTokens:
    """Vocabulary B: ids of texts before which the tokenizer itself puts a space."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [
            bytes([int(name[1:-1], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", name) else name.replace("▁", " ").encode() for name in names
        ]
        # Words can be encoded one by one if no piece goes on past the white space after a word.
        apart = not any(re.search(rb"[^ ] |.\n", raw, re.DOTALL) for raw in self.bytes)
        self.words = _PieceCache(self.model) if apart else None

    def encode(self, spaced: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that have one more space before each."""
        if self.words:
            return _without_ends(*self.words.encode(spaced, places, 0))
        raw = spaced.tobytes()
        ids = self.model.encode([raw[a + 1 : b].decode() for a, b in zip(places[:-1], places[1:], strict=True)], num_threads=1)
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int64, int(counts.sum())), counts


class Aligner:
    """Both vocabularies, with the id of B that has the same bytes for each id of A (-1: none)."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteLevelTokens(a_path), PieceTokens(b_path)
        self.lengths = [np.array([len(x) for x in side.bytes]) for side in (self.a, self.b)]
        id_of: dict[bytes, int] = {}
        for i, raw in enumerate(self.b.bytes):
            id_of[raw] = i  # a piece has a higher id than the fallback for its byte, and is what the tokenizer uses
        self.same = np.array([id_of.get(raw, -1) for raw in self.a.bytes])
        table = lambda side, end: np.array([f"{i}{end}".encode() for i in range(len(side.bytes))], object)
        self.a_names, self.b_names = [table(self.a, e) for e in ",|"], [table(self.b, e) for e in ",;"]

    def _whole(self, side: int, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which texts their tokens spell exactly."""
        table = (self.a, self.b)[side].bytes
        joined, raw = b"".join([table[i] for i in ids.tolist()]), data.tobytes()
        if joined == raw:
            return np.ones(len(counts), bool)
        ends = np.concatenate([[0], np.cumsum(self.lengths[side][ids])])[np.concatenate([[0], np.cumsum(counts)])]
        return np.array([joined[ends[i] : ends[i + 1]] == raw[offsets[i] : offsets[i + 1]] for i in range(len(counts))], bool)

    def align(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray | list]:
        """Groups and links of a block of texts, as columns with one value or one run of values per text."""
        n = len(offsets) - 1
        spaced = np.insert(data, offsets[:-1], _SPACE)
        places = offsets + np.arange(n + 1)
        a, a_counts = self.a.encode(spaced, places)
        b, b_counts = self.b.encode(spaced, places)
        fits = (np.diff(offsets) > 0) & self._whole(0, a, a_counts, spaced, places) & self._whole(1, b, b_counts, spaced, places)
        a, b = a[np.repeat(fits, a_counts)], b[np.repeat(fits, b_counts)]
        a_counts, b_counts = a_counts * fits, b_counts * fits

        a_ends, b_ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        ended = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, bool)
        ended[a_ends] = True
        common = b_ends[ended[b_ends]]
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        a_size, b_size = np.bincount(a_group, minlength=len(common)), np.bincount(b_group, minlength=len(common))
        last_a = np.cumsum(a_size)
        row = np.repeat(np.arange(n), a_counts)[last_a - 1] if len(a) else np.zeros(0, np.int64)

        pairs, times = self._links(a, b, a_group, b_group, a_size, b_size, row)
        owner, pair = np.divmod(pairs, self._pairs)
        same = self.same[pair // len(self.b.bytes)] == pair % len(self.b.bytes)
        runs = lambda of: np.concatenate([[0], np.cumsum(np.bincount(of, minlength=n))]).astype(np.int32)
        return {
            "n_a": a_counts,
            "n_b": b_counts,
            "n_groups": np.bincount(row, minlength=n),
            "n_links": np.bincount(row, a_size * b_size, minlength=n).astype(np.int64),
            "digests": self._digests(a, b, a_group, b_group, a_size, b_size, a_counts + b_counts),
            "same": (runs(owner[same]), pair[same] // len(self.b.bytes), times[same]),
            "other": (runs(owner[~same]), pair[~same], times[~same]),
        }

    @property
    def _pairs(self) -> int:
        return len(self.a.bytes) * len(self.b.bytes)

    def _links(self, a, b, a_group, b_group, a_size, b_size, row) -> tuple[np.ndarray, np.ndarray]:
        """Each text's different pairs and how often it links them."""
        width = len(self.b.bytes)
        single = (a_size == 1) & (b_size == 1)
        found = [row[single] * self._pairs + a[single[a_group]] * width + b[single[b_group]]]
        times = [np.ones(len(found[0]), np.int64)]
        # In larger groups every id of A meets every id of B; repeated ids are counted, not written out.
        a_ids, a_times = np.unique(a_group[~single[a_group]] * len(self.a.bytes) + a[~single[a_group]], return_counts=True)
        b_ids, b_times = np.unique(b_group[~single[b_group]] * width + b[~single[b_group]], return_counts=True)
        a_of, b_of = a_ids // len(self.a.bytes), b_ids // width
        first, end = np.searchsorted(b_of, a_of), np.searchsorted(b_of, a_of, side="right")
        meets = end - first
        left = np.repeat(np.arange(len(a_ids)), meets)
        right = np.arange(len(left)) - np.repeat(np.cumsum(meets) - meets - first, meets)
        found.append(row[a_of[left]] * self._pairs + a_ids[left] % len(self.a.bytes) * width + b_ids[right] % width)
        times.append(a_times[left] * b_times[right])
        pairs, inverse = np.unique(np.concatenate(found), return_inverse=True)
        return pairs, np.bincount(inverse, np.concatenate(times), minlength=len(pairs)).astype(np.int64)

    def _digests(self, a, b, a_group, b_group, a_size, b_size, counts) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
        a_through, b_through = np.cumsum(a_size), np.cumsum(b_size)
        a_last[a_through - 1], b_last[b_through - 1] = True, True
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + (b_through - b_size)[a_group]] = np.where(a_last, self.a_names[1][a], self.a_names[0][a])
        written[np.arange(len(b)) + a_through[b_group]] = np.where(b_last, self.b_names[1][b], self.b_names[0][b])
        ends = np.cumsum(counts)
        return [
            hashlib.sha256(b"".join(written[end - n : end].tolist())[:-1]).hexdigest() if n else ""
            for n, end in zip(counts.tolist(), ends.tolist(), strict=True)
        ]


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def aligner(a_path: str, b_path: str) -> Aligner:
    """The worker's aligner for two vocabulary files."""
    if (a_path, b_path) not in _ALIGNERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core per task
        _ALIGNERS[a_path, b_path] = Aligner(a_path, b_path)
    return _ALIGNERS[a_path, b_path]


_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]


def _align(a_path: str, b_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, number = aligner(a_path, b_path), TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, end, data, offsets in codes.text_blocks(batch.column(1)):
                got = tool.align(data, offsets)
                lists = [
                    pa.ListArray.from_arrays(pa.array(got[side][0]), pa.array(got[side][part].astype(kind)))
                    for side, kind in (("same", np.int32), ("other", np.int64))
                    for part, kind in ((1, kind), (2, np.int32))
                ]
                rows = pa.array(np.arange(number, number + end - first))
                number += end - first
                columns = [rows, batch.column(0).slice(first, end - first), *(pa.array(got[c].astype(np.int64)) for c in _COLUMNS), pa.array(got["digests"], pa.string()), *lists]
                yield pa.record_batch(columns, names=["row", "id", *_COLUMNS, "groups_sha256", "same", "same_times", "other", "other_times"])

    return run


def align_tokens(documents: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenizes every text twice and writes its groups and links to the shared folder.

    One row per text: a row number, ``id``, counts of tokens, groups and links, a digest of the groups, and
    its different linked pairs with how often it has them. ``same`` holds ids of A linked with the id of
    B that has the same bytes; ``other`` holds all other pairs, written as ``a * |B| + b``.
    Null and empty texts, and texts that either tokenizer changes, have no tokens.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    figures = ", ".join(f"{c} bigint" for c in _COLUMNS)
    path = scratch_path(spark, "aligned")
    rows.mapInArrow(
        _align(a_path, b_path),
        f"row bigint, id {kind}, {figures}, groups_sha256 string, same array<int>, same_times array<int>, other array<bigint>, other_times array<int>",
    ).write.parquet(path)
    return spark.read.parquet(path)


def _count_ids(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        met = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(met), pa.array(counts[met])], names=["a", "documents"])

    return run


def pair_counts(aligned: DataFrame, a_path: str, b_path: str) -> tuple[DataFrame, DataFrame]:
    """In how many documents ids are linked: ``a, documents`` for pairs with the same bytes, ``pair, documents`` for others.

    The first has at most one row per id of A, summed in one vector per task.
    """
    tool = aligner(a_path, b_path)
    same = aligned.select("same").mapInArrow(_count_ids(len(tool.a.bytes)), "a bigint, documents bigint")
    other = aligned.select(F.explode("other").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    return same.groupBy("a").agg(F.sum("documents").alias("documents")), other


def _weigh_same(counts: np.ndarray, best: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, times = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            edges = batch.column(1).value_lengths().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), edges)
            total = np.zeros(batch.num_rows, np.int64)
            np.add.at(total, row, times * counts[ids])
            top = np.bincount(row, times * best[ids], minlength=batch.num_rows).astype(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(top), pa.array(total)], names=["row", "n_best", "count_sum"])

    return run


def weigh_links(aligned: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """``row, n_best, count_sum``: each text's links to the partner most usual for their id of A, and the sum of its links' counts.

    Counts of pairs with the same bytes are a vector as long as vocabulary A, which every task
    gets. The other pairs of each text are joined with their counts.
    """
    tool = aligner(a_path, b_path)
    width = len(tool.b.bytes)
    same, other = pair_counts(aligned, a_path, b_path)
    path = scratch_path(aligned.sparkSession, "pairs")
    other.write.parquet(path)
    other = aligned.sparkSession.read.parquet(path).withColumn("a", F.floor(F.col("pair") / F.lit(width)))
    counts, highest = np.zeros(len(tool.a.bytes), np.int64), np.zeros(len(tool.a.bytes), np.int64)
    for table, vector in ((same, counts), (other.groupBy("a").agg(F.max("documents")), highest)):
        for a, documents in table.toLocalIterator():  # at most one row per id of A
            vector[a] = documents
    highest = np.maximum(counts, highest)

    own = aligned.select("row", "same", "same_times").mapInArrow(_weigh_same(counts, counts == highest), "row bigint, n_best bigint, count_sum bigint")
    tops = aligned.sparkSession.createDataFrame(list(enumerate(highest.tolist())), "a bigint, top bigint")
    usual = other.join(tops, "a").select("pair", "documents", (F.col("documents") == F.col("top")).alias("best"))
    links = aligned.select("row", F.explode(F.arrays_zip(F.col("other").alias("pair"), F.col("other_times").alias("times"))).alias("l"))
    met = links.select("row", "l.pair", "l.times").join(usual, "pair")
    rest = met.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
    return own.unionByName(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aligns the byte-level and the piece vocabulary over the whole ``documents`` table."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_LEVEL, PIECES)]
    aligned = align_tokens(read_table(spark, sf_dir, "documents"), *paths)
    return aligned.join(weigh_links(aligned, *paths), "row").select(
        F.col("id").alias("doc_id"), *_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )
