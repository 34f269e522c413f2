"""Finds and removes benchmark passages in training documents.

The benchmark items become one generalised suffix automaton over words. A
document streams through it word by word; the state tells the longest run of
words up to here that some item also has. Only stretches whose short word
groups all occur in the benchmark can hold a match, so the rest of a document
is skipped by a vectorised lookup first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import codes
from draftwise.llm.license_scan import lower_words
from draftwise.session import scratch_path, ship_package
from draftwise.sources.tables import read_table

WINDOW_WORDS = 13
#: A document is contaminated when at least this share of its words is hit.
MIN_SHARE = 0.05
#: Benchmark text per automaton, which takes about a hundred times as much memory. A larger
#: benchmark is searched in several passes.
AUTOMATON_BYTES = 2_000_000
#: Benchmark passages are cut out of a text from this many words on, or all of them where they make up this share.
CUT_WORDS, CUT_SHARE = 20, 0.05
_GROUP_WORDS = 5


class SuffixAutomaton:
    """All runs of words of all items, with the items each window belongs to."""

    def __init__(self, items: Iterable[tuple[str | None, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: dict[int, set[str]] = defaultdict(set)  # of the state that holds a full window
        self.short: dict[int, list[tuple[int, str | None]]] = defaultdict(list)  # whole items under a window long
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        for name, words in items:
            state = 0
            for at, word in enumerate(words):
                state = self.next[state][word]
                if at + 1 >= window:
                    self.items[self.full(state)].add(name)
            if len(words) < window:
                self.short[state].append((len(words), name))

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly ``state``'s longest run plus ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def full(self, state: int) -> int:
        """The state of the last ``window`` words of a run that is at least as long."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Hit runs (low, high) of ``words``, possibly overlapping, and the items they come from."""
        spans, found = [], set()
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            if length >= self.window:
                found |= self.items[self.full(state)]
                spans.append((at + 1 - length, at + 1))
            up = state if self.short else 0
            while up > 0:
                for size, name in self.short.get(up, ()):
                    if size <= length:
                        found.add(name)
                        spans.append((at + 1 - size, at + 1))
                up = self.link[up]
        return spans, found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], high))
        else:
            out.append((low, high))
    return out


@lru_cache(maxsize=1)
def _prepared(items: tuple[tuple[str | None, str], ...], window: int) -> tuple[SuffixAutomaton, int, int, np.ndarray]:
    """The automaton of ``items``, their shortest match, and all their short word groups (size, codes).

    A worker keeps the last one, so the tasks that it runs one after the other share it.
    """
    groups = [units.codes for _, text in items for _, _, units in lower_words(pa.array([text]))]
    automaton = SuffixAutomaton([(name, g.tolist()) for (name, _), g in zip(items, groups, strict=True)], window)
    shortest = min([window, *(len(g) for g in groups if len(g))])
    size = min(shortest, _GROUP_WORDS)
    known = [codes.span_codes(g, s := np.arange(max(0, len(g) - size + 1)), s + size) for g in groups]
    return automaton, shortest, size, np.unique(np.concatenate([np.zeros(0, np.uint64), *known]))


def _matcher(items: tuple[tuple[str | None, str], ...], window: int):
    """Runs documents through the automaton of ``items``."""

    def run(batches):
        automaton, shortest, size, known = _prepared(items, window)
        for batch in batches:
            for first, end, units in lower_words(batch.column(1)):
                spans: list[list[tuple[int, int]]] = [[] for _ in range(end - first)]
                found: list[set[str | None]] = [set() for _ in range(end - first)]
                places = np.arange(max(0, len(units.codes) - size + 1))
                if len(places) and len(known):
                    group = codes.span_codes(units.codes, places, places + size)
                    live = known[np.minimum(np.searchsorted(known, group), len(known) - 1)] == group
                    row = np.searchsorted(units.rows, np.flatnonzero(live), side="right") - 1
                    alive = np.flatnonzero(live)
                    inside = alive + size <= units.rows[row + 1]
                    alive, row = alive[inside], row[inside]
                    new = np.ones(len(alive), bool)
                    new[1:] = (np.diff(alive) != 1) | (np.diff(row) != 0)
                    heads = np.flatnonzero(new)
                    counts = np.diff(np.append(heads, len(alive)))
                    for head, count in zip(heads[counts > shortest - size], counts[counts > shortest - size], strict=True):
                        low, r = int(alive[head]), int(row[head])
                        got, names = automaton.matches(units.codes[low : low + int(count) + size - 1].tolist())
                        base = low - int(units.rows[r])
                        spans[r] += [(base + a, base + b) for a, b in got]
                        found[r] |= names
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, end - first),
                        pa.array(np.diff(units.rows).astype(np.int64)),
                        pa.array(
                            [[{"low": a, "high": b} for a, b in _merged(s)] for s in spans],
                            pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])),
                        ),
                        pa.array([sorted(n for n in f if n is not None) for f in found], pa.list_(pa.string())),
                    ],
                    names=["row", "n_words", "hits", "items"],
                )

    return run


def find_benchmark_words(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """``row, n_words, hits, items`` for every document; ``row`` holds its columns named in ``keep``.

    ``hits`` are the merged word runs (low, high exclusive) inside any
    occurrence of a ``window``-word run of an item; an item with fewer words
    counts as a whole. ``items`` names those items (``item_id``), sorted. Words
    are runs of letters, digits and non-ASCII characters, A-Z in lower case.
    Null or empty texts have no words; items without words match nothing. The
    benchmark is measured first: beyond ``automaton_bytes`` it is split into
    parts, and the documents stream through one automaton after the other. What
    one pass finds is written before the next, so a worker holds one automaton only.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tests = benchmark.select(F.col("item_id").cast("string"), F.col("text")).where("text is not null")
    size = tests.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // automaton_bytes
    found = documents.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    for part in range(parts):
        items = tuple(tuple(r) for r in tests.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect())
        # What later parts or the caller need travels in one struct, whatever its columns are called.
        carried = ["row"] + ["text"] * (part + 1 < parts) + ["hits", "items"] * (part > 0)
        found = found.select(F.struct(*carried).alias("row"), "text")
        found = found.mapInArrow(
            _matcher(items, window),
            f"row {found.schema['row'].dataType.simpleString()}, "
            "n_words bigint, hits array<struct<low:bigint,high:bigint>>, items array<string>",
        )
        if part:
            found = found.withColumns(
                {
                    "hits": _merge_runs(F.array_sort(F.concat("hits", "row.hits"))),
                    "items": F.array_sort(F.array_distinct(F.concat("items", "row.items"))),
                }
            )
        found = found.select("n_words", "hits", "items", *(f"row.{c}" for c in carried[:2] if c in ("row", "text")))
        if part + 1 < parts:
            path = scratch_path(spark, "benchmark-words")
            found.write.parquet(path)
            found = spark.read.parquet(path)
    return found.select("row", "n_words", "hits", "items")


def _merge_runs(runs):
    """Joins overlapping or touching runs of a sorted array."""
    none = F.array().cast("array<struct<low:bigint,high:bigint>>")

    def add(done, run):
        last = F.element_at(done, -1)
        joined = F.struct(last["low"].alias("low"), F.greatest(last["high"], run["high"]).alias("high"))
        apart = (F.size(done) == 0) | (run["low"] > F.try_element_at(done, F.lit(-1))["high"])
        return F.when(apart, F.concat(done, F.array(run))).otherwise(
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
        )

    return F.aggregate(runs, none, add)


def with_coverage(found: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Adds ``n_hit`` (hit words) and ``contaminated`` (any hit, and at least ``min_share`` of all words)."""
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, r: n + r["high"] - r["low"])
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.try_divide("n_hit", "n_words") >= min_share)
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, text_col: str = "text", min_share: float = MIN_SHARE
) -> DataFrame:
    """The documents, all columns as they were, without those that the benchmark covers to ``min_share`` or more."""
    found = find_benchmark_words(documents, benchmark, text_col, documents.columns)
    return with_coverage(found, min_share).where("not coalesce(contaminated, false)").select("row.*")


def _without_words(texts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Each text without the word runs from ``low`` to ``high``, which are sorted and lie apart."""
    for text, lows, highs in texts:
        out = text.copy()
        for i in np.flatnonzero(lows.str.len().fillna(0).to_numpy()):
            for _, _, units in lower_words(pa.array([text.iloc[i]])):
                raw, kept = text.iloc[i].encode(), 0
                pieces = []
                for low, high in zip(lows.iloc[i], highs.iloc[i], strict=True):
                    pieces.append(raw[kept : units.starts[low]])
                    kept = units.ends[high - 1]
                out.iloc[i] = b"".join([*pieces, raw[kept:]]).decode()
        yield out


def cut_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    max_words: int = CUT_WORDS,
    max_share: float = CUT_SHARE,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """The documents, all rows and columns as they were, with benchmark passages cut out of their texts.

    A passage is a run of words inside occurrences of benchmark windows. It goes if it
    has ``max_words`` words or more; where all passages together make up ``max_share`` of
    the text's words or more, they all go. What stands around a passage stays as it is,
    and so do null texts.
    """
    found = find_benchmark_words(documents, benchmark, text_col, documents.columns, automaton_bytes=automaton_bytes)
    found = with_coverage(found, max_share)
    cut = F.filter("hits", lambda r: F.col("contaminated") | (r["high"] - r["low"] >= max_words))
    without = F.pandas_udf(_without_words, "string")
    found = found.select("row", cut.alias("cut"))
    text = F.col("row").getField(text_col)
    return found.select(
        *(
            (without(text, "cut.low", "cut.high") if c == text_col else F.col("row").getField(c)).alias(c)
            for c in documents.columns
        )
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document the benchmark has too, and which items."""
    found = find_benchmark_words(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return with_coverage(found).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )
