"""Names the licence notices in texts with a positional index of rare words.

The index holds passages of common licences and short tell-tale phrases. Each of their
words has a posting list of its places in them; how rare a word is comes from its
document frequency over the whole corpus. A text is looked up by its rarest licence
words only, down to the rarest word of each passage's key phrase, so no key phrase
can be missed. Every hit votes for a passage at a relative position. A passage counts
where enough votes agree and its key phrase stands in the text, word for word.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import codes
from draftwise.llm.license_texts import PHRASES, TEMPLATES
from draftwise.session import ship_package
from draftwise.sources.tables import read_table

#: A passage counts when this share of its looked-up words, by weight, stands in place.
AGREEMENT = 0.7
#: Words of a passage that are looked up, the rarest first; more if its key phrase has none of them.
LOOKED_UP = 6


def _codes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return codes.words(data, np.array([0, len(data)]), codes.PUNCTUATION, lower=True).codes


def lower_words(column: pa.Array) -> Iterator[tuple[int, int, codes.Units]]:
    for first, end, data, offsets in codes.text_blocks(column):
        yield first, end, codes.words(data, offsets, codes.PUNCTUATION, lower=True)


@dataclass
class Found:
    """Passages found in a block of texts: passage, text, first word of the key phrase, share of agreeing words."""

    passage: np.ndarray
    row: np.ndarray
    word: np.ndarray
    share: np.ndarray


class Index:
    """Postings of the rarest words of all passages.

    ``passages`` are (label, words, key phrase); ``weights`` tell how rare each word is.
    The first ``phrases`` passages are their own key phrase and looked up by one word.
    """

    def __init__(self, passages: list[tuple[str, np.ndarray, np.ndarray]], phrases: int, weights: dict[int, float]):
        self.labels = [label for label, _, _ in passages]
        self.key_length = np.array([len(key) for _, _, key in passages], np.int64)
        self.keys = np.zeros((len(passages), max(self.key_length, default=0)), np.uint64)
        self.key_place = np.zeros(len(passages), np.int64)
        self.wanted = np.zeros(len(passages))
        postings = []
        for number, (_, words, key) in enumerate(passages):
            self.keys[number, : len(key)] = key
            self.key_place[number] = next(i for i in range(len(words)) if np.array_equal(words[i : i + len(key)], key))
            rare = sorted(set(words.tolist()), key=lambda c: (-weights[c], c))
            needed = 1 + min(rare.index(c) for c in key.tolist())
            looked_up = set(rare[: needed if number < phrases else max(needed, LOOKED_UP)])
            for place, code in enumerate(words.tolist()):
                if code in looked_up:
                    postings.append((code, number, place))
                    self.wanted[number] += weights[code]
        postings.sort()
        self.codes, self.first = np.unique(np.array([p[0] for p in postings], np.uint64), return_index=True)
        self.first = np.append(self.first, len(postings))
        self.passage = np.array([p[1] for p in postings], np.int64)
        self.place = np.array([p[2] for p in postings], np.int64)
        self.weight = np.array([weights[c] for c in self.codes.tolist()])

    def search(self, text: np.ndarray, rows: np.ndarray) -> Found:
        """All passages in a block of texts; text ``r`` has the words ``rows[r]`` to ``rows[r + 1]``."""
        if not len(self.codes):
            return Found(*(np.zeros(0, np.int64) for _ in range(4)))
        word = np.minimum(np.searchsorted(self.codes, text), len(self.codes) - 1)
        hits = np.flatnonzero(self.codes[word] == text)
        word = word[hits]
        # One vote per hit and posting, for where the passage would begin.
        count = self.first[word + 1] - self.first[word]
        hit = np.repeat(np.arange(len(hits)), count)
        posting = np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count) + self.first[word[hit]]
        row = np.searchsorted(rows, hits, side="right")[hit] - 1
        margin = int(self.place.max())
        span = len(text) + margin + 1
        candidate = (self.passage[posting] * len(rows) + row) * span + hits[hit] - self.place[posting] + margin
        candidate, vote = np.unique(candidate, return_inverse=True)
        votes = np.bincount(vote, self.weight[word[hit]], len(candidate))
        passage, row = np.divmod(candidate // span, len(rows))
        share = np.minimum(votes / self.wanted[passage], 1.0)
        start = candidate % span - margin + self.key_place[passage]
        stands = (share >= AGREEMENT) & (start >= rows[row]) & (start + self.key_length[passage] <= rows[row + 1])
        passage, row, start, share = passage[stands], row[stands], start[stands], share[stands]
        same = np.ones(len(start), bool)
        for i in range(self.keys.shape[1]):
            here = np.minimum(start + i, len(text) - 1)
            same &= (i >= self.key_length[passage]) | (text[here] == self.keys[passage, i])
        return Found(passage[same], row[same], (start - rows[row])[same], share[same])


def build_index(
    templates: list[tuple[str, str, str]], phrases: dict[str, str], documents: int, frequency: dict[int, int]
) -> Index:
    """Weights each word by ``ln((1 + documents) / (1 + documents with it)) + 0.01``."""
    passages = [(label, _codes(phrase), _codes(phrase)) for phrase, label in phrases.items()]
    passages += [(label, _codes(words), _codes(key)) for label, words, key in templates]
    every = {c for _, words, _ in passages for c in words.tolist()}
    weights = {c: math.log((1 + documents) / (1 + frequency.get(c, 0))) + 0.01 for c in every}
    return Index(passages, len(phrases), weights)


def _scanner(index: Index, phrases: int):
    def run(batches):
        for batch in batches:
            for first, end, units in lower_words(batch.column(1)):
                found, n = index.search(units.codes, units.rows), end - first
                base = found.passage < phrases
                counts = np.bincount(found.row[base], minlength=n)
                low, high = np.full(n, len(units.codes)), np.full(n, -1)
                np.minimum.at(low, found.row[base], found.word[base])
                np.maximum.at(high, found.row[base], found.word[base])
                scores = np.zeros(n)
                np.maximum.at(scores, found.row, found.share)
                base_labels, labels = defaultdict(set), defaultdict(set)
                for row, passage in zip(found.row.tolist(), found.passage.tolist(), strict=True):
                    labels[row].add(index.labels[passage])
                    if passage < phrases:
                        base_labels[row].add(index.labels[passage])
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, n),
                        pa.array(np.diff(units.rows).astype(np.int64)),
                        pa.array(counts.astype(np.int64)),
                        pa.array(low, pa.int64(), mask=counts == 0),
                        pa.array(high, pa.int64(), mask=counts == 0),
                        pa.array([sorted(base_labels.get(r, ())) for r in range(n)], pa.list_(pa.string())),
                        pa.array([sorted(labels.get(r, ())) for r in range(n)], pa.list_(pa.string())),
                        pa.array(scores),
                    ],
                    names=["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
                )

    return run


def _frequencies(wanted: np.ndarray):
    """Documents that hold each wanted word, and documents in all (code 0), per batch."""

    def run(batches):
        seen: Counter = Counter()
        for batch in batches:
            seen[0] += batch.num_rows
            for _, end, units in lower_words(batch.column(0)):
                at = np.minimum(np.searchsorted(wanted, units.codes), len(wanted) - 1)
                hits = np.flatnonzero(wanted[at] == units.codes)
                row = np.searchsorted(units.rows, hits, side="right") - 1
                pairs = np.unique(row * len(wanted) + at[hits])
                for word, n in enumerate(np.bincount(pairs % len(wanted), minlength=len(wanted)).tolist()):
                    if n:
                        seen[int(codes.signed(wanted)[word])] += n
        yield pa.record_batch([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], names=["code", "n"])

    return run


def scan_licenses(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: list[tuple[str, str, str]] | None = None,
    phrases: dict[str, str] | None = None,
) -> DataFrame:
    """Licence labels of every document.

    Returns ``id_col, n_words, n_base, first_word, last_word, base_labels,
    labels, score``. Words are runs of letters, digits and non-ASCII
    characters, with A-Z in lower case. ``n_base`` counts the places of
    ``phrases`` (places may overlap), ``first_word`` and ``last_word`` are
    their smallest and largest start. ``labels`` adds what the templates find;
    ``score`` is the best label's share of agreeing words, 1 for a phrase and 0
    for none. Each of ``templates`` is a label, a passage and the key phrase in it
    that must be there. A null or empty text has no words and no labels. The word
    frequencies cover the whole table; only as many numbers as the templates
    and phrases have words reach the driver.
    """
    templates = TEMPLATES if templates is None else templates
    phrases = PHRASES if phrases is None else phrases
    ship_package(documents.sparkSession)
    frequency: dict[int, int] = {}
    if templates or phrases:
        wanted = np.unique(np.concatenate([_codes(words) for words in [*phrases, *(t[1] for t in templates)]]))
        counted = documents.select(text_col).mapInArrow(_frequencies(wanted), "code bigint, n bigint")
        frequency = {r["code"] % (1 << 64): r["n"] for r in counted.groupBy("code").agg(F.sum("n").alias("n")).collect()}
    index = build_index(templates, phrases, frequency.get(0, 0), frequency)
    rows = documents.select(F.col(id_col).alias("id"), text_col)
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        _scanner(index, len(phrases)),
        f"id {id_type}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        "base_labels array<string>, labels array<string>, score double",
    ).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices of every document, labels joined by commas."""
    out = scan_licenses(read_table(spark, sf_dir, "documents"))
    return out.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
