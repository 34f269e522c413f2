"""Alignment of two tokenizers' ids, against a plain count over every pair."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from draftwise.llm import token_alignment as ta

A_PATH, B_PATH = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (ta.BYTE_LEVEL, ta.PIECES))
# Made up for the test: scripts without spaces, white space of all kinds, and strings that look like special tokens.
TEXTS = [
    None, "", " ", "a", "the cat sat on the mat", "the cat sat on the mat", "  two  spaces  ", "line\nbreak\n\n end\t", "naïve café — déjà vu",
    "東京都は日本の首都です", "🙂🙃 <|endoftext|> <s> </s>", "▁ piece sign", "ﬁ ligature", "x" * 3000, "a b c　d", "\n", "\nfirst",
    "Unwiederbringlichkeit antidisestablishmentarianism", "1234567890 12:34 3.14159", "cat " * 500,
]


def expected(texts: dict[int, str | None]) -> dict[int, tuple]:
    a_tool, b_tool = Tokenizer.from_file(A_PATH), SentencePieceProcessor(model_file=B_PATH)
    a_tool.encode_special_tokens = True
    a_bytes, b_bytes = ta.ByteLevelTokens(A_PATH).bytes, ta.PieceTokens(B_PATH).bytes
    links, facts = {}, {}
    for key, text in texts.items():
        links[key], facts[key] = [], (0, 0, 0, "")
        if not text:
            continue
        a = a_tool.encode(" " + text, add_special_tokens=False).ids
        b = b_tool.encode(text)
        if {b"".join(a_bytes[i] for i in a), b"".join(b_bytes[i] for i in b)} != {(" " + text).encode()}:
            continue
        groups, left, right, i, j, at, bt = [], [], [], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at <= bt and i < len(a):
                left.append(a[i])
                at += len(a_bytes[a[i]])
                i += 1
            else:
                right.append(b[j])
                bt += len(b_bytes[b[j]])
                j += 1
            if at == bt:
                groups.append((left, right))
                left, right = [], []
        links[key] = [(x, y) for left, right in groups for x in left for y in right]
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        facts[key] = (len(a), len(b), len(groups), hashlib.sha256(written.encode()).hexdigest())
    counts = Counter(pair for found in links.values() for pair in set(found))
    highest: dict[int, int] = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    return {
        k: (*facts[k][:3], len(found), sum(counts[p] == highest[p[0]] for p in found), sum(counts[p] for p in found), facts[k][3])
        for k, found in links.items()
    }


def aligned(spark, frame):
    table = ta.align_tokens(frame, A_PATH, B_PATH)
    rows = table.join(ta.weigh_links(table, A_PATH, B_PATH), "row").collect()
    return {r.id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in rows}


def test_equals_a_count_over_every_pair(spark):
    texts = dict(enumerate(TEXTS))
    frame = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id bigint, text string, row string").repartition(3)
    assert aligned(spark, frame) == expected(texts)


def test_equals_a_count_over_the_corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in ta.aligned_documents(spark, folder).collect()}
    assert got == expected(texts)


def test_words_apart_equal_whole_texts():
    import numpy as np

    tool = ta.PieceTokens(B_PATH)
    for text in filter(None, TEXTS):
        raw = (" " + text).encode()
        ids, _ = tool.encode(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
        assert ids.tolist() == tool.model.encode(text), text


def test_empty_table(spark):
    assert aligned(spark, spark.createDataFrame([], "doc_id bigint, text string")) == {}


@pytest.mark.parametrize("ids", [[1, 1], [None, 7]])
def test_repeated_and_missing_ids_keep_their_rows(spark, ids):
    frame = spark.createDataFrame([(i, "the cat") for i in ids], "doc_id bigint, text string")
    table = ta.align_tokens(frame, A_PATH, B_PATH)
    rows = table.join(ta.weigh_links(table, A_PATH, B_PATH), "row").collect()
    assert sorted(r.count_sum for r in rows) == [4, 4]
