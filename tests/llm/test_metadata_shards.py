"""Shards by metadata: sizes, slots, copies, and the cut against a plain search. All texts are made up."""

from __future__ import annotations

import random
import zlib

import pytest

from draftwise.llm import metadata_shards as ms

SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars int, part int, weight string, slot int"


def table(spark, texts, source=lambda i: f"s{i % 3}"):
    rows = [(i, t, source(i), ["en", "fr", None][i % 3], len(t or ""), 1, "x", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def assigned(frame, **options):
    return {r.doc_id: r for r in ms.assign_shards(frame, **options).collect()}


def sizes(rows, shards):
    out = [0] * shards
    for r in rows.values():
        out[r.shard] += r.size
    return out


@pytest.mark.parametrize("shards", [1, 2, 3, 8, 11])
def test_sizes_are_nearly_equal_and_slots_have_no_gaps(spark, shards):
    rng = random.Random(shards)
    texts = [None, "", "é", *("w" * rng.randrange(1, 400) for _ in range(2000))]
    rows = assigned(table(spark, texts), shards=shards)
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        assert (rows[i].size, rows[i].text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    got = sizes(rows, shards)
    assert max(got) - min(got) <= 2 * 400 * shards.bit_length()
    for shard in range(shards):
        slots = sorted(r.slot for r in rows.values() if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_cut_is_the_weighted_median_of_the_widest_dimension(spark):
    rng = random.Random(1)
    texts = ["w" * int(10 ** rng.uniform(0, 3.5)) for _ in range(500)]
    rows = assigned(table(spark, texts, source=lambda i: "one"), shards=2, dimensions=("source", "n_chars"))
    low = max(len(texts[i]) for i, r in rows.items() if r.shard == 0)
    assert low <= min(len(texts[i]) for i, r in rows.items() if r.shard == 1)
    half, running, best = sum(r.size for r in rows.values()) / 2, 0, float("inf")
    for size in sorted(r.size for r in rows.values()):
        running += size
        best = min(best, abs(running - half))
    assert abs(sizes(rows, 2)[0] - half) == best


def test_copies_stay_together_unless_they_outweigh_a_shard(spark):
    rng = random.Random(2)
    few = ["copy of a passage"] * 20
    texts = [*few, *("w" * rng.randrange(1, 90) for _ in range(1500)), *["hot " * 20] * 1500]
    rows = assigned(table(spark, texts, source=lambda i: "a" if i < 20 or i >= 1520 else f"s{i % 5}"), dimensions=("source", "n_chars"))
    assert len({rows[i].shard for i in range(20)}) <= 2
    assert len({rows[i].shard for i in range(1520, 3020)}) >= 5
    got = sizes(rows, 8)
    assert max(got) - min(got) <= 600


def test_target_size_sets_the_number_of_shards(spark):
    rows = assigned(table(spark, ["w" * 99] * 100), shards=None, target_bytes=1000)
    assert sorted({r.shard for r in rows.values()}) == list(range(10))
    assert set(sizes(rows, 10)) == {1000}


def test_fewer_documents_than_shards_and_no_documents(spark):
    frame = table(spark, ["a", "b"])
    assert len({r.shard for r in assigned(frame).values()}) == 2
    assert assigned(frame.limit(0)) == {}


def test_written_shards_hold_their_documents(spark, tmp_path):
    frame = table(spark, [f"text {i}" for i in range(50)]).drop("slot")
    shards = ms.assign_shards(frame, shards=4)
    ms.write_shards(frame, shards, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.count() == 50 and set(back.columns) == {*frame.columns, "shard", "slot"}
