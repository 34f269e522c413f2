"""Corpus operators on small made-up texts against brute force, with odd rows.

All texts are random syllables invented for the tests.
"""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from draftwise.llm import (
    decontaminate,
    language_id,
    license_scan,
    mixing,
    near_duplicates,
    order_minhash,
    quality_ranking,
    repeats,
    substring_dedup,
    suffix_dedup,
    token_files,
)
from draftwise.llm.suffixes import order_strings
from draftwise.session import scratch_path

# Columns that clash with names the operators use themselves.
SCHEMA = "doc_id bigint, text string, source string, row int, id string, hits int, key string"


def _words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = [_words(rng, rng.randrange(1, 200)) for _ in range(60)]
    passage = _words(rng, 70)
    out = base + base[:5] * 3 + [f"{_words(rng, 9)} {passage}\n{_words(rng, 9)}" for _ in range(25)]
    for text in base[10:20]:  # near copies
        words = text.split()
        words[len(words) // 2] = "changed"
        out.append(" ".join(words))
    return [*out, None, "", "  \n ", "é", "ab " * 700, _words(rng, 30_000), passage]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, [None, "a", "b", "c"][i % 4], 1, "x", 2, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("crowd", [1, 16])
def test_repeated_passages(documents, texts, empty, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)  # 1 settles every group by window counts
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(documents).collect()}
    first, split = {}, [(t or "").split() for t in texts]
    for i, words in enumerate(split):
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at : at + 50]), i)
    for i, words in enumerate(split):
        keep = np.ones(len(words), bool)
        for at in range(len(words) - 49):
            if first[tuple(words[at : at + 50])] < i:
                keep[at : at + 50] = False
        assert (got[i].n_words, got[i].n_removed) == (len(words), (~keep).sum())
        assert got[i].kept_text == " ".join(w for w, k in zip(words, keep, strict=True) if k)
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("crowd", [1, 16])
def test_repeated_bytes(documents, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_bytes(documents).collect()}
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 400] for b in data for i in range(len(b) - 399))
    for i, b in enumerate(data):
        keep = np.ones(len(b), bool)
        for at in range(len(b) - 399):
            if seen[b[at : at + 400]] > 1:
                keep[at : at + 400] = False
        assert got[i].kept == bytes(np.frombuffer(b, np.uint8)[keep])
        assert sum(r.high - r.low for r in got[i].removed) == (~keep).sum()


def test_strings_with_long_common_prefixes_are_ordered():
    rng = random.Random(1)
    strings = [b"a" * rng.randrange(0, 60) + bytes(rng.choices(b"ab", k=rng.randrange(4))) for _ in range(300)]
    assert [strings[i] for i in order_strings(strings)] == sorted(strings)


def test_near_duplicates(documents, texts, empty, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 3)  # groups are verified block by block
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(documents).collect()}
    split = [tuple((t or "").split()) for t in texts]
    sets = {w: {w[i : i + 5] for i in range(max(1, len(w) - 4))} for w in split if w}
    near = {a: {b for b in sets if b != a and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    for i, words in enumerate(split):
        group, todo = {words}, [words] if words else []
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        assert got[i].n_links == len(near.get(words, ()))
        assert got[i].class_id == (min(j for j, w in enumerate(split) if w in group) if words else i)
    assert near_duplicates.near_duplicate_classes(empty).count() == 0
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns and kept.count() == len({r.class_id for r in got.values()})


@pytest.mark.parametrize("crowd", [8192, 3])
def test_near_duplicates_at_the_threshold(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD_TEXTS", crowd)
    rng = random.Random(1)
    rows = []
    for i in range(0, 10_000, 2):
        words = _words(rng, 22, 10**6)
        rows += [(i, words), (i + 1, f"{words.rsplit(' ', 2)[0]} other {i}")]  # 16 of 20 shingles in common
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert [r.doc_id for r in got if r.class_id != r.doc_id - r.doc_id % 2] == []


def test_prefixes_get_shorter_only_where_links_are_missing(spark):
    close, distant = (spark.createDataFrame([(a,)] * 100, "alike double") for a in (0.95, 0.8))
    recall = near_duplicates.expected_recall
    assert recall(close, 0.8, 3, 4) > near_duplicates.TARGET_RECALL > recall(distant, 0.8, 3, 4)
    assert recall(distant, 0.8, 3, 3) > near_duplicates.TARGET_RECALL
    assert recall(close.unionByName(distant), 0.8, 3, 4) < near_duplicates.TARGET_RECALL
    assert recall(close.limit(0), 0.8, 3, 4) == 0


def test_texts_meet_past_unlike_ones():
    sketches = np.random.default_rng(2).integers(0, 256, (40, 64), np.uint8)
    sketches[31, :50] = sketches[3, :50]
    names = [bytes([i]) for i in range(40)]
    columns = [pa.array([7] * 40), pa.array(names, pa.binary()), pa.array([s.tobytes() for s in sketches], pa.binary())]
    batch = pa.record_batch(columns, names=["meeting", "text_key", "sketch"])
    found = near_duplicates._meetings(0.5)([batch.slice(0, 10), batch.slice(10, 15), batch.slice(25)])
    assert [tuple(r.values()) for b in found for r in b.to_pylist()] == [(names[3], names[31], (sketches[3] == sketches[31]).mean())]


def test_benchmark_passages(spark, documents, texts, empty):
    long, short = " ".join(texts[0].split()[:40]) + " w1 w2 w3", " ".join(texts[1].split()[:3])
    items = [("long", long), ("short", short), ("none", None), ("blank", "!"), ("again", long)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for name, text in items:
        words = tuple((text or "").replace("!", "").split())
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(words[i : i + n], set()).add(name)
    for limit in (1, 10**6):  # one automaton per part, and one for all
        found = decontaminate.with_coverage(decontaminate.find_benchmark_words(documents, benchmark, automaton_bytes=limit * 60))
        for r in found.collect():
            words, hit, names = (texts[r.row.doc_id] or "").split(), set(), set()
            for n in {len(w) for w in windows}:
                for i in range(len(words) - n + 1):
                    if own := windows.get(tuple(words[i : i + n])):
                        names |= own
                        hit |= set(range(i, i + n))
            assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(names))
            assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    kept = decontaminate.remove_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and 0 not in {r.doc_id for r in kept.collect()}
    assert decontaminate.remove_contaminated(empty, benchmark).count() == 0


def test_licenses(spark):
    rows = [
        (1, "Released Under the MIT-License. under the mit license"),
        (2, "This work is licensed under the GNU General Public License, version 3."),
        (3, "a general license for the public"),
        (4, None),
    ]
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 1, 5, ["mit"])
    assert (got[2].base_labels, got[2].labels, got[2].n_base) == ([], ["gpl-3"], 0)
    assert got[3].labels == [] and (got[4].n_words, got[4].score) == (0, 0.0)


def test_token_files_round_trip(spark, documents, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    manifest = token_files.write_token_files(documents, scratch_path(spark, "t"), path, sequence_tokens=64)
    got = {r.id: r for r in token_files.read_token_files(manifest).collect()}
    encode, start = Tokenizer.from_file(path), 0
    for i, text in enumerate(texts):
        ids = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].start, got[i].n_tokens, zlib.crc32(got[i]["ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    reader = token_files.open_sequences(manifest.first().path)
    assert len(reader.get_batch(0).column("tokens")[0]) == 64
    assert token_files.write_token_files(empty, scratch_path(spark, "t"), path).count() == 0


def test_mix(documents, texts, empty):
    mix = mixing.Mix(documents, {None: 5, "a": 1, "b": 1, "c": 0}, shards=3)
    rows = mix.repeats(documents).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert r.size == len((texts[r.row.doc_id] or "").split()) and r.repeats * r.size <= 3 * r.size
        taken[r.row.source] += r.repeats * r.size
        target[r.row.source] = r.target
    assert all(abs(taken[s] - t) <= 0.05 * t + 20 for s, t in target.items())
    out = mix.documents(documents)
    assert out.columns == documents.columns and out.count() == sum(r.repeats for r in rows)
    assert mixing.Mix(empty).documents(empty).count() == 0
    quotas = mixing.split_quotas(np.array([1000, 10, 0, 333]), 7, 1)
    assert quotas.sum(0).tolist() == [1000, 10, 0, 333] and np.ptp(quotas.sum(1)) <= 1


def test_quality_on_held_out_texts(spark, empty):
    rng = random.Random(5)
    rows = [(i, _words(rng, 80) if i % 3 else "BUY!! NOW!! " * 30 + _words(rng, 9), int(i % 3 > 0)) for i in range(300)]
    rows += [(300, None, None), (301, "", 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    ranking = quality_ranking.learn_ranking(table.select("doc_id", "text"), table.where("doc_id < 150").drop("text"))
    got = {r.row.doc_id: r.score for r in quality_ranking.score_quality(table, ranking).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(q) for i, _, q in rows[150:300]]) > 0.97 and 0 <= got[300] <= 1
    nothing = quality_ranking.learn_ranking(empty, table.drop("text"))
    assert quality_ranking.keep_good(table, nothing).count() == len(rows)


def test_order_minhash(documents, texts, empty):
    got = {r.doc_id: r for r in order_minhash.edited_fingerprints(documents).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[0].fingerprint == got[60].fingerprint != got[1].fingerprint
    assert np.mean([r.near_edited > r.near_next for r in got.values() if 0 < r.doc_id < 60 and r.n_chars > 300]) > 0.9  # unrelated neighbours
    assert order_minhash.edited_fingerprints(empty).count() == 0


@pytest.mark.parametrize("length", [4, 50, 243, 2000])
def test_order_minhash_notices_swapped_halves(spark, length):
    rng = random.Random(length)
    rows = []
    for i in range(60):
        words = _words(rng, length, 10**6).split()
        rows += [(i, 0, " ".join(words)), (i, 1, " ".join(words[length // 2 :] + words[: length // 2]))]
    found = order_minhash.fingerprints(spark.createDataFrame(rows, "id int, version int, text string"), ["id", "version"]).collect()
    prints = {(r.id, r.version): r.fingerprint for r in found}
    assert {len(set(p)) for p in prints.values()} == {order_minhash.COMPONENTS}
    alike = [len(set(prints[i, 0]) & set(prints[i, 1])) / order_minhash.COMPONENTS for i in range(60)]
    assert np.mean(alike) < 0.58  # two places in one half of the text keep their order: half of all pairs


def test_language_evidence(spark):
    known = [("the house and the garden of the king", "en"), ("das haus und der garten des herrn", "de")] * 20
    names, table = language_id.learn_languages(spark.createDataFrame(known, "text string, lang string"))
    page = '<html lang="{}"><script>der die das und</script><p>{}</p></html>'
    rows = [(i, "http://a.example.de/x", page.format("de", "der garten und das haus")) for i in range(30)]
    rows += [(50, "http://a.example.de/y", None), (51, "http://b.example.org/", page.format("en", "the king and the house")), (52, None, "")]
    got = {r.page_id: r for r in language_id.identify_languages(spark.createDataFrame(rows, "page_id int, url string, html string"), names, table).collect()}
    assert len(got) == 33 and got[0].lang == "de" and got[51].lang == "en"
    assert got[50].lang == "de"  # nothing but its host speaks for it


def test_declared_language_after_a_long_start(spark):
    starts = ["<!-- <html lang='fr'> " + "x" * 5000 + " -->", "<script>" + "x" * 5000 + "</script>", " \n" * 2500, ""]
    pages = spark.createDataFrame([(s + "<html class='a' lang='de-AT'><p>x</p></html>",) for s in starts] + [("<p>x</p>",), (None,)], "html string")
    assert [r[0] for r in pages.select(language_id.declared_language(pages["html"])).collect()] == ["de"] * 4 + ["", ""]


@pytest.mark.parametrize("ids", ["hashed", "one far off", "close"])
def test_fingerprints_do_not_depend_on_how_ids_are_spread(spark, ids):
    rng = random.Random(8)
    keys = sorted({"hashed": lambda: [rng.randrange(-(1 << 63), 1 << 63) for _ in range(2000)], "one far off": lambda: [*range(1999), 1 << 62], "close": lambda: range(2000)}[ids]())
    texts = [_words(rng, rng.randrange(12)) for _ in keys]
    frame = spark.createDataFrame(list(zip(keys, texts, strict=True)), "doc_id bigint, text string").repartition(3)
    parts = order_minhash.in_ranges(frame, "doc_id", "text").where("not guest").groupBy("part").count().collect()
    assert len(parts) >= 7 and max(r["count"] for r in parts) <= 4 * order_minhash._RANGE_ROWS
    got = {r.doc_id: r.edited_sha256 for r in order_minhash.edited_fingerprints(frame).select("doc_id", "edited_sha256").collect()}
    for i, key in enumerate(keys):
        half = len(texts[i]) // 2
        edited = texts[i][: len(texts[i]) - half] + texts[i - 1][:half]
        assert got[key] == hashlib.sha256(edited.encode()).hexdigest()


def test_a_mix_of_a_huge_corpus_has_every_source_in_every_shard():
    shards = 10**12 * 6 // mixing.SHARD_CHARS
    dealt = mixing.split_quotas(np.full(3, mixing.BLOCKS_A_SHARD * shards), shards, 0)
    assert (dealt.sum(1) == 3 * mixing.BLOCKS_A_SHARD).all()
    assert (dealt > 0).all(1).mean() > 0.9999


def test_the_mix_takes_what_was_planned(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    sources = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source")
    rows = mixing.mixed_documents(spark, folder).join(sources, "doc_id").toPandas()
    assert (rows.taken <= 3 * rows["size"]).all()
    for _, own in rows.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= own["size"].max()


@pytest.mark.parametrize("opening", ["<!-- a ", "<script> a "])
def test_pages_full_of_unclosed_comments_take_linear_time(spark, opening):
    from time import monotonic

    from pyspark.sql import functions as F

    page = spark.createDataFrame([("seen <html lang=fr> " + opening * 40_000,)], "html string")
    begin = monotonic()
    row = page.select(language_id.visible_text(F.col("html")), language_id.declared_language(F.col("html"))).first()
    assert tuple(row) == ("seen", "fr") and monotonic() - begin < 20
