"""Licence notices and benchmark passages against plain searches. All texts are made up for the tests."""

import random
import re

import pytest

from draftwise.llm import decontaminate, license_scan
from draftwise.llm.license_texts import PHRASES, TEMPLATES

SCHEMA = "doc_id int, text string, row int, hits int, id string"


def _places(words, phrase):
    return [i for i in range(len(words) - len(phrase) + 1) if words[i : i + len(phrase)] == phrase]


def test_every_place_of_a_phrase_is_found(spark):
    rng = random.Random(4)
    vocabulary = "under the mit license apache version 2 cc by nc a".split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(120))) for _ in range(300)]
    texts += [" ".join(rng.choices(list(PHRASES), k=rng.randrange(9))) for _ in range(100)]
    texts += [None, "", "under the mit", "license " * 5000, "CC-BY\nnc", "cc by", "nc cc by", "under the mit licenseé"]
    table = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    for row in license_scan.scan_licenses(table).collect():
        words = re.findall(r"[a-z0-9é]+", (texts[row.doc_id] or "").lower())
        found = {label: _places(words, phrase.split()) for phrase, label in PHRASES.items()}
        places = sorted(p for own in found.values() for p in own)
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0], places[-1]) if places else (None, None))
        assert row.base_labels == sorted(label for label, own in found.items() if own)
        assert set(row.base_labels) <= set(row.labels) and (row.score > 0) == bool(row.labels)
    assert license_scan.scan_licenses(table.limit(0)).count() == 0


def test_notices_are_named_and_scattered_words_are_not(spark):
    rng = random.Random(5)
    filler = " ".join(f"w{rng.randrange(500)}" for _ in range(200))
    notices = [f"{filler}\n# {words.upper()}.\n{filler}" for _, words, _ in TEMPLATES]
    scattered = [" ".join(rng.sample(words.split(), len(words.split()))) for _, words, _ in TEMPLATES if len(words.split()) > 9]
    keys = [f"{filler} {key} {filler}" for _, words, key in TEMPLATES if len(key.split()) * 3 < len(words.split())]
    rows = list(enumerate([*notices, *scattered, *keys, *[filler] * 900]))
    got = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for i, (label, words, _) in enumerate(TEMPLATES):
        assert label in got[i].labels and got[i].score > 0.99, words
    assert [i for i in range(len(notices), len(notices) + len(scattered)) if got[i].labels] == []
    assert all(not got[i].labels for i in range(len(rows) - 900, len(rows)))


@pytest.mark.parametrize("automaton_bytes", [10**6, 100])
def test_benchmark_passages_are_cut_out(spark, automaton_bytes):
    item = [f"q{i}" for i in range(60)]
    benchmark = spark.createDataFrame([("a", " ".join(item)), ("b", "Is it so?"), ("c", None)], "item_id string, text string")
    filler = " ".join(f"w{i}" for i in range(1000))
    long, short = ", ".join(item[:30]), " ".join(item[:15])
    texts = {
        0: (f"{filler} ({long}) {filler}", f"{filler} () {filler}"),  # a long passage goes
        1: (f"{filler} ({short}) {filler}", f"{filler} ({short}) {filler}"),  # a short one in a long text stays
        2: (f"é {short}! w w", "é ! w w"),  # a short one that makes up much of the text goes
        3: (f"<{short} | IS IT SO | {long}>", "<>"),  # no words between: one passage
        4: (None, None),
        5: ("", ""),
        6: (" ".join(item[:12]), " ".join(item[:12])),  # shorter than a window
        7: (f"{filler} {short} {filler} {long}", f"{filler} {short} {filler} "),
    }
    table = spark.createDataFrame([(i, t, 1, 2, "x") for i, (t, _) in texts.items()], SCHEMA)
    out = decontaminate.cut_benchmark_passages(table, benchmark, automaton_bytes=automaton_bytes)
    assert out.columns == table.columns
    assert {r.doc_id: r.text for r in out.collect()} == {i: want for i, (_, want) in texts.items()}
    assert decontaminate.cut_benchmark_passages(table.limit(0), benchmark).count() == 0
