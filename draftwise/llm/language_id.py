"""Finds the language of web pages by weighing several kinds of evidence.

For every language the posterior is the product of
- how likely the visible text is, by three-byte groups counted per language in
  texts of known language;
- how often pages in that language declare the language this page declares;
- how common the language is on the page's host. Small hosts lean on their address
  suffix (``.de``, ``.org``), and suffixes on the whole crawl.

The last two are learned from the pages themselves by grouped aggregation of
what the texts say. A page's own text is left out of its host's counts.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import codes
from draftwise.session import scratch_path, ship_package
from draftwise.sources.tables import read_table

GROUPS = 4096
#: Text evidence counts like this many independent groups at most: neighbouring groups overlap.
EFFECTIVE_GROUPS = 50.0
#: Pages' worth of the wider prior that a host or suffix starts with.
PRIOR_PAGES = 5.0
MAX_LANGUAGES = 1000


def _groups(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed three-byte groups of each text and the edges between texts."""
    text = codes._LOWER[data].astype(np.uint32)
    if len(text) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    mixed = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(2654435761)
    inside = np.ones(len(text), bool)
    for back in (1, 2):
        inside[np.maximum(offsets[1:] - back, 0)[np.diff(offsets) >= back]] = False
    kept = np.concatenate([[0], np.cumsum(inside)])
    return (mixed >> 20).astype(np.int64)[inside[:-2]], kept[offsets]


def _count(batches):
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(GROUPS, np.int64))
    for batch in batches:
        for first, end, data, offsets in codes.text_blocks(batch.column(1)):
            groups, edges = _groups(data, offsets)
            language = np.array(batch.column(0).slice(first, end - first).to_pylist())
            own = np.repeat(language, np.diff(edges))
            for name in np.unique(language):
                totals[str(name)] += np.bincount(groups[own == name], minlength=GROUPS)
    rows = [(name, i, int(n)) for name, counts in totals.items() for i, n in enumerate(counts) if n]
    names, places, numbers = zip(*rows, strict=True) if rows else ((), (), ())
    yield pa.record_batch(
        [pa.array(names, pa.string()), pa.array(places, pa.int32()), pa.array(numbers, pa.int64())], names=["lang", "place", "n"]
    )


def learn_languages(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Language names and the log probability of each three-byte group, from all texts of known language."""
    ship_package(texts.sparkSession)
    known = texts.where(F.col(lang_col).isNotNull()).select(F.lower(lang_col).alias("lang"), text_col)
    counted = known.mapInArrow(_count, "lang string, place int, n bigint").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    rows = counted.limit(MAX_LANGUAGES * GROUPS + 1).toPandas()
    names = sorted(rows["lang"].unique())
    if not names:
        raise ValueError("no text of known language to learn from")
    if len(names) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    table = np.full((len(names), GROUPS), 0.5)
    np.add.at(table, (np.searchsorted(names, rows["lang"]), rows["place"].to_numpy()), rows["n"].to_numpy())
    return names, np.log(table / table.sum(1, keepdims=True))


def visible_text(html: Column) -> Column:
    """What stands between the tags; scripts, styles and comments are left out, up to the end of the page if unclosed."""
    hidden = r"(?is)<(script|style)\b[^>]*>.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^>]*>"
    return F.trim(F.regexp_replace(F.coalesce(html, F.lit("")), hidden, " "))


def declared_language(html: Column) -> Column:
    """The two or three letters of ``<html lang=...>``, lower case; empty if there are none.

    The tag may stand anywhere in the page, but not in a comment, script or style.
    """
    markup = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<(script|style)\b[^>]*>.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)", " ")
    return F.lower(F.regexp_extract(markup, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))


def _text_evidence(table: np.ndarray):
    def run(batches):
        for batch in batches:
            for first, end, data, offsets in codes.text_blocks(batch.column(1)):
                groups, edges = _groups(data, offsets)
                n = np.diff(edges)
                weight = EFFECTIVE_GROUPS / np.maximum(n, EFFECTIVE_GROUPS)
                fit = np.empty((end - first, len(table)))
                for i, row in enumerate(table):
                    sums = np.concatenate([[0.0], np.cumsum(row[groups])])
                    fit[:, i] = (sums[edges[1:]] - sums[edges[:-1]]) * weight
                yield pa.record_batch([batch.column(0).slice(first, end - first), _lists(fit - fit.max(1, keepdims=True))], names=["row", "fit"])

    return run


def _lists(matrix: np.ndarray) -> pa.Array:
    edges = pa.array((np.arange(len(matrix) + 1) * matrix.shape[1]).astype(np.int32))
    return pa.ListArray.from_arrays(edges, pa.array(matrix.ravel()))


def _share(logs: Column) -> Column:
    """Probabilities from logs that have any common offset."""
    top = F.array_max(logs)
    odds = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))


def _totals(names: list[str], shares: str = "share") -> list[Column]:
    return [F.sum(F.col(shares)[i]).alias(f"n{i}") for i in range(len(names))]


def _numbers(names: list[str]) -> Column:
    return F.array(*(F.col(f"n{i}") for i in range(len(names))))


def _smoothed(counts: Column, wider: Column) -> Column:
    """``counts`` as shares, starting from ``PRIOR_PAGES`` pages spread like ``wider``."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, wider, lambda n, p: (F.greatest(n, F.lit(0.0)) + PRIOR_PAGES * p) / (total + PRIOR_PAGES))


def identify_languages(
    pages: DataFrame,
    names: list[str],
    table: np.ndarray,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """``id_col, lang, confidence, text_lang, declared, host`` for every page.

    ``names`` and ``table`` come from ``learn_languages``. ``text_lang`` is what the
    text alone says. A page without text, declaration or address (nulls
    included) gets the most common language, with low confidence. Equal posteriors go to the
    first name.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host = host_of(F.col(url_col))
    about = F.struct(
        F.col(id_col).alias("id"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"),
        declared_language(F.col(html_col)).alias("declared"),
    )
    rows = pages.select(about.alias("row"), visible_text(F.col(html_col)).alias("text"))
    found = rows.mapInArrow(_text_evidence(table), f"row {rows.schema['row'].dataType.simpleString()}, fit array<double>")
    folder = scratch_path(spark, "languages")
    found.select("row.*", "fit", _share(F.col("fit")).alias("share")).write.parquet(folder)
    seen = spark.read.parquet(folder)

    even = F.array(*[F.lit(1 / len(names))] * len(names))
    everywhere = seen.agg(*_totals(names)).select(_smoothed(F.coalesce(_numbers(names), even), even).alias("common"))
    suffixes = (
        seen.groupBy("suffix").agg(*_totals(names)).withColumn("common", everywhere.scalar())
        .select("suffix", "common", _smoothed(_numbers(names), F.col("common")).alias("wider"))
    )
    hosts = seen.groupBy("host", "suffix").agg(*_totals(names)).select("host", "suffix", _numbers(names).alias("counts"))
    hosts = hosts.join(suffixes, "suffix").select("host", "counts", "wider")
    # How often a page in each language declares this one.
    declares = seen.groupBy("declared").agg(*_totals(names)).select("declared", _numbers(names).alias("says"))
    totals = seen.agg(*_totals(names)).select(_numbers(names).alias("of"))
    declares = declares.withColumn("of", totals.scalar()).select(
        "declared", F.zip_with("says", "of", lambda n, t: F.log((n + 0.5) / (t + 1.0))).alias("declares")
    )
    prior = _smoothed(F.zip_with("counts", "share", lambda n, own: n - own), F.col("wider"))
    evidence = F.zip_with(F.zip_with("fit", "declares", lambda a, b: a + b), prior, lambda a, p: a + F.log(p))
    known = F.array(*(F.lit(n) for n in names))
    return (
        seen.join(hosts, "host")
        .join(declares, "declared")
        .withColumn("posterior", _share(evidence))
        .select(
            F.col("id").alias(id_col),
            F.element_at(known, F.array_position("posterior", F.array_max("posterior")).cast("int")).alias("lang"),
            F.array_max("posterior").alias("confidence"),
            F.element_at(known, F.array_position("share", F.array_max("share")).cast("int")).alias("text_lang"),
            "declared",
            "host",
        )
    )


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every web page, learned from the documents of known language."""
    names, table = learn_languages(read_table(spark, sf_dir, "documents"))
    return identify_languages(read_table(spark, sf_dir, "pages"), names, table)
