"""Order MinHash fingerprints: alike for texts that are few edits apart.

Every pair of neighbouring words is a k-mer, numbered by its occurrence in the
text. A hash deals the numbered k-mers to the components of the fingerprint,
two halves each; every half keeps its smallest one, and a component is the
hash of its two k-mers in text order. Short texts leave halves empty. These borrow
from other halves, so a component of any text with two k-mers has two
different ones. Moving text around changes the order and the
occurrence numbers, which a plain MinHash wouldn't notice.

Everything here is DataFrame functions. Documents are laid out once by ranges
of ids; all later steps work inside these ranges and need no further shuffle.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.sources.tables import read_table

COMPONENTS = 64
_POSITION_BITS = 24
#: Characters per task when k-mers are numbered.
TASK_CHARS = 3_000_000
#: Ranges of ids at most; their first ids are one array.
MAX_RANGES = 65_536
_GROUPS = 256
_RANGE_ROWS = 256


def kmers(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words; the last word stands alone."""
    words = F.split(text, " ")
    return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))


def _filled(halves: Column, count: int, last: Column) -> Column:
    """``a, b`` for each component: the k-mers of its two halves, different ones if the text has two.

    ``halves`` has ``count`` entries, null where empty. An empty half tries the others in an
    order of its own and takes the first k-mer it finds, so texts with the same
    k-mers borrow alike. ``last`` is for texts whose k-mers are all in one half.
    """
    draw = random.Random(5)
    # Exclusive or with every number below a power of two reaches every half once.
    steps = [0, *sorted(range(1, 1 << (count - 1).bit_length()), key=lambda _: draw.random())]

    def component(i: Column) -> Column:
        return F.coalesce(*(F.get(halves, (2 * i).bitwiseXOR(F.lit(step))) for step in steps))

    def other(a: Column, i: Column) -> Column:
        tried = (F.get(halves, (2 * i + 1).bitwiseXOR(F.lit(step))) for step in steps)
        return F.struct(a.alias("a"), F.coalesce(*(F.nullif(b, a) for b in tried), F.nullif(last, a)).alias("b"))

    return F.transform(F.transform(F.sequence(F.lit(0), F.lit(count // 2 - 1)), component), other)


def fingerprints(texts: DataFrame, keys: list[str], components: int = COMPONENTS) -> DataFrame:
    """``keys, fingerprint`` for every row of ``texts`` (``keys, text``), an array of ``components`` numbers.

    ``keys`` must name each text once. If ``texts`` is partitioned by some of
    them, nothing is shuffled. An empty text has one k-mer, the empty word.
    """
    at = (1 << _POSITION_BITS) - 1
    rows = texts.select(*keys, F.posexplode(kmers(F.col("text"))).alias("at", "kmer"))
    rows = rows.withColumn("own", F.xxhash64("kmer", *keys))
    same = Window.partitionBy("own", *keys, "kmer").orderBy("at")  # ``own`` first: sorting then compares one number
    numbered = rows.select(*keys, "at", F.xxhash64("kmer", F.row_number().over(same)).alias("h"))
    # Hash and place in one number, so that the smallest hash brings its place along.
    packed = F.col("h").bitwiseAND(F.lit(~at)).bitwiseOR(F.least("at", F.lit(at)).cast("bigint"))
    count = 2 * components
    half = F.pmod(F.shiftright("h", _POSITION_BITS), F.lit(count)).cast("int")
    chosen = (
        numbered.select(*keys, packed.alias("packed"), half.alias("half"))
        .groupBy(*keys, "half")
        .agg(F.min("packed").alias("least"), F.max("packed").alias("most"))
        .groupBy(*keys)
        .agg(F.collect_list("half").alias("half"), F.collect_list("least").alias("least"), F.max("most").alias("most"))
    )
    places = F.sequence(F.lit(0), F.lit(count - 1))
    halves = F.transform(places, lambda i: F.get("least", F.array_position("half", i).cast("int") - 1))
    pairs = chosen.select(*keys, "most", halves.alias("halves")).select(*keys, _filled(F.col("halves"), count, F.col("most")).alias("pairs"))

    def value(pair: Column, component: Column) -> Column:
        place_a, place_b = (F.coalesce(pair[c].bitwiseAND(F.lit(at)), F.lit(at + 1)) for c in ("a", "b"))
        code_a, code_b = (F.shiftright(pair[c], _POSITION_BITS) for c in ("a", "b"))
        ordered = F.when(place_a <= place_b, F.xxhash64(code_a, code_b)).otherwise(F.xxhash64(code_b, code_a))
        return F.shiftleft(component.cast("bigint"), 32).bitwiseOR(F.shiftrightunsigned(ordered, 32))

    return pairs.select(*keys, F.transform("pairs", value).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of components that two fingerprints have in common, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 10, "0")), "")


def _range_of(starts: list[int]) -> Column:
    """The number of the range that ``id`` lies in, by the sorted first ids of all ranges but the first.

    Finds the group of starts first, then the place inside it: some hundred comparisons at most.
    """
    groups = [starts[i : i + _GROUPS] for i in range(0, len(starts), _GROUPS)]
    literal = lambda values, kind: F.from_json(F.lit(json.dumps(values)), kind)
    before = F.size(F.filter(literal([g[-1] for g in groups], "array<bigint>"), lambda end: end <= F.col("id")))
    group = F.coalesce(F.get(literal(groups, "array<array<bigint>>"), before), F.array().cast("array<bigint>"))
    return (before * _GROUPS + F.size(F.filter(group, lambda start: start <= F.col("id")))).cast("int")


def in_ranges(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``part, id, guest, text``: documents by ranges of ids, each with the document that follows it.

    Documents follow each other by descending id, the first after the last. A
    range also holds the first document of the next one as a ``guest``, so a window over
    one range sees every follower.
    """
    rows = documents.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    count, size = rows.agg(F.count(F.lit(1)), F.sum(F.length("text"))).first()
    ranges = min(MAX_RANGES, 1 + count // _RANGE_ROWS)
    # Quantiles of the ids: ranges hold about as many documents each, however the ids are spread.
    shares = [i / ranges for i in range(1, ranges)]
    starts = rows.agg(F.percentile_approx("id", shares, 10 * ranges)).first()[0] if shares else []
    part = _range_of(sorted(set(starts or [])))
    heads = rows.groupBy(part.alias("part")).agg(F.max("id").alias("id"))
    down = Window.orderBy(F.desc("part"))  # at most MAX_RANGES rows
    first = F.max("id").over(Window.partitionBy(F.lit(0)))
    follow = heads.select("part", F.coalesce(F.lead("id").over(down), first).alias("id"))
    guests = rows.join(F.broadcast(follow), "id").select("part", "id", F.lit(True).alias("guest"), "text")
    own = rows.select(part.alias("part"), "id", F.lit(False).alias("guest"), "text")
    return own.unionByName(guests).repartition(max(1, -(-(size or 0) // TASK_CHARS)), "part")


def edited_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of a half-rewritten version of it.

    The edited text has the last half of the characters (rounded down)
    replaced by the first as many, or all, of the next document by descending
    id; the last one takes them from the first. Returns ``id_col, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``; the last two
    compare the text with its edited version and with the next document. Ids
    are whole numbers. A null text counts as empty; rows with a null id
    have no place in the order and are left out. Rows that share an id count as copies.
    """
    turn = Window.partitionBy("part").orderBy("guest", F.desc("id"))
    half = F.floor(F.length("text") / 2).cast("int")
    laid = in_ranges(documents, id_col, text_col)
    both = laid.select(
        "part",
        "id",
        "guest",
        "text",
        F.concat(F.expr("left(text, char_length(text) - int(char_length(text) div 2))"), F.substring(F.lead("text").over(turn), F.lit(1), half)).alias("edited"),
    )
    versions = both.select("part", "id", "guest", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    versions = versions.where("text is not null")  # a guest has no edited version
    found = fingerprints(versions, ["part", "id", "guest", "version"])
    pair = found.groupBy("part", "id", "guest").agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited_fingerprint"),
    )
    sizes = both.select("part", "id", "guest", F.length("text").cast("bigint").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    return (
        pair.join(sizes, ["part", "id", "guest"])
        .withColumn("following", F.lead("fingerprint").over(turn))
        .where("not guest")
        .select(
            F.col("id").alias(id_col),
            "n_chars",
            "edited_sha256",
            as_text(F.col("fingerprint")).alias("fingerprint"),
            as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("following")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document, and how far they follow an edit of half the text."""
    return edited_fingerprints(read_table(spark, sf_dir, "documents"))
