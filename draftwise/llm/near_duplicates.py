"""Joins documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Every text gets 64 MinHash values, read as 16 labels of four values. Equal
   texts are one row from here on.
2. An LSH forest: each label is a path in one of 16 prefix tries. The paths are
   sorted, so texts with a common prefix stand together and meet. All texts that
   meet are linked, directly or through others, if their sketches look alike at
   all. The links of a single trie tell how alike linked texts are here. Prefixes
   start as whole paths and get shorter by one value until, by that, all tries
   together reach the target recall. Crowded prefixes are cut into blocks and
   compared block against block, in many tasks.
3. Linked texts form candidate groups. Inside a group all pairs are verified
   exactly, by a matrix of common shingles. Large groups are cut into blocks and
   verified block against block, so a task's memory is bounded; only counts
   and one link per text leave it, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftwise.llm import codes
from draftwise.llm.components import components
from draftwise.session import scratch_path, ship_package
from draftwise.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES, DEPTH = 16, 4
TARGET_RECALL = 0.9999
#: Texts in a block of a crowded prefix. Crowds are measured on one text in ``CROWD_SAMPLE``; all texts are compared.
CROWD_TEXTS, CROWD_SAMPLE = 8192, 16
#: Texts and shingles in a block of a large group.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 400_000
_FACTORS = np.random.default_rng(7919).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SECOND_BASE = 0xA0761D6478BD642F


def prefix_recall(similarity: float, depth: int) -> float:
    """How likely two texts of this similarity share a prefix of ``depth`` values in one trie at least."""
    return 1 - (1 - similarity**depth) ** TREES


def expected_recall(links: DataFrame, similarity: float, met: int, depth: int) -> float:
    """Expected share of all links that prefixes of ``depth`` values in all tries find.

    ``links`` are those of one trie with prefixes of ``met`` values. It finds a link as alike as ``alike`` at
    a known rate, so they tell how alike linked texts are in this corpus. Each counts as less alike than its
    sketch says by one standard error, but as ``similarity`` at least. Without any links, nothing is known: 0.
    """
    error = (similarity * (1 - similarity) / (TREES * DEPTH)) ** 0.5
    alike = F.greatest(F.col("alike") - error, F.lit(similarity))
    weight = 1 / F.pow(alike, F.lit(met))
    chance = 1 - F.pow(1 - F.pow(alike, F.lit(depth)), F.lit(TREES))
    return links.agg(F.sum(weight * chance) / F.sum(weight)).first()[0] or 0.0


def shingles(units: codes.Units, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all ``words``-word shingles and each text's first one (and the total).

    A shorter text with any words is one shingle.
    """
    n = np.diff(units.rows)
    count = np.where(n >= words, n - words + 1, np.minimum(n, 1))
    edges = np.concatenate([[0], np.cumsum(count)])
    row = np.repeat(np.arange(len(n)), count)
    start = units.rows[row] + np.arange(len(row)) - edges[row]
    return codes.span_codes(units.codes, start, np.minimum(start + words, units.rows[row + 1])), edges


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, data, offsets in codes.text_blocks(batch.column(1)):
            units = codes.words(data, offsets, codes.WHITE_SPACE)
            all_shingles, edges = shingles(units)
            rows = np.flatnonzero(np.diff(edges))
            if not len(rows):
                continue
            least = np.empty((len(rows), len(_FACTORS)), np.uint64)
            for i, factor in enumerate(_FACTORS):
                least[:, i] = np.minimum.reduceat(codes.mix(all_shingles * factor) if i == 0 else all_shingles * factor, edges[rows])
            least = codes.mix(least)
            begin, end = units.rows[rows], units.rows[rows + 1]
            whole = np.stack([codes.span_codes(units.codes, begin, end), codes.span_codes(units.codes, begin, end, _SECOND_BASE)], 1)
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(rows + first)),
                    _binary(whole),
                    pa.array(np.diff(edges)[rows].astype(np.int64)),
                    _binary((least >> np.uint64(32)).astype(">u4")),
                    _binary(least.astype(np.uint8)),
                ],
                names=["id", "text_key", "n_shingles", "paths", "sketch"],
            )


def _binary(matrix: np.ndarray) -> pa.Array:
    """One binary value per row."""
    data = np.ascontiguousarray(matrix)
    width = data.shape[1] * data.itemsize
    offsets = pa.py_buffer((np.arange(len(data) + 1) * width).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(data), [None, offsets, pa.py_buffer(data.tobytes())])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _connected(sketch: np.ndarray, alike: float) -> tuple[list[int], list[int]]:
    """Links that connect all texts with alike sketches, directly or through others."""
    rest, columns = np.arange(len(sketch)), np.ascontiguousarray(sketch.T)
    one, two, todo = [], [], []
    while len(rest):
        if not todo:
            todo.append(int(rest[0]))
            rest, columns = rest[1:], columns[:, 1:]
        i = todo.pop()
        near = (columns == sketch[i][:, None]).sum(0, dtype=np.uint8) >= alike * len(columns)
        if near.any():
            found = rest[near].tolist()
            one += [i] * len(found)
            two += found
            todo += found
            rest, columns = rest[~near], columns[:, ~near]
    return one, two


def _meetings(alike: float):
    """Links texts that meet and look alike; input is ``meeting, text_key, sketch``, sorted by meeting."""

    def links(batch: pa.RecordBatch) -> pa.RecordBatch:
        meeting, sketch = batch.column(0).to_numpy(), _matrix(batch.column(2), TREES * DEPTH)
        same = meeting[1:] == meeting[:-1]
        near = same & ((sketch[1:] == sketch[:-1]).mean(1) >= alike)
        one = np.flatnonzero(near)
        two = one + 1
        # Where all neighbours are alike, they connect the whole meeting.
        edges = np.concatenate([[0], np.flatnonzero(~same) + 1, [len(meeting)]])
        for k in np.unique(np.searchsorted(edges, np.flatnonzero(same & ~near), "right")):
            first, end = edges[k - 1], edges[k]
            if end - first > 2:
                a, b = _connected(sketch[first:end], alike)
                one, two = np.append(one, np.array(a, np.int64) + first), np.append(two, np.array(b, np.int64) + first)
        share = pa.array((sketch[one] == sketch[two]).mean(1))
        return pa.record_batch([batch.column(1).take(pa.array(one)), batch.column(1).take(pa.array(two)), share], names=["a", "b", "alike"])

    def run(batches):
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is not None:
                batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            meeting = batch.column(0).to_numpy()
            whole = int(np.searchsorted(meeting, meeting[-1]))  # the last meeting may go on in the next batch
            if whole:
                yield links(batch.slice(0, whole))
            last = batch.slice(whole)
        if last is not None:
            yield links(last)

    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in codes.text_blocks(batch.column(1)):
            found, edges = shingles(codes.words(data, offsets, codes.WHITE_SPACE))
            sets = [np.unique(found[a:b]).tobytes() for a, b in zip(edges, edges[1:], strict=False)]
            yield pa.record_batch([batch.column(0).slice(first, end - first), pa.array(sets, pa.binary())], names=["row", "shingles"])


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of the number of shingles that each two sets share."""
    n = len(sets)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(seen > 1) - 1  # shingles of one text only count for nothing
    keep = seen[column] > 1
    row, column = row[keep], shared[column[keep]]
    out = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 2048
    for low in range(0, int(shared[-1]) + 1 if len(values) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        part = np.zeros((n, min(width, int(shared[-1]) + 1 - low)), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        out += part @ part.T
    return out


def _groups(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric link matrix the first row it is connected to."""
    group = np.full(len(linked), -1)
    for i in range(len(linked)):
        if group[i] >= 0:
            continue
        stack = [i]
        group[i] = i
        while stack:
            new = np.flatnonzero(linked[stack.pop()] & (group < 0))
            group[new] = i
            stack += new.tolist()
    return group


def _verified(similarity: float):
    def run(batches):
        for batch in batches:
            keys, least, links = [], [], []
            for one, other, members in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                values = members.values
                key = values.field("text_key").to_pylist()
                block = values.field("block").to_numpy()
                sets = [np.frombuffer(s, np.uint64) for s in values.field("shingles").to_pylist()]
                size = np.array([len(s) for s in sets], np.float32)
                common = common_shingles(sets)
                linked = common >= np.float32(similarity) * (size[:, None] + size - common) * np.float32(1 - 1e-6)
                np.fill_diagonal(linked, False)
                if one != other:
                    linked &= block[:, None] != block
                count = linked.sum(1)
                for i, group in enumerate(_groups(linked).tolist()):
                    if count[i]:
                        keys.append(key[i])
                        links.append(int(count[i]))
                        least.append(key[group])
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(least, pa.binary()), pa.array(links, pa.int64())], names=["a", "b", "links"])

    return run


def near_duplicate_classes(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """``id_col, class_id, n_links, n_copies`` for every document.

    ``class_id`` is the smallest id among the documents that are connected by
    links, the document's own included; ``n_links`` counts the different texts
    it is similar to; ``n_copies`` the documents with its very words. Words stand
    between ASCII white space. Null, empty and blank texts are like nothing and
    form classes of their own, as a text of under five words is like its copies only.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = scratch_path(spark, "near-duplicates")
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    rows.mapInArrow(
        _signatures, f"id {id_type}, text_key binary, n_shingles bigint, paths binary, sketch binary"
    ).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    texts = signed.groupBy("text_key").agg(
        F.min("id").alias("first"),
        F.count(F.lit(1)).alias("n_copies"),
        F.min("n_shingles").alias("n_shingles"),
        F.min(F.struct("paths", "sketch")).alias("s"),
    )
    # Six standard errors below the threshold: only texts that meet by chance stay apart.
    alike = similarity - 6 * (similarity * (1 - similarity) / (TREES * DEPTH)) ** 0.5
    sample = signed.where(F.pmod(F.xxhash64("text_key"), F.lit(CROWD_SAMPLE)) == 0).select("text_key", F.struct("paths", "sketch").alias("s"))

    def linked(depth: int, tries: int) -> DataFrame:
        """Links between texts whose paths share ``depth`` values in one of the first ``tries`` tries."""
        trees = F.explode(F.sequence(F.lit(0), F.lit(tries - 1))).alias("tree")
        prefix = F.expr(f"substring(s.paths, tree * {4 * DEPTH} + 1, {4 * depth})")

        def met(some: DataFrame) -> DataFrame:
            return some.select("text_key", "s", trees).select(F.xxhash64("tree", prefix).alias("prefix"), "text_key", "s.sketch")

        crowds = met(sample.dropDuplicates(["text_key"])).groupBy("prefix").agg(F.ceil(F.count(F.lit(1)) * CROWD_SAMPLE / CROWD_TEXTS).cast("int").alias("blocks"))
        block = F.pmod(F.xxhash64("text_key", F.lit(1)), F.col("blocks"))
        found = (
            met(texts)
            .join(crowds.where("blocks > 1"), "prefix", "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .select("prefix", "text_key", "sketch", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
            .select(F.xxhash64("prefix", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"), "text_key", "sketch")
            .repartition("meeting")
            .sortWithinPartitions("meeting")
            .mapInArrow(_meetings(alike), "a binary, b binary, alike double")
            .distinct()
        )
        found.write.parquet(f"{folder}/met-{tries}-{depth}")
        return spark.read.parquet(f"{folder}/met-{tries}-{depth}")

    # With prefixes this short, even the least similar texts meet often enough.
    shortest = next((d for d in range(DEPTH, 1, -1) if prefix_recall(similarity, d) >= TARGET_RECALL), 1)
    depth = DEPTH
    if depth > shortest:
        first = linked(shortest, 1)
        while depth > shortest and expected_recall(first, similarity, shortest, depth) < TARGET_RECALL:
            depth -= 1
    links = linked(depth, TREES)
    groups = components(links.select("a", "b"))
    blocks = groups.join(texts.select("text_key", "first", "n_shingles"), groups["node"] == F.col("text_key"))
    sizes = blocks.groupBy("label").agg(
        F.greatest(
            F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
        ).cast("int").alias("blocks")
    )
    placed = blocks.join(sizes, "label").select(
        "text_key", "label", "first", "blocks", F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int").alias("block")
    )
    wanted = signed.join(placed, "text_key").where("id = first").dropDuplicates(["text_key"])
    chosen = rows.join(wanted.select("id", "text_key", "label", "block", "blocks"), "id")
    sets = chosen.select(F.struct("text_key", "label", "block", "blocks").alias("row"), "text")
    sets = sets.mapInArrow(_shingle_sets, f"row {sets.schema['row'].dataType.simpleString()}, shingles binary")
    # A block meets itself and every other block of its group once.
    other = F.explode(F.sequence(F.lit(0), F.col("row.blocks") - 1)).alias("other")
    verified = (
        sets.select("row.*", "shingles", other)
        .groupBy("label", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
        .agg(F.collect_list(F.struct("text_key", "block", "shingles")).alias("members"))
        .select("one", "two", "members")
        .mapInArrow(_verified(similarity), "a binary, b binary, links bigint")
    )
    verified.write.parquet(f"{folder}/links")
    verified = spark.read.parquet(f"{folder}/links")
    classes = components(verified.select("a", "b"))
    counts = verified.groupBy("a").agg(F.sum("links").alias("n_links")).withColumnRenamed("a", "text_key")
    named = texts.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left").select(
        "text_key", "first", "n_copies", F.coalesce("label", "text_key").alias("label")
    )
    smallest = named.groupBy("label").agg(F.min("first").alias("class_id"))
    found = (
        signed.select("id", "text_key")
        .join(named.join(smallest, "label").join(counts, "text_key", "left"), "text_key")
        .select("id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    )
    without = rows.select("id").join(signed.select("id"), "id", "left_anti")
    single = without.select("id", F.col("id").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"), F.lit(1).cast("bigint").alias("n_copies"))
    return found.unionByName(single).withColumnRenamed("id", id_col)


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class the one with the smallest id stays."""
    classes = near_duplicate_classes(documents, id_col, text_col)
    gone = classes.where(F.col("class_id") != F.col(id_col)).select(id_col)
    return documents.join(gone, id_col, "left_anti").select(documents.columns)


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(read_table(spark, sf_dir, "documents"))
