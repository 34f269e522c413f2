"""Token ids in Arrow files of equal-length sequences.

Each file holds a contiguous part of the corpus in record batches with
fixed-size-list columns: ``tokens`` (the ids) and ``mask`` (false for the
padding that fills a file's last sequence). All sequences have the same length, so
sequence i of a batch is a slice of one buffer: a reader that maps the file
into memory gets any sequence without copying or decoding. ``doc_ids`` and
``doc_ends`` name the documents that end in a sequence, and where.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftwise.llm import codes
from draftwise.llm.bpe import encoder
from draftwise.session import scratch_path, ship_package
from draftwise.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
_BATCH_SEQUENCES = 512


def _place(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """Opens one file for random access; local files are mapped, not read."""
    system, name = _place(path)
    local = isinstance(system, pafs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(name) if local else system.open_input_file(name))


class _SequenceFile:
    """Cuts a stream of documents into full batches of sequences as it comes in."""

    def __init__(self, path: str, length: int, dtype: np.dtype, id_type: pa.DataType):
        self.length, self.dtype = length, dtype
        self.schema = pa.schema(
            [
                ("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)),
                ("mask", pa.list_(pa.bool_(), length)),
                ("doc_ids", pa.list_(id_type)),
                ("doc_ends", pa.list_(pa.int32())),
            ]
        )
        system, name = _place(path)
        self.sink = system.open_output_stream(name)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.parts: list[np.ndarray] = []
        self.waiting = self.total = self.documents = 0
        self.ids: list[pa.Array] = []
        self.ends: list[np.ndarray] = []  # counted from the first waiting token

    def add(self, tokens: np.ndarray, ends: np.ndarray, ids: pa.Array) -> None:
        self.parts.append(tokens)
        self.ends.append(ends + self.waiting)
        self.ids.append(ids)
        self.waiting += len(tokens)
        self.total += len(tokens)
        self.documents += len(ids)
        if self.waiting >= _BATCH_SEQUENCES * self.length:
            self._write(self.waiting // self.length)

    def _write(self, sequences: int) -> None:
        tokens, size = np.concatenate(self.parts), sequences * self.length
        ends, ids = np.concatenate(self.ends), pa.concat_arrays(self.ids)
        real = min(size, len(tokens))
        full = np.zeros(size, self.dtype)
        full[:real] = tokens[:real]
        done = int(np.searchsorted(ends, real, side="right"))
        edges = np.searchsorted(ends[:done] - 1, np.arange(sequences + 1) * self.length).astype(np.int32)
        rows = [
            pa.FixedSizeListArray.from_arrays(pa.array(full), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < real), self.length),
            pa.ListArray.from_arrays(pa.array(edges), ids[:done]),
            pa.ListArray.from_arrays(pa.array(edges), pa.array(((ends[:done] - 1) % self.length + 1).astype(np.int32))),
        ]
        self.writer.write_batch(pa.record_batch(rows, schema=self.schema))
        self.parts, self.ends, self.ids = [tokens[real:]], [ends[done:] - real], [ids[done:]]
        self.waiting = len(tokens) - real

    def close(self) -> None:
        if self.waiting:
            self._write(-(-self.waiting // self.length))
        self.writer.close()
        self.sink.close()


def _writer(folder: str, tokenizer: str, length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        # A repeated attempt writes a file of its own; the manifest names the one that counts.
        path = f"{folder}/part-{part:05d}-{uuid.uuid4().hex}.arrow"
        encode = encoder(tokenizer)
        file = None
        for batch in batches:
            for first, end, data, offsets in codes.text_blocks(batch.column(1)):
                tokens, rows = encode.encode(data, offsets, end_id)
                if file is None:
                    file = _SequenceFile(path, length, encode.dtype, batch.schema.field(0).type)
                file.add(tokens, rows[1:], batch.column(0).slice(first, end - first))
        if file:
            file.close()
            names = ["part", "path", "n_tokens", "n_documents"]
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([path]), pa.array([file.total]), pa.array([file.documents])], names=names)

    return run


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    in_order: bool = True,
) -> DataFrame:
    """Encodes every text, ``end_id`` after each, and writes the files. Returns their manifest.

    The manifest has ``part, path, n_tokens, n_documents`` per file and is kept
    in ``folder/manifest``. ``folder`` must be new, and reachable for the executors
    by a path that pyarrow knows (local, S3, GCS or HDFS). With ``in_order`` the
    documents are written by ascending id, nulls first; without, as they lie,
    for corpora that are shuffled already. A null text counts as empty and
    gives its end id only. An empty table gives an empty manifest.
    """
    spark = documents.sparkSession
    ship_package(spark)
    system, name = _place(folder)
    system.create_dir(name, recursive=True)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if in_order:
        rows = rows.repartitionByRange("id").sortWithinPartitions("id")
    written = rows.mapInArrow(
        _writer(folder, tokenizer, sequence_tokens, end_id), "part int, path string, n_tokens bigint, n_documents bigint"
    )
    written.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _documents_of(path: str) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
    reader = open_sequences(path)
    rest: list[np.ndarray] = []
    for number in range(reader.num_record_batches):
        batch = reader.get_batch(number)
        length = batch.schema.field("tokens").type.list_size
        tokens = batch.column("tokens").values.to_numpy()
        ids, ends = batch.column("doc_ids"), batch.column("doc_ends")
        sequence = np.repeat(np.arange(batch.num_rows), np.diff(ends.offsets.to_numpy()))
        begin = 0
        for doc, end in zip(ids.flatten(), (sequence * length + ends.flatten().to_numpy()).tolist(), strict=True):
            yield doc, np.concatenate([*rest, tokens[begin:end]])
            rest, begin = [], end
        rest.append(tokens[begin:])


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids, starts, counts, data, size = [], [], [], [], 0
            for doc, tokens in _documents_of(path):
                ids.append(doc.as_py())
                id_type = doc.type
                starts.append(start)
                counts.append(len(tokens))
                data.append(tokens.astype("<u4").tobytes())
                start += len(tokens)
                size += 4 * len(tokens)
                if size > 1 << 23:
                    yield _rows(pa.array(ids, id_type), starts, counts, data)
                    ids, starts, counts, data, size = [], [], [], [], 0
            if ids:
                yield _rows(pa.array(ids, id_type), starts, counts, data)


def _rows(ids: pa.Array, starts: list[int], counts: list[int], data: list[bytes]) -> pa.RecordBatch:
    arrays = [ids, pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), pa.array(data, pa.binary())]
    return pa.record_batch(arrays, names=["id", "start", "n_tokens", "ids"])


def read_token_files(manifest: DataFrame, id_type: str = "bigint") -> DataFrame:
    """``id, start, n_tokens, ids`` per document, read back from the files.

    ``start`` counts the ids of all documents before it; ``ids`` is binary,
    little-endian unsigned 32-bit, the end id included.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    spread = max(1, manifest.count())
    return files.repartition(spread, "path").mapInArrow(_reader, f"id {id_type}, start bigint, n_tokens bigint, ids binary")


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, sf_dir: str, documents: DataFrame | None = None, in_order: bool = True) -> DataFrame:
    """Writes the corpus as token files and gives each document's place, length and checksum from them."""
    rows = read_table(spark, sf_dir, "documents") if documents is None else documents
    manifest = write_token_files(rows, scratch_path(spark, "tokens"), tokenizer_path(), in_order=in_order)
    return read_token_files(manifest).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
