"""Repair of chat conversations whose turns are missing, repeated, cut off or under the wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of
a user turn and an assistant turn. Each conversation is brought to that form by
the cheapest edits: keep a turn, give it the role that is due, delete it, or
insert an empty one. Blank turns and repeats must go; a turn that breaks off
may stay at a price.

Both jobs here partition turns by conversation and sort them within each
partition, so a task reads every conversation as a stream. It carries a handful of
numbers from one Arrow batch to the next, however long the conversation is.
"""

from __future__ import annotations

import hashlib
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftwise.session import checkpoint_root, ship_package

REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
#: Back-pointers held in memory before they are written to the shared folder (4 bytes a turn).
HELD_POINTERS = 1 << 22

# Where a conversation can stand: nothing yet, after the system turn, after a user turn, after an assistant turn.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that is due next, and where it leads.
_DUE = {_EMPTY: ("user", _USER), _SYSTEM: ("user", _USER), _USER: ("assistant", _ASSISTANT), _ASSISTANT: ("user", _USER)}
_INITIALS = "sua"
_SOUND_PAIRS = {(0, 1), (1, 2), (2, 1)}
_WHITE_SPACE = "\t\n\x0b\x0c\r "

# Ways to reach the current turn, best audit in ASCII order first: (where it stands, cost above the cheapest way).
Ways = tuple[tuple[int, int], ...]
_START: Ways = ((_EMPTY, 0),)


def _keeps(place: int, initial: int) -> int | None:
    """Where a turn with this role initial leads if it may stay as it is."""
    if place == _EMPTY and initial == 0:
        return _SYSTEM
    role, after = _DUE[place]
    return after if initial < 3 and role[0] == _INITIALS[initial] else None


def _inserts(place: int) -> Iterator[tuple[str, int, int]]:
    """Up to two inserted turns: their letters, their cost and where they lead."""
    for n in range(3):
        yield "I" * n, n * INSERT, place
        place = _DUE[place][1]


@lru_cache(maxsize=None)
def _advance(ways: Ways, initial: int, doomed: bool, broken: bool) -> tuple[Ways, int, tuple[tuple[int, str], ...]]:
    """All best ways past one more turn, their common cost, and how each came about (earlier way, letters).

    The audits of two ways never start with one another: both end with the same
    turn's edit. So their order is that of the earlier ways, then of the new letters.
    There are few different sets of ways, so the results are kept.
    """
    best: dict[int, tuple[int, int, str]] = {}
    for number, (start, cost) in enumerate(ways):
        for letters, price, place in _inserts(start):
            moves = [("D", DELETE, place)]
            if not doomed:
                extra = BROKEN_OFF if broken else 0
                moves.append(("R", REROLE + extra, _DUE[place][1]))
                if (kept := _keeps(place, initial)) is not None:
                    moves.append(("K", extra, kept))
            for letter, more, after in moves:
                way = (cost + price + more, number, letters + letter)
                if after not in best or way < best[after]:
                    best[after] = way
    least = min(way[0] for way in best.values())
    order = sorted(best, key=lambda place: best[place][1:])
    return tuple((p, best[p][0] - least) for p in order), least, tuple(best[p][1:] for p in order)


def _finish(ways: Ways) -> tuple[int, int, str]:
    """The cheapest sound end: cost, way and the turns inserted last."""
    ends = [(cost, number, "") for number, (place, cost) in enumerate(ways) if place == _EMPTY]
    for number, (start, cost) in enumerate(ways):
        ends += [(cost + price, number, letters) for letters, price, place in _inserts(start) if place == _ASSISTANT]
    return min(ends)


class _Pointers:
    """The steps of one conversation, read back from the last to the first; all but the latest lie in a shared folder."""

    def __init__(self, folder: str):
        self.folder, self.held, self.files = folder, array("I"), []

    def add(self, step: int) -> None:
        self.held.append(step)
        if len(self.held) >= HELD_POINTERS:
            system, name = pafs.FileSystem.from_uri(self.folder) if ":" in self.folder else (pafs.LocalFileSystem(), self.folder)
            system.create_dir(name, recursive=True)
            path = f"{name}/{uuid.uuid4().hex}"
            with system.open_output_stream(path) as out:
                out.write(self.held.tobytes())
            self.files.append((system, path))
            self.held = array("I")

    def backwards(self) -> Iterator[int]:
        yield from reversed(self.held)
        for system, path in reversed(self.files):
            with system.open_input_stream(path) as file:
                earlier = array("I", file.read())
            system.delete_file(path)
            yield from reversed(earlier)
        self.held, self.files = array("I"), []


class _Audit:
    """Faults and cheapest edits of the conversation that is being read."""

    steps: dict[tuple, int] = {}  # every step met so far by this worker, and its number
    known: list[tuple] = []

    def __init__(self, folder: str):
        self.pointers = _Pointers(folder)
        self.ways, self.cost = _START, 0
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.before = None

    def add(self, turn: int | None, initial: int, blank: bool, repeated: bool, broken: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if self.before is not None and (self.before, initial) not in _SOUND_PAIRS:
            self.illegal += 1
        self.before = initial
        doomed = blank or repeated
        self.blank += blank
        self.duplicate += repeated and not blank
        self.truncated += broken and not doomed
        step = (self.ways, initial, doomed, broken)
        if step not in self.steps:
            self.steps[step] = len(self.known)
            self.known.append(_advance(*step))
        number = self.steps[step]
        self.ways, more, _ = self.known[number]
        self.cost += more
        self.pointers.add(number)

    def row(self) -> tuple:
        more, way, letters = _finish(self.ways)
        edits = [letters]
        for step in self.pointers.backwards():
            way, letters = self.known[step][2][way]
            edits.append(letters)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost + more, "".join(reversed(edits)))


_FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _audits(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, conversation, first = None, None, None
        for batch in batches:
            done = []
            for key, turn, h1, h2, marker, initial, blank, broken in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or key != conversation:
                    if now:
                        done.append((conversation, *now.row()))
                    now, conversation = _Audit(folder), key
                if marker:
                    first = (turn, h1, h2)
                    continue
                now.add(turn, initial, blank, first != (turn, h1, h2), broken)
                first = None
            if done:
                yield _audit_rows(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if now:
            yield _audit_rows([(conversation, *now.row())], kind)

    return run


def _audit_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    keys, *figures, audit = zip(*rows, strict=True)
    columns = [pa.array(keys, kind), *(pa.array(f, pa.int64()) for f in figures), pa.array(audit, pa.string())]
    return pa.record_batch(columns, names=["id", *_FIGURES, "audit"])


def _turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The four columns under fixed names, the start of the text, and two hashes that tell a turn's role and text."""
    role, text = F.coalesce(F.col(role_col), F.lit(" ")), F.coalesce(F.col(text_col), F.lit(" "))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    hashes = {"h1": F.xxhash64("role", "text"), "h2": F.xxhash64("text", F.lit(1), "role")}
    return rows.withColumns({"head": F.left("text", F.lit(32)), **hashes})


def _in_order(rows: DataFrame, *first: Column) -> DataFrame:
    """Whole conversations per partition, their turns in order; equal numbers go by role, then text."""
    order = (F.asc_nulls_first("turn"), "role", "head", "h1", "h2", F.desc("marker"))
    return rows.repartition("id").sortWithinPartitions("id", *first, *order).drop("head")


def audit_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    Columns: ``id_col``; ``gaps`` (turn numbers missing between the first and the last);
    ``blank``, ``duplicate`` and ``truncated`` turns, each turn counted by its first fault;
    ``illegal`` (neighbouring roles that may not follow one another); ``cost``; and
    ``audit``, one letter per edit in order: K keep, R give the role that is due, D delete,
    I insert. Of equally cheap audits the first in ASCII order is taken.

    Null roles and texts count as one space. Turns without a number come first; turns with the same
    number go by role, then by text (its first 32 characters, then a hash). Turns without a conversation id form one
    conversation. An empty table gives an empty table.

    Texts stay where they are: only a few numbers per turn are shuffled. Repeats are found by an
    aggregate, whose rows are merged into the sorted stream as markers of each first occurrence.
    """
    spark = turns.sparkSession
    ship_package(spark)
    rows = _turns(turns, id_col, turn_col, role_col, text_col)
    end = F.rtrim("text", F.lit(_WHITE_SPACE))
    initial = F.position(F.substring("role", 1, 1), F.lit(_INITIALS))
    rows = rows.select(
        "id", "turn", "role", "head", "h1", "h2", F.lit(False).alias("marker"),
        F.when((F.col("role") != "") & (initial > 0), initial - 1).otherwise(3).alias("initial"),
        (end == "").alias("blank"),
        (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("broken"),
    )
    earliest = F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn"))
    markers = rows.groupBy("id", "role", "head", "h1", "h2").agg(earliest.alias("at")).select(
        "id", "at.turn", "role", "head", "h1", "h2", F.lit(True).alias("marker"), F.lit(0).alias("initial"),
        F.lit(False).alias("blank"), F.lit(False).alias("broken"),
    )
    folder = f"{checkpoint_root(spark)}/pointers-{uuid.uuid4().hex[:12]}"
    kind = rows.schema["id"].dataType.simpleString()
    figures = ", ".join(f"{name} bigint" for name in _FIGURES)
    audits = _in_order(rows.unionByName(markers)).drop("role").mapInArrow(_audits(folder), f"id {kind}, {figures}, audit string")
    return audits.withColumnRenamed("id", id_col)


class _Repair:
    """Applies one conversation's audit as its turns come by."""

    def __init__(self, audit: str):
        self.audit, self.at, self.place, self.number = audit, 0, _EMPTY, 0

    def _add(self, role: str | None, edit: str) -> tuple[int, str, str]:
        due, after = _DUE[self.place]
        self.place = _SYSTEM if self.place == _EMPTY and role and role[0] == "s" else after
        self.number += 1
        return self.number, role or due, edit

    def inserted(self) -> Iterator[tuple[int, str, str]]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._add(None, "I")

    def turn(self, role: str) -> tuple[int, str, str] | None:
        edit = self.audit[self.at]
        self.at += 1
        return None if edit == "D" else self._add(role if edit == "K" else None, edit)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, conversation = None, None
    for batch in batches:
        ids, turns, roles, texts, audits = batch.columns[:5]
        rows: list[tuple] = []
        for i, (key, turn, role, audit) in enumerate(
            zip(ids.to_pylist(), turns.to_pylist(), roles.to_pylist(), audits.to_pylist(), strict=True)
        ):
            if audit is not None:  # a conversation begins with its audit
                now, conversation = _Repair(audit), key
            elif got := now.turn(role):
                rows.append((key, turn, i, *got))
            rows += [(conversation, None, None, *new) for new in now.inserted()]
        if rows:
            keys, turn, source, number, role, edit = zip(*rows, strict=True)
            text = pc.fill_null(texts.take(pa.array(source, pa.int64())), "")
            columns = [pa.array(keys, ids.type), pa.array(number, pa.int64()), pa.array(turn, pa.int64()), pa.array(role, pa.string()), text.cast(pa.string()), pa.array(edit, pa.string())]
            yield pa.record_batch(columns, names=["id", "place", "turn", "role", "text", "edit"])


def repair_conversations(
    turns: DataFrame,
    audits: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The turns of the repaired conversations, by the result of ``audit_conversations`` over the same turns.

    Columns: ``id_col``, ``place`` (from 1), the turn's old number (null if inserted), role, text
    and ``edit`` (K, R or I). A conversation that loses all its turns has no row. Each partition
    holds whole conversations, in order of id and place.
    """
    ship_package(turns.sparkSession)
    rows = _turns(turns, id_col, turn_col, role_col, text_col)
    first = audits.select(
        F.col(id_col).alias("id"), F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
        F.lit("").alias("head"), "audit", F.lit(0).cast("bigint").alias("h1"), F.lit(0).cast("bigint").alias("h2"), F.lit(True).alias("marker"),
    )
    later = rows.select("id", "turn", "role", "text", "head", F.lit(None).cast("string").alias("audit"), "h1", "h2", F.lit(False).alias("marker"))
    kind = rows.schema["id"].dataType.simpleString()
    repaired = _in_order(later.unionByName(first), F.desc("marker")).mapInArrow(
        _repairs, f"id {kind}, place bigint, turn bigint, role string, text string, edit string"
    )
    return repaired.select(
        F.col("id").alias(id_col), "place", F.col("turn").alias(turn_col), F.col("role").alias(role_col), F.col("text").alias(text_col), "edit"
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, digest, kind = None, None, None
    for batch in batches:
        kind, done = batch.schema.field(0).type, []
        for key, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if place == 1:
                if digest:
                    done.append((conversation, digest.hexdigest()))
                conversation, digest = key, hashlib.sha256()
            digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
        if done:
            yield pa.record_batch([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done])], names=["id", "sha256"])
    if digest:
        yield pa.record_batch([pa.array([conversation], kind), pa.array([digest.hexdigest()])], names=["id", "sha256"])


def conversation_digests(
    repaired: DataFrame, id_col: str = "conv_id", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``id_col, sha256`` of each conversation's ``role:text`` lines, straight from ``repair_conversations``.

    Reads each partition in the order it has, so nothing is shuffled again.
    """
    rows = repaired.select(F.col(id_col).alias("id"), "place", F.col(role_col), F.col(text_col))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_digests, f"id {kind}, sha256 string").withColumnRenamed("id", id_col)
