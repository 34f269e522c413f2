"""Byte-level BPE of whole texts, each distinct piece encoded once per worker.

A byte-level BPE splits texts before white space and never merges across such
a split. So a text is cut where a space or line end follows something visible,
and the ids of its pieces are looked up; only pieces not met before go through
the tokenizer. The ids equal those of the whole text.
"""

from __future__ import annotations

import os

import numpy as np

from draftwise.llm import codes

#: Pieces a worker remembers before it starts afresh.
REMEMBERED = 4_000_000
_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core per task
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where a text can be cut without changing its ids; every non-empty text starts one."""
    blank = (data == 0x20) | (data == 0x0A)
    before = np.zeros((4, len(data)), np.uint8)
    for i in (1, 2, 3):
        before[i, i:] = data[: len(data) - i] if i < len(data) else 0
    one, two, three = before[1], before[2], before[3]
    # White space before the cut would belong to the same run: ASCII, two-byte or (all that look like it) three-byte.
    space = codes.WHITE_SPACE[one] | ((two == 0xC2) & ((one == 0x85) | (one == 0xA0))) | ((three >= 0xE1) & (three <= 0xE3))
    cut = blank & ~space
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class Encoder:
    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype(np.uint16 if size <= 1 << 16 else np.uint32)
        # A byte-level vocabulary writes each byte as one character.
        self.bytes_of = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)])
        self.forget()

    def forget(self) -> None:
        self.codes = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int32)
        self.pool = np.zeros(0, self.dtype)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray, alone: np.ndarray) -> None:
        """Adds pieces. Those inside texts are encoded end to end and told apart by their bytes."""
        order = np.flatnonzero(~alone)
        single = np.flatnonzero(alone)
        ids = [np.zeros(0, self.dtype)]
        sizes = np.zeros(len(new), np.int32)
        for some in np.array_split(order, 1 + len(order) // 256):
            if not len(some):
                continue
            joined = b"".join(raw[a:b] for a, b in zip(starts[some].tolist(), ends[some].tolist(), strict=True))
            (got,) = self._encode([joined.decode()])
            edges = np.searchsorted(np.cumsum(self.bytes_of[got]), np.cumsum(ends[some] - starts[some])) + 1
            sizes[some] = np.diff(edges, prepend=0)
            ids.append(got)
        for i, got in zip(single, self._encode([raw[starts[i] : ends[i]].decode() for i in single]) if len(single) else [], strict=True):
            sizes[i] = len(got)
            ids.append(got)
        filed = np.concatenate([order, single])
        at = np.empty(len(new), np.int64)
        at[filed] = len(self.pool) + np.cumsum(sizes[filed]) - sizes[filed]
        self.pool = np.concatenate([self.pool, *ids])
        place = np.searchsorted(self.codes, new)
        self.codes = np.insert(self.codes, place, new)
        self.at = np.insert(self.at, place, at)
        self.size = np.insert(self.size, place, sizes)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a block of texts, ``end_id`` after each, and the first id of each text (and the total)."""
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        rows = np.searchsorted(starts, offsets)
        pieces, first, inverse = np.unique(codes.span_codes(codes._SYMBOLS[data], starts, ends), return_index=True, return_inverse=True)
        if len(self.codes) > REMEMBERED:
            self.forget()
        known = np.zeros(len(pieces), bool)
        if len(self.codes):
            known = self.codes[np.minimum(np.searchsorted(self.codes, pieces), len(self.codes) - 1)] == pieces
        if not known.all():
            edge = np.zeros(len(starts) + 1, bool)
            edge[rows], edge[rows - 1] = True, True
            new = first[~known]
            self._learn(pieces[~known], data.tobytes(), starts[new], ends[new], edge[new])
        place = np.searchsorted(self.codes, pieces)[inverse]
        # Each text's end id is one more piece, at the end of the pool.
        sizes = np.insert(self.size[place], rows[1:], 1).astype(np.int64)
        at = np.insert(self.at[place], rows[1:], -1)
        total = np.cumsum(sizes)
        out = np.repeat(at - (total - sizes), sizes) + np.arange(total[-1] if len(total) else 0)
        finish = total[rows[1:] + np.arange(len(offsets) - 1)]
        out[finish - 1] = 0
        ids = self.pool[out] if len(self.pool) else np.zeros(len(out), self.dtype)
        ids[finish - 1] = end_id
        return ids, np.concatenate([[0], finish])
