"""NumPy helpers for text inside Spark tasks: words, fingerprints, winnowed seeds.

An Arrow string column is one byte buffer with row offsets. These helpers work
on that buffer directly, a few megabytes at a time, so memory stays bounded by
the longest single text whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_POSITION_BITS = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words are what stands between ASCII white space.
WHITE_SPACE = _separators((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of ASCII letters, digits and all non-ASCII characters (capitals lower-cased first).
PUNCTUATION = _separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Units:
    """The words (or bytes) of a block of texts.

    ``codes`` holds one 64-bit code per unit, ``rows`` the first unit of each
    text (and the total), ``starts``/``ends`` each unit's place in ``data``.
    """

    data: np.ndarray
    codes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a string or binary column into runs of whole texts: (first row, end row, bytes, offsets)."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for i below n (kept between calls up to the block size)."""
    known = _POWERS.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        inverse = pow(base, -1, 1 << 64)
        both = []
        for b in (base, inverse):
            p = np.full(size, b, np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        known = (both[0], both[1])
        if size == BLOCK_BYTES + 1:
            _POWERS[base] = known
    return known[0][:n], known[1][:n]


def _sums(codes: np.ndarray, base: int) -> np.ndarray:
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(len(codes), base)[0], out=out[1:])
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit codes so that their order says nothing about the text."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def span_codes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """One code per span ``codes[start:end]``; equal spans have equal codes wherever they stand."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    sums = _sums(codes, base)
    return mix((sums[ends] - sums[starts]) * _powers(len(codes) + 1, base)[1][starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, lower: bool = False) -> Units:
    """The words of each text with a code per distinct word."""
    if lower:
        data = _LOWER[data]
    gap = separators[data]
    before, after = np.ones(len(data) + 1, bool), np.ones(len(data) + 1, bool)
    before[1:], after[:-1] = gap, gap
    before[offsets] = True
    after[offsets] = True  # after[i] tells whether a word that includes byte i - 1 ends before byte i
    starts = np.flatnonzero(~gap & before[:-1])
    ends = np.flatnonzero(~gap & after[1:]) + 1
    codes = span_codes(_SYMBOLS[data], starts, ends)
    return Units(data, codes, np.searchsorted(starts, offsets), starts, ends)


def single_bytes(data: np.ndarray, offsets: np.ndarray) -> Units:
    """Every byte as a unit of its own."""
    places = np.arange(len(data) + 1)
    return Units(data, _SYMBOLS[data], offsets, places[:-1], places[1:])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    step = 1
    while step * 2 <= width:
        x = np.minimum(x[:-step], x[step:])
        step *= 2
    rest = width - step
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def winnow(units: Units, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """One seed for every stretch of ``window`` units, chosen by content alone.

    Among the ``gram``-unit spans inside a window, the one with the smallest
    code is its seed (the last of equals), so equal windows have equal seeds.
    Neighbouring windows mostly share one. Returns, for each run of windows
    with the same seed: row, first window, number of windows, seed place, code
    of the seed; places are unit numbers within the block.
    """
    n = len(units.codes)
    if n < window:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    places = np.arange(n - gram + 1)
    grams = span_codes(units.codes, places, places + gram)
    keys = (grams & ~_POSITION_BITS) | (_POSITION_BITS - (places.astype(np.uint64) & _POSITION_BITS))
    least = _sliding_min(keys, window - gram + 1)
    lengths = np.diff(units.rows)
    row = np.repeat(np.arange(len(lengths)), lengths)[: len(least)]
    windows = np.flatnonzero(places[: len(least)] + window <= units.rows[row + 1])
    row = row[windows]
    low = (_POSITION_BITS - (least[windows] & _POSITION_BITS)).astype(np.int64)
    seed = windows + ((low - windows) & int(_POSITION_BITS))
    new = np.ones(len(windows), bool)
    new[1:] = (seed[1:] != seed[:-1]) | (row[1:] != row[:-1])
    heads = np.flatnonzero(new)
    counts = np.diff(np.append(heads, len(windows)))
    return row[heads], windows[heads], counts, seed[heads], grams[seed[heads]]


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.view(np.int64)
