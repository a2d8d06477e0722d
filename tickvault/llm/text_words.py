"""Words and word-window hashes of whole Arrow text columns, in numpy.

A text is read as UTF-8 bytes.  Every byte that ends a word is ASCII, so words
can be cut on bytes without decoding.  A null text counts as empty.  Work is
done in slices of a few megabytes, so memory follows the longest text and not
the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_SPACE = np.ones(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = False
_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[0x30:0x3A] = _ALNUM[0x61:0x7B] = _ALNUM[0x41:0x5B] = True
_ALNUM[0x80:] = True
#: Which bytes end a piece of text that phrases don't reach across: ``.,;:!?`` and line breaks.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
#: Which bytes belong to a word: all but white space, or letters and digits (any non-ASCII byte is one), or all but white space and piece ends.
WORD_BYTES = {"space": _SPACE, "alnum": _ALNUM, "piece": _SPACE & ~PIECE_ENDS}

#: Each byte with ASCII letters in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLD = np.uint64(0x9E3779B97F4A7C15)
_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """Words of some texts: byte range and hash of each word, and where each text's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two hashes in order."""
    return mix(left * _GOLD + right)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's offsets in them; binary values (none null) are taken as they are."""
    if not pa.types.is_large_binary(column.type):
        column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def distinct_runs(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Cut bytes where runs ``start`` (the first at 0): the number of each run and the distinct runs in that order."""
    if not len(start):
        return np.zeros(0, np.int64), []
    offsets = pa.py_buffer(np.append(start, len(data)).astype(np.int64))
    runs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
    # Cutting the bytes here is many times faster than turning each Arrow value into a Python one.
    values, offsets = text_bytes(runs.dictionary)
    content, offsets = values.tobytes(), offsets.tolist()
    return runs.indices.to_numpy(), [content[a:b] for a, b in zip(offsets[:-1], offsets[1:])]


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes (one row at least)."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, done + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


def words(column: pa.Array, kind: str = "space", lower: bool = False, seed: int = 0) -> Words:
    """Cut every text into words and hash them; another seed gives hashes that collide elsewhere, if at all."""
    data, offsets = text_bytes(column)
    if lower:
        data = LOWER[data]
    n = len(data)
    inside = WORD_BYTES[kind][data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[offsets] = True
    before = np.zeros(n, dtype=bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.zeros(n, dtype=bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    first = np.searchsorted(start, offsets)
    hashed = np.random.default_rng(seed).permutation(256).astype(np.uint8)[data] if seed else data
    return Words(data, start, end, _hash_ranges(hashed, start, end), first)


def _hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash byte ranges eight bytes at a time; ranges of up to eight bytes never collide with each other."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = end - start
    h = mix(eight[start] & _MASK[np.minimum(length, 8)]) + length.astype(np.uint64) * _GOLD
    left = np.flatnonzero(length > 8)
    at = 8
    while len(left):
        part = eight[start[left] + at] & _MASK[np.minimum(length[left] - at, 8)]
        h[left] = combine(h[left], part)
        at += 8
        left = left[length[left] > at]
    return mix(h)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` values (shorter input: none), built from runs of powers of two."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, at, run, width = None, 0, hashes, 1
    while width <= size:
        if size & width:
            part = run[at : at + count]
            out = part if out is None else combine(out, part)
            at += width
        width *= 2
        if width <= size:
            run = combine(run[: len(run) - width // 2], run[width // 2 :])
    return out if size > 1 else out.copy()


def window_starts(first: np.ndarray, size: int, total: int) -> np.ndarray:
    """For every position, whether ``size`` words of one text begin there."""
    ok = np.zeros(total, dtype=np.int32)
    begin, stop = first[:-1], np.maximum(first[:-1], first[1:] - size + 1)
    mark = np.zeros(total + 1, dtype=np.int32)
    np.add.at(mark, begin, 1)
    np.add.at(mark, stop, -1)
    np.cumsum(mark[:-1], out=ok)
    return ok > 0
