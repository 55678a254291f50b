"""Words of whole texts, found and hashed for many texts at once with numpy.

A word is a maximal run of bytes that are not ASCII white space
(``[^\\x20\\x09-\\x0D]+``).  UTF-8 continuation bytes are never white space, so
working on bytes gives the same words as working on characters.  Nothing here
needs Spark: the operators call it inside tasks, one Arrow batch at a time.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text is cut at white space.
BLOCK_BYTES = 1 << 21
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_powers = np.ones(1, np.uint64)
#: Every byte with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Words:
    """Words of consecutive texts: byte spans in ``data``, 64-bit hashes, and the
    number of the first word of each text (one entry more than texts)."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def texts(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 1024), _BASE, np.uint64)
        grown[0] = 1
        _powers = np.cumprod(grown, dtype=np.uint64)
    return _powers[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offsets of its texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def batch_parts(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about BLOCK_BYTES of text in ``column``; every row is in one part."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
    for low, high in itertools.pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]):
        if high > low:
            yield batch.slice(low, high - low)


def is_space(data: np.ndarray) -> np.ndarray:
    """True where a byte is ASCII white space."""
    return (data == 32) | ((data - np.uint8(9)) <= 4)


def _spans(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the words of ``data``; a word never crosses ``cuts``."""
    space = is_space(data)
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[1:] = True, space
    edge[cuts] = True
    word = ~space
    starts = np.flatnonzero(word & edge[:-1])
    edge[:-1], edge[-1] = space, True
    edge[cuts] = True
    ends = np.flatnonzero(word & edge[1:]) + 1
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64)
    longest = int(np.diff(np.append(starts, len(data))).max())
    place = np.arange(len(data))
    place[starts[0]:] -= np.repeat(starts, np.diff(np.append(starts, len(data))))
    values = _BYTES[data]
    values[starts[0]:] *= powers(longest)[place[starts[0]:]]
    return starts, ends, mix(np.add.reduceat(values, starts))


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts whose bytes are ``data``, cut at ``offsets``."""
    parts, at, view = [], 0, memoryview(np.ascontiguousarray(data))
    while at < len(data):
        to = at + BLOCK_BYTES
        if to < len(data):
            found = _SPACE.search(view, to)
            to = found.start() if found else len(data)
        to = min(to, len(data))
        inside = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, to, "right")] - at
        starts, ends, hashes = _spans(data[at:to], inside)
        parts.append((starts + at, ends + at, hashes))
        at = to
    starts, ends, hashes = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (
        np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def word_blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, int, Words]]:
    """``(from, to, words)`` for runs of texts of about BLOCK_BYTES each; ``lower`` turns A-Z to lower case."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        yield at, to, find_words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and whether each lies within one text.

    Entry ``i`` is the run that starts at word ``i``; the last ``size - 1``
    words start none.
    """
    count = len(words.hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = words.hashes[:count].copy()
    for i in range(1, size):
        total *= _BASE
        total += words.hashes[i:count + i]
    texts = words.texts()
    return mix(total), texts[:count] == texts[size - 1:]


def covered(flags: np.ndarray, size: int, count: int) -> np.ndarray:
    """True for each of ``count`` words that lies in a flagged run of ``size`` words."""
    change = np.zeros(count + 1, np.int64)
    starts = np.flatnonzero(flags)
    change[starts] += 1
    np.subtract.at(change, starts + size, 1)
    return np.cumsum(change[:-1]) > 0


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets, empty stretches included."""
    running = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return running[offsets[1:]] - running[offsets[:-1]]
