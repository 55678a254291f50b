"""Removal of passages that occurred earlier in the corpus, by suffix automata.

A word goes when it lies in a run of ``LENGTH`` words whose sequence also starts
earlier: in a document with a smaller id, or earlier in the same document.

1.  Every run of LENGTH words has an anchor, the least hash of the short word
    groups in it.  Equal runs have equal anchors, and neighbouring runs mostly
    share theirs, so a text falls into stretches with one anchor each.  A bitmap
    of fixed size notes which anchors occur twice; only their stretches go on.
2.  Stretches are dealt out by anchor: every place where a run occurs meets the
    others in one reference shard.  Of equal stretches that a task has read, it
    sends the earliest; the others can only be later copies.
3.  Each shard builds suffix automata of its stretches in reading order.  After
    every word the automaton gives the longest passage that ends there and was
    read before (the matching statistic); passages of LENGTH words and more go.
4.  The spans found are brought to their documents, which are cut whole.

Runs are compared word by word by 40-bit hashes.  Null and empty texts have no words.
Texts under one repeated id are taken as one place in the order and share what
is removed; a null id comes first.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.words import Words, mix, windows, word_blocks

LENGTH, GROUP = 20, 4
#: Size of each half of the bitmap of anchors, as a power of two; 32 MB in all for any corpus.
FILTER_BITS = 27
#: Words of one automaton; an anchor with more goes through several, one after the other.
SHARD_WORDS = 200_000
NO_ID = -(2**63)


def _stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and anchor of each stretch of runs with one anchor."""
    groups, _ = windows(words, GROUP)
    count = len(words.hashes) - LENGTH + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, size, width = groups, 1, LENGTH - GROUP + 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[:len(least) - (width - size)], least[width - size:])
    texts = words.texts()
    inside = texts[:count] == texts[LENGTH - 1:]
    new = np.ones(count, bool)
    new[1:] = (least[1:] != least[:-1]) | (texts[1:count] != texts[:count - 1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, count)) + LENGTH - 1
    keep = inside[starts]
    return starts[keep], sizes[keep], least[starts[keep]]


def _anchors(words: Words) -> np.ndarray:
    """Anchor of each stretch, twice where it occurs twice in the stretch: a text may repeat itself."""
    starts, sizes, anchors = _stretches(words)
    groups, _ = windows(words, GROUP)
    count = sizes - GROUP + 1
    found = groups[_spread(starts, count)] == np.repeat(anchors, count)
    again = np.add.reduceat(found, np.cumsum(count) - count, dtype=np.int64) > 1 if len(starts) else slice(0)
    return np.concatenate([anchors, anchors[again]])


def _places(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where an anchor stands in either half of the bitmap."""
    shift, half = np.uint64(64 - FILTER_BITS), np.uint64(1 << FILTER_BITS)
    return anchors >> shift, (mix(anchors) >> shift) + half


def _pack(hashes: np.ndarray) -> bytes:
    """The leading 40 bits of each hash."""
    return (hashes >> np.uint64(32)).astype(np.uint32).tobytes() + (hashes >> np.uint64(24)).astype(np.uint8).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    count = len(packed) // 5
    high = np.frombuffer(packed, np.uint32, count).astype(np.uint64)
    return high << np.uint64(8) | np.frombuffer(packed, np.uint8, count, 4 * count)


def repeated_anchors(rows: DataFrame, parts: int) -> bytes:
    """Bitmap with both places of every anchor that two stretches or more have."""
    width = -(-(2 << FILTER_BITS) // (8 * parts)) * 8

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [place for _, _, words in word_blocks(batch.column(1)) for place in _places(_anchors(words))]
            places, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            coded = (places | (counts > 1).astype(np.uint64) << np.uint64(31)).astype(np.uint32)
            cuts = np.searchsorted(places, np.arange(parts + 1, dtype=np.uint64) * np.uint64(width))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(parts, dtype=np.int32)),
                 pa.array([coded[a:b].tobytes() for a, b in itertools.pairwise(cuts)], pa.binary())], names=["part", "places"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice, part = np.zeros(width, bool), np.zeros(width, bool), None
        for batch in batches:
            for part, places in zip(batch.column(0).to_pylist(), batch.column(1)):
                coded = np.frombuffer(places.as_buffer(), np.uint32)
                at = (coded & 0x7FFFFFFF).astype(np.int64) - part * width
                twice[at[once[at] | (coded >> 31 > 0)]] = True
                once[at] = True
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(twice).tobytes()])],
                                             names=["part", "bits"])

    bits = (rows.mapInArrow(read, "part int, places binary").repartitionById(parts, F.col("part"))
            .mapInArrow(count, "part int, bits binary").collect())
    whole = np.zeros(width * parts // 8, np.uint8)
    for row in bits:
        whole[row["part"] * width // 8:(row["part"] + 1) * width // 8] = np.frombuffer(row["bits"], np.uint8)
    return whole.tobytes()


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the spans, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


def _later_copies(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, start: np.ndarray,
                  size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reading order within anchors, without repeated stretches; and the later copies among those."""
    order = np.lexsort((start, doc, size, content))
    same = (content[order[1:]] == content[order[:-1]]) & (size[order[1:]] == size[order[:-1]])
    again = np.concatenate([[False], same])[:len(order)]
    first = order[np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))]
    later = again & ((doc[order] != doc[first]) | (start[order] != start[first]))
    kept = order[~again]
    return kept[np.lexsort((start[kept], doc[kept], anchor[kept]))], order[later]


def _contents(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for each stretch of words."""
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(starts, sizes).astype(np.uint64)
    return mix(np.add.reduceat(mix(hashes + place * np.uint64(0x9E3779B97F4A7C15)), starts)) if len(starts) else hashes


class Automaton:
    """Suffix automaton that grows word by word."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.sizes, self.last = [-1], [0], 0

    def add(self, word: int) -> int:
        """Append a word; returns the length of the longest passage ending here that was read before."""
        moves, links, sizes = self.moves, self.links, self.sizes
        new, state = len(sizes), self.last
        moves.append({})
        sizes.append(sizes[state] + 1)
        links.append(0)
        while state >= 0 and word not in moves[state]:
            moves[state][word] = new
            state = links[state]
        if state >= 0:
            found = moves[state][word]
            if sizes[found] != sizes[state] + 1:
                copy = len(sizes)
                moves.append(moves[found].copy())
                sizes.append(sizes[state] + 1)
                links.append(links[found])
                while state >= 0 and moves[state].get(word) == found:
                    moves[state][word] = copy
                    state = links[state]
                links[found] = copy
                found = copy
            links[new] = found
        self.last = new
        return sizes[links[new]]

    def match(self, words: list[int]) -> list[int]:
        """For each word of another text, the longest passage ending there that the automaton has."""
        state = size = 0
        lengths = []
        for word in words:
            while state and word not in self.moves[state]:
                state = self.links[state]
                size = self.sizes[state]
            if word in self.moves[state]:
                state = self.moves[state][word]
                size += 1
            lengths.append(size)
        return lengths


def matching_statistics(stretches: list[list[int]]) -> list[list[int]]:
    """For each word of each stretch, the longest passage ending there that was read before."""
    found: list[list[int]] = [[] for _ in stretches]
    at = 0
    while at < len(stretches):
        automaton, to, size = Automaton(), at, 0
        while to < len(stretches) and (to == at or size + len(stretches[to]) <= SHARD_WORDS):
            known = [automaton.add(word) for word in stretches[to]]
            found[to] = [max(pair) for pair in zip(found[to], known)] if found[to] else known
            size += len(known)
            to += 1
            automaton.add(-to)  # no passage goes across the end of a stretch
        for later in range(to, len(stretches)):
            known = automaton.match(stretches[later])
            found[later] = [max(pair) for pair in zip(found[later], known)] if found[later] else known
        at = to
    return found


def repeated_spans(rows: DataFrame) -> DataFrame:
    """``(id, span)`` for passages to remove; ``span`` is first word times 2**31 plus number of words."""
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    twice = spark.sparkContext.broadcast(repeated_anchors(rows, parts))
    columns = "part int, anchor binary, doc binary, start binary, size binary, words binary"
    names = ["part", "anchor", "doc", "start", "size", "words"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(twice.value, np.uint8)
        for number, batch in enumerate(batches):
            ids, found = batch.column(0).to_numpy(), []
            for low, _, words in word_blocks(batch.column(1)):
                starts, sizes, anchors = _stretches(words)
                keep = np.ones(len(starts), bool)
                for place in _places(anchors):
                    keep &= np.bitwise_and(bits[place >> np.uint64(3)], np.uint8(128) >> (place & np.uint64(7)).astype(np.uint8)) > 0
                starts, sizes, anchors = starts[keep], sizes[keep], anchors[keep]
                text = np.searchsorted(words.first, starts, "right") - 1
                found.append((anchors, ids[low + text], starts - words.first[text], sizes,
                              words.hashes[_spread(starts, sizes)]))
            if not found:
                continue
            anchor, doc, start, size, hashes = (np.concatenate(x) for x in zip(*found))
            begin = np.cumsum(size) - size
            kept, later = _later_copies(anchor, _contents(hashes, begin, size), doc, start, size)
            part = (mix(anchor[kept]) % np.uint64(parts)).astype(np.int64)
            kept, part = kept[np.argsort(part, kind="stable")], np.sort(part)
            start, size = start.astype(np.int32), size.astype(np.int32)
            out = [[number % parts, b"", doc[later].tobytes(), start[later].tobytes(), size[later].tobytes(), b""]]
            for some in np.split(kept, np.flatnonzero(np.diff(part)) + 1) if len(kept) else []:
                out.append([int(mix(anchor[some[:1]])[0] % np.uint64(parts)), anchor[some].tobytes(), doc[some].tobytes(),
                            start[some].tobytes(), size[some].tobytes(), _pack(hashes[_spread(begin[some], size[some])])])
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in out], pa.int32()),
                 *[pa.array([x[i] for x in out], pa.binary()) for i in range(1, 6)]], names=names)

    def spans(doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start * 2**31 + size)], names=["id", "span"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for row in batch.to_pylist():
                numbers = [np.frombuffer(row["doc"], np.int64),
                           *[np.frombuffer(row[name], np.int32).astype(np.int64) for name in ("start", "size")]]
                if row["anchor"]:
                    held.append((np.frombuffer(row["anchor"], np.uint64), *numbers, _unpack(row["words"])))
                else:
                    yield spans(*numbers)
        if not held:
            return
        anchor, doc, start, size, hashes = (np.concatenate(x) for x in zip(*held))
        held.clear()
        begin = np.cumsum(size) - size
        kept, later = _later_copies(anchor, _contents(hashes, begin, size), doc, start, size)
        yield spans(doc[later], start[later], size[later])
        # A stretch that is alone with its anchor can only repeat itself, and then LENGTH of its words occur twice.
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(anchor[kept])) + 1, [len(kept)]]) if len(kept) else [0]
        gone: list[tuple[int, int, int]] = []
        for low, high in itertools.pairwise(bounds):
            some = kept[low:high]
            texts = [hashes[begin[i]:begin[i] + size[i]].tolist() for i in some]
            if len(texts) == 1 and len(set(texts[0])) > len(texts[0]) - LENGTH:
                continue
            for i, lengths in zip(some, matching_statistics(texts)):
                if max(lengths) >= LENGTH:
                    gone += [(doc[i], start[i] + end + 1 - length, length)
                             for end, (length, after) in enumerate(zip(lengths, [*lengths[1:], 0]))
                             if length >= LENGTH and after != length + 1]
        yield spans(*np.array(gone, np.int64).reshape(-1, 3).T)

    return rows.mapInArrow(read, columns).repartitionById(parts, F.col("part")).mapInArrow(match, "id long, span long")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, kept, n_words, n_removed)``: the words left of every text, joined by one space, and counts."""
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    spans = repeated_spans(rows).groupBy("id").agg(F.collect_list("span").alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = batch.column(2).fill_null([])
            numbers, bounds = cuts.flatten().to_numpy(), np.concatenate([[0], np.cumsum(cuts.value_lengths().to_numpy())])
            for low, high, words in word_blocks(batch.column(1)):
                own = numbers[bounds[low]:bounds[high]]
                text = np.repeat(np.arange(high - low), np.diff(bounds[low:high + 1]))
                # Texts under one id share their spans, so a span may pass the end of a shorter one.
                last = words.first[text + 1]
                begin = np.minimum(words.first[text] + (own >> 31), last)
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, begin, 1)
                np.subtract.at(change, np.minimum(begin + (own & (2**31 - 1)), last), 1)
                keep = np.cumsum(change[:-1]) == 0
                left = np.concatenate([[0], np.cumsum(keep)])[words.first]
                size = (words.ends - words.starts + 1)[keep]
                data = np.append(words.data, np.uint8(32))[_spread(words.starts[keep], size)]
                ends = np.concatenate([[0], np.cumsum(size)])
                data[ends[1:] - 1] = 32
                data, ends = data.tobytes(), ends[left].tolist()
                kept = [data[a:max(a, b - 1)] for a, b in itertools.pairwise(ends)]
                counts = np.diff(words.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts),
                     pa.array(counts - np.diff(left))], names=["id", "kept", "n_words", "n_removed"])

    return (rows.join(spans, "id", "left").select("id", "text", "spans")
            .mapInArrow(cut, "id long, kept string, n_words long, n_removed long")
            .withColumn("id", F.nullif("id", F.lit(NO_ID))).withColumnRenamed("id", id_col))
