"""Near duplicates by SimHash fingerprints, found through a vantage-point tree.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
all word shingles of a text.  Texts are linked when few bits differ, and linked
texts form groups.

The tree has eight levels.  Level ``k`` measures the Hamming distance between a
group of eight bits and that level's vantage point, and branches by it.  By the
triangle bound two fingerprints that differ in ``n`` bits have distances that
differ by at most ``n`` over all levels together, so a fingerprint has to ask
only the leaves whose path is that near to its own.  A leaf holds the
fingerprints of one path; those that ask from other leaves overlap its border.
Leaves are spread over the cluster and never gathered.

Equal fingerprints are one row of the tree.  Of the links in a leaf only as many
are given on as keep its fingerprints connected.  Null and empty texts have the
fingerprint zero and are linked like any other.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.components import components
from stockflow.llm.words import word_blocks
from stockflow.session import stage

SEED = 42
LEVELS = 8
#: One vantage point for each level: the value of its eight bits that distances are measured from.
VANTAGE = [0x5A, 0xC3, 0x99, 0x36, 0xE1, 0x1E, 0x78, 0xB4]
#: Pairs that are compared at once within a leaf.
PAIRS = 1 << 20
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint_hashes(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint long)`` of every whole text, with A-Z in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            for low, high, words in word_blocks(batch.column(1), lower=True):
                # The words again, with one space after each.
                size = words.ends - words.starts + 1
                ends = np.cumsum(size)
                source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts - (ends - size), size)
                text = np.append(words.data, np.uint8(32))[source]
                text[ends - 1] = 32
                text, begins, ends = text.tobytes(), (ends - size).tolist(), (ends - 1).tolist()
                found = []
                for first, last in itertools.pairwise(words.first.tolist()):
                    to = max(last - shingle + 1, min(last, first + 1))
                    spans = zip(begins[first:to], [*ends[first + shingle - 1:last], ends[last - 1] if last else 0])
                    hashes = np.array([digest(text[a:b], SEED) for a, b in spans], np.uint64)
                    found.append(fingerprint_hashes(hashes) if len(hashes) else 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], pa.array(np.array(found, np.uint64).view(np.int64))],
                    names=[id_col, "fingerprint"])

    rows = docs.select(id_col, F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, fingerprint long")


def _path(fingerprint: Column) -> Column:
    """The leaf of a fingerprint: its distance on each level, plus two, in four bits each."""
    path = F.lit(0).cast("long")
    for level, point in enumerate(VANTAGE):
        octet = F.shiftrightunsigned(fingerprint, 8 * level).bitwiseAND(F.lit(255)).bitwiseXOR(F.lit(point))
        path = path + F.shiftleft((F.bit_count(octet) + 2).cast("long"), 4 * level)
    return path


def _near_paths(most: int) -> list[int]:
    """What to add to a path for every path within ``most`` of it, of each pair of paths only one way."""
    steps = {(0,) * LEVELS}
    for _ in range(most):
        steps |= {(*s[:i], s[i] + d, *s[i + 1:]) for s in steps for i in range(LEVELS) for d in (-1, 1)}
    return sorted({total for s in steps if (total := sum(d * 16**i for i, d in enumerate(s))) >= 0})


def _leaf_links(member: np.ndarray, asking: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links between a leaf's fingerprints and those that ask, as few as keep them connected."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    found, step = [], max(1, PAIRS // len(member))
    for at in range(0, len(asking), step):
        some = asking[at:at + step]
        i, j = np.nonzero(np.bitwise_count(some[:, None] ^ member[None, :]) <= most)
        for a, b in zip(some[i].tolist(), member[j].tolist()):
            if (x := root(a)) != (y := root(b)):
                parent[x] = y
                found.append((a, b))
    return found


def link_fingerprints(prints: DataFrame, most: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints that differ in at most ``most`` (0 to 2) bits.

    ``prints`` has distinct values in ``fingerprint``.
    """
    if not 0 <= most <= 2:
        raise ValueError("most must be 0, 1 or 2")
    near = F.explode(F.array(*[F.lit(n) for n in _near_paths(most)])).alias("step")
    asked = (prints.select("fingerprint", _path(F.col("fingerprint")).alias("path"), near)
             .select((F.col("path") + F.col("step")).alias("leaf"), (F.col("step") == 0).alias("own"), "fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.uint64)]
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                new = [batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False),
                       batch.column(2).to_numpy().view(np.uint64)]
                kept = [np.concatenate(pair) for pair in zip(kept, new)]
            leaf, own, prints = kept
            edge = np.flatnonzero(leaf[1:] != leaf[:-1]) + 1
            # The last leaf may go on in the next batch.
            cuts = np.concatenate([[0], edge, [len(leaf)] if batch is None else []]).astype(int)
            members = np.concatenate([[0], np.cumsum(own)])
            inside = members[cuts[1:]] - members[cuts[:-1]]
            links = []
            for k in np.flatnonzero((inside > 0) & (np.diff(cuts) > 1)):
                part = slice(cuts[k], cuts[k + 1])
                links += _leaf_links(prints[part][own[part]], prints[part], most)
            kept = [x[cuts[-1]:] for x in kept]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return asked.repartition(parts, "leaf").sortWithinPartitions("leaf").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, fingerprint long, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own included.
    """
    rows = stage(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    prints = stage(rows.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "distinct-fingerprints")
    groups = components(link_fingerprints(prints, most)).withColumnRenamed("node", "fingerprint")
    # A component is named by a fingerprint so far; its smallest id follows from its members.
    named = stage(prints.join(groups, "fingerprint", "left")
                  .withColumn("component", F.coalesce("component", "fingerprint")), "named")
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stage(named.join(stage(smallest, "smallest"), "component").select("fingerprint", "component_id"), "named")
    return rows.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
