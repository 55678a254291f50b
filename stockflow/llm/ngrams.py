"""Word-pair language model with interpolated modified Kneser-Ney smoothing.

Words and word pairs of all training texts are counted in Spark.  The tasks of
the last step write the counts as sorted arrays into the shared folder; scoring
tasks map these files into memory and look up whole batches at once, so no
process ever holds the model.  The shared folder must be mounted as a file
system on every machine.

A text is its words, with A-Z in lower case, and one end mark that counts as a
word.  Null and empty texts are the end mark alone.  Words that no training text
has get the share that smoothing leaves for them.

Work is dealt out by the hash of a pair's first word.  A first word that would
fill more than one such part is spread by the hash of the pair.
"""

from __future__ import annotations

import functools
import itertools
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.words import Words, mix, word_blocks
from stockflow.session import scratch_dir

#: Stand for the start and the end of a text among word hashes.
START, END = np.uint64(1), np.uint64(2)
#: Tokens that are looked up at once.
TOKENS = 1 << 20


@dataclass(frozen=True)
class Model:
    """Where the counts lie, and what holds for all of them.

    ``sizes``: words in each part.  ``tokens`` and ``words``: all and distinct
    tokens of the training texts.  ``discounts``: what is taken off counts of 1,
    2 and more, for pairs and for the number of words seen before a word;
    ``pairs``: distinct pairs; ``spare``: the share left for words never seen;
    ``texts``: training texts.
    """

    folder: str
    sizes: tuple[int, ...]
    tokens: int
    words: int
    discounts: tuple[tuple[float, ...], tuple[float, ...]]
    pairs: int
    spare: float
    texts: int


def save(path: str, array: np.ndarray) -> None:
    """Write an array so that it is there whole or not at all, also if a task runs twice."""
    own = f"{path}.{uuid.uuid4().hex}"
    with open(own, "wb") as file:
        np.save(file, array)
    os.replace(own, path)


@functools.lru_cache(maxsize=1 << 14)
def load(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


def sum_equal(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their counts (1 each without ``counts``)."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words with START before and END after each text, and where the texts begin."""
    count = len(words.first) - 1
    cuts = words.first + 2 * np.arange(count + 1)
    tokens = np.full(cuts[-1], START)
    tokens[cuts[1:] - 1] = END
    tokens[np.arange(len(words.hashes)) + 2 * words.texts() + 1] = words.hashes
    return tokens, cuts


def word_part(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (hashes % np.uint64(parts)).astype(np.int64)


def find(folder: str, name: str, part: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in the sorted file of its part, or -1."""
    order, found = np.lexsort((keys, part)), np.full(len(keys), -1)
    for some in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(keys) else []:
        known = load(f"{folder}/{name}-{part[some[0]]}.npy")
        if len(known):
            at = np.minimum(np.searchsorted(known, keys[some]), len(known) - 1)
            found[some] = np.where(known[at] == keys[some], at, -1)
    return found


def _word_ids(folder: str, sizes: tuple[int, ...], hashes: np.ndarray) -> np.ndarray:
    """Number of each word among all words of the model, or -1."""
    some, back = np.unique(hashes, return_inverse=True)
    part = word_part(some, len(sizes))
    at = find(folder, "words", part, some)
    return np.where(at < 0, -1, at + np.concatenate([[0], np.cumsum(sizes)])[part])[back]


def _values(folder: str, sizes: tuple[int, ...], name: str, ids: np.ndarray) -> np.ndarray:
    """Rows of the files ``name`` for word numbers; zeros for -1."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    some, back = np.unique(ids, return_inverse=True)
    cuts = np.searchsorted(some, offsets)
    found = [np.asarray(load(f"{folder}/{name}-{part}.npy")[some[a:b] - offsets[part]])
             for part, (a, b) in enumerate(itertools.pairwise(cuts)) if b > a]
    width = () if name == "counts" else (4,)
    return np.concatenate([np.zeros((int(cuts[0]), *width), np.int64), *found])[back]


def _pair_part(first: np.ndarray, second: np.ndarray, frequent: np.ndarray, parts: int) -> np.ndarray:
    """Part of each pair of word numbers; ``frequent`` marks first words that are spread over all parts."""
    first, second = first.astype(np.uint64), second.astype(np.uint64)
    return (mix(np.where(frequent, mix(first) ^ second, first)) % np.uint64(parts)).astype(np.int64)


def binary_rows(part: np.ndarray, *columns: np.ndarray) -> list[list]:
    """A row for each part: its number and the bytes of its share of the columns."""
    order = np.argsort(part, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []
    return [[int(part[some[0]]), *[column[some].tobytes() for column in columns]] for some in groups]


def _batch(rows: list[list], schema: str) -> pa.RecordBatch:
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = [pa.int32(), *[pa.binary()] * (len(names) - 1)]
    return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=names)


def _discounts(counts: np.ndarray) -> tuple[float, ...]:
    """Discounts of counts 0 to 3 from how many things were counted once, twice, three and four times."""
    if not counts[:2].all():
        return (0.0, 0.5, 0.75, 1.0)
    base = counts[0] / (counts[0] + 2 * counts[1])
    return (0.0, *[float(np.clip(i - (i + 1) * base * counts[i] / max(1, counts[i - 1]), 0.1, i - 0.1)) for i in (1, 2, 3)])


def model_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder in the shared folder, as a path that every machine can open."""
    scheme, _, folder = scratch_dir(spark, purpose).rpartition(":")
    if scheme not in ("", "file"):
        raise ValueError("spark.checkpoint.dir must be on a file system that is mounted on every machine")
    os.makedirs(folder := "/" + folder.lstrip("/"), exist_ok=True)
    return folder


def count_tokens(rows: DataFrame, folder: str, parts: int, tokens: Callable[[Words], np.ndarray]) -> list:
    """Count what ``tokens`` finds in all texts, in the first column of ``rows``.

    Writes ``words`` (sorted hashes) and ``counts`` of each part; returns their sizes and sums.
    """
    schema = "part int, words binary, counts binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sum_equal(tokens(words)) for _, _, words in word_blocks(batch.column(0), lower=True)]
            words, counts = sum_equal(*[np.concatenate(x) for x in zip(*found)]) if found else (np.zeros(0, np.uint64),) * 2
            yield _batch(binary_rows(word_part(words, parts), words, counts.astype(np.int64)), schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = None, []
        for batch in batches:
            for row in batch.to_pylist():
                part = row["part"]
                found.append((np.frombuffer(row["words"], np.uint64), np.frombuffer(row["counts"], np.int64)))
        if found:
            words, counts = sum_equal(*[np.concatenate(x) for x in zip(*found)])
            save(f"{folder}/words-{part}.npy", words)
            save(f"{folder}/counts-{part}.npy", counts)
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([len(words)]), pa.array([int(counts.sum())])],
                                             names=["part", "size", "total"])

    for part in range(parts):  # parts without words have files too
        save(f"{folder}/words-{part}.npy", np.zeros(0, np.uint64))
        save(f"{folder}/counts-{part}.npy", np.zeros(0, np.int64))
    return (rows.mapInArrow(read, schema).repartitionById(parts, F.col("part"))
            .mapInArrow(write, "part long, size long, total long").collect())


def _count_pairs(rows: DataFrame, folder: str, sizes: tuple[int, ...], total: int) -> np.ndarray:
    """Write ``once`` and ``often`` (sorted pairs), ``times`` (counts of the latter) and ``near``.

    ``near`` has for each word how many words were seen before it, and how many
    followed it once, twice and more often.  Returns how many pairs, and how many
    words by the number of words seen before them, have the counts 1, 2, 3, 4 and any.
    """
    parts, offsets = len(sizes), np.concatenate([[0], np.cumsum(sizes)])
    schema, sums = "part int, once binary, often binary, times binary", "part int, word binary, kind binary, number binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, words in word_blocks(batch.column(0), lower=True):
                tokens, cuts = _tokens(words)
                ids = _word_ids(folder, sizes, tokens).astype(np.uint64)
                pairs = ids[:-1] << np.uint64(32) | ids[1:]
                found.append(sum_equal(np.delete(pairs, cuts[1:-1] - 1)))
            if not found:
                continue
            pairs, counts = sum_equal(*[np.concatenate(x) for x in zip(*found)])
            first = (pairs >> np.uint64(32)).astype(np.int64)
            frequent = _values(folder, sizes, "counts", first) > total / parts
            part = _pair_part(first, pairs & np.uint64(2**32 - 1), frequent, parts)
            once = counts == 1
            some = {row[0]: row for row in binary_rows(part[once], pairs[once])}
            more = {row[0]: row for row in binary_rows(part[~once], pairs[~once], counts[~once].astype(np.int64))}
            yield _batch([[p, some.get(p, [p, b""])[1], *more.get(p, [p, b"", b""])[1:]] for p in some.keys() | more.keys()], schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = None, []
        for batch in batches:
            for row in batch.to_pylist():
                part, once = row["part"], np.frombuffer(row["once"], np.uint64)
                found += [(once, np.ones(len(once), np.int64)),
                          (np.frombuffer(row["often"], np.uint64), np.frombuffer(row["times"], np.int64))]
        if not found:
            return
        pairs, counts = sum_equal(*[np.concatenate(x) for x in zip(*found)])
        found.clear()
        save(f"{folder}/once-{part}.npy", pairs[counts == 1])
        save(f"{folder}/often-{part}.npy", pairs[counts > 1])
        save(f"{folder}/times-{part}.npy", counts[counts > 1])
        before, number = sum_equal((pairs & np.uint64(2**32 - 1)).astype(np.int64))
        after, times = sum_equal((pairs >> np.uint64(32)).astype(np.int64) * 4 + np.minimum(counts, 3))
        word, kind = np.concatenate([before, after >> 2]), np.concatenate([np.zeros(len(before), np.int8), (after & 3).astype(np.int8)])
        number = np.concatenate([number, times]).astype(np.int32)
        rows = binary_rows(np.searchsorted(offsets, word, "right") - 1, word.astype(np.uint32), kind, number)
        # Kind 4 carries the counts of counts.
        rows.append([part, b"", b"\x04", np.append(np.bincount(np.minimum(counts, 5), minlength=6)[1:5], len(pairs)).tobytes()])
        yield _batch(rows, sums)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, part, known = None, None, np.zeros(10, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                part = row["part"]
                if near is None:
                    near = np.zeros((sizes[part], 4), np.int64)
                if row["kind"] == b"\x04":
                    known[:5] += np.frombuffer(row["number"], np.int64)
                else:
                    word = np.frombuffer(row["word"], np.uint32).astype(np.int64) - offsets[part]
                    np.add.at(near, (word, np.frombuffer(row["kind"], np.int8)), np.frombuffer(row["number"], np.int32))
        if near is not None:
            save(f"{folder}/near-{part}.npy", near.astype(np.int32))
            known[5:] = np.append(np.bincount(np.minimum(near[:, 0], 5), minlength=6)[1:5], near[:, 0].sum())
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([known.tolist()])], names=["part", "known"])

    for part in range(parts):  # parts without words or pairs have files too
        for name, kind, shape in (("once", np.uint64, 0), ("often", np.uint64, 0), ("times", np.int64, 0), ("near", np.int32, (sizes[part], 4))):
            save(f"{folder}/{name}-{part}.npy", np.zeros(shape, kind))
    rows = (rows.mapInArrow(read, schema).repartitionById(parts, F.col("part")).mapInArrow(write, sums)
            .repartitionById(parts, F.col("part")).mapInArrow(gather, "part int, known array<long>").collect())
    return np.array([row["known"] for row in rows], np.int64).reshape(-1, 10).sum(0)


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Count all texts of ``docs`` and write the model into the shared folder."""
    spark = docs.sparkSession
    folder = model_folder(spark, "language-model")
    rows, parts = docs.select(F.col(text_col).alias("text")), int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = {row["part"]: row for row in count_tokens(rows, folder, parts, lambda words: _tokens(words)[0])}
    sizes = tuple(found[part]["size"] if part in found else 0 for part in range(parts))
    if not found:
        for part, name in itertools.product(range(parts), ("once", "often", "times")):
            save(f"{folder}/{name}-{part}.npy", np.zeros(0, np.int64 if name == "times" else np.uint64))
        return Model(folder, sizes, 0, 0, (_discounts(np.zeros(4)),) * 2, 0, 1.0, 0)
    total = sum(row["total"] for row in found.values())
    known = _count_pairs(rows, folder, sizes, total)
    starts = int(_values(folder, sizes, "counts", _word_ids(folder, sizes, np.array([START])))[0])
    discounts = _discounts(known[:4]), _discounts(known[5:9])
    words, before = sum(sizes) - 1, known[5:9]
    left = discounts[1][1] * before[0] + discounts[1][2] * before[1] + discounts[1][3] * (words - before[0] - before[1])
    return Model(folder, sizes, total - starts, words, discounts, int(known[4]), float(left / known[4]), starts)


def _score_tokens(model: Model, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Training count of each token, and log10 of its probability after the token before it."""
    ids = _word_ids(model.folder, model.sizes, tokens)
    counts = _values(model.folder, model.sizes, "counts", ids)
    if not model.pairs:
        return counts, np.full(len(ids), -np.log10(model.words + 1))
    near = _values(model.folder, model.sizes, "near", ids)
    off_pair, off_word = (np.array(x) for x in model.discounts)
    before = near[:, 0]
    alone = (before - off_word[np.minimum(before, 3)]) / model.pairs + model.spare / (model.words + 1)
    chance = alone.copy()
    at = np.flatnonzero((ids[:-1] >= 0) & (counts[:-1] > 0)) + 1
    first, second, after = ids[at - 1], ids[at], near[at - 1, 1:]
    size = np.maximum(counts[at - 1], 1)
    times = np.zeros(len(at), np.int64)
    both = np.flatnonzero(second >= 0)
    pairs, back = np.unique(first[both].astype(np.uint64) << np.uint64(32) | second[both].astype(np.uint64), return_inverse=True)
    one = (pairs >> np.uint64(32)).astype(np.int64)
    frequent = _values(model.folder, model.sizes, "counts", one) > (model.tokens + model.texts) / len(model.sizes)
    part = _pair_part(one, pairs & np.uint64(2**32 - 1), frequent, len(model.sizes))
    seen = (find(model.folder, "once", part, pairs) >= 0).astype(np.int64)
    place = find(model.folder, "often", part, pairs)
    for p in np.unique(part[place >= 0]):
        some = np.flatnonzero((part == p) & (place >= 0))
        seen[some] = load(f"{model.folder}/times-{p}.npy")[place[some]]
    times[both] = seen[back]
    chance[at] = (times - off_pair[np.minimum(times, 3)]) / size + after @ off_pair[1:] / size * alone[at]
    return counts, np.log10(np.where(tokens == START, 1, chance))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, base_score, score)`` of every whole text.

    ``n_known`` counts tokens that the training texts have.  ``base_score`` is the
    log10 probability by single words with one added to every count, ``score``
    that by the model; perplexity is ``10 ** (-score / n_tokens)``.
    """
    names = [id_col, "n_tokens", "n_known", "base_score", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in word_blocks(batch.column(1), lower=True):
                tokens, cuts = _tokens(words)
                parts = [_score_tokens(model, tokens[max(0, at - 1):at + TOKENS]) for at in range(0, len(tokens), TOKENS)]
                counts, logs = (np.concatenate([p[i][k > 0:] for k, p in enumerate(parts)]) for i in range(2))
                logs[cuts[:-1]] = 0
                base = np.log10((counts + 1) / (model.tokens + model.words + 1))
                base[cuts[:-1]] = counts[cuts[:-1]] = 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], pa.array(np.diff(cuts) - 1), pa.array(np.add.reduceat((counts > 0).astype(np.int64), cuts[:-1])),
                     pa.array(np.add.reduceat(base, cuts[:-1])), pa.array(np.add.reduceat(logs, cuts[:-1]))], names=names)

    rows = docs.select(id_col, F.col(text_col).alias("text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, n_known long, base_score double, score double")
