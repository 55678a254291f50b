"""Groups the spelling variants of words: rare words that are one edit away from a much more frequent one.

``count_words`` counts the words of all texts; ``group_spellings`` finds every pair of
words that differ by one inserted, deleted or replaced letter and follows each rare word
to the frequent form that it is probably a misspelling of.

Pairs are found by comparing letter counts.  One edit changes a word's letter counts by a squared
distance of two at most, and the distances of two whole blocks of words are one matrix
product.  Words are dealt to blocks by how many letters of six groups they have (together
their length); a word one edit away is in the same block or in one that differs by a letter of one
group or by one for another.  Each word visits those of its neighbours that come later, so every pair
meets once.  What the product leaves is then compared letter by letter.

A large block is dealt to several tasks, so a task holds ``TILE`` words and a batch of visitors at a time.
Words consist of Latin letters up to U+00FF; texts without any, null texts and empty tables give no words.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.session import stage

#: What a word consists of.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words of a block that one task compares at once with the block's visitors.
TILE = 4096
#: Letters of each group that blocks are built from, alike frequent together; all others are in the last one.
GROUPS = ("etjxz", "anqk", "iosw", "rlcv", "dhumb")
_GROUP = np.full(256, len(GROUPS))
for _number, _letters in enumerate(GROUPS):
    _GROUP[list(_letters.encode())] = _number
#: Changes of a block's counts that lead to the later blocks with words one edit away.
_UNIT = np.eye(len(GROUPS) + 1, dtype=np.int32)
_STEPS = np.concatenate([0 * _UNIT[:1], _UNIT, [a - b for a, b in itertools.combinations(_UNIT, 2)]])


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts, A-Z counting as lower case; short and rare words are left out."""
    words = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"({LETTERS})"), F.lit(1))).alias("word"))
    return (words.select(F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word"))
            .where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def _flat(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words as bytes, and how many each has."""
    found = [word.encode("latin-1") for word in words.to_pylist()]
    return np.frombuffer(b"".join(found), np.uint8), np.fromiter(map(len, found), np.int64, len(found))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word for its own block and for the later ones that it visits."""
    for batch in batches:
        letters, lengths = _flat(batch.column(0))
        owner = np.repeat(np.arange(len(lengths)), lengths)
        counts = np.bincount(owner * len(_UNIT) + _GROUP[letters], minlength=len(lengths) * len(_UNIT))
        counts = counts.reshape(-1, len(_UNIT)).astype(np.int32)
        for number, step in enumerate(_STEPS):
            goal = counts + step
            inside = np.flatnonzero((goal >= 0).all(1))
            goal = np.ascontiguousarray(goal[inside])
            blocks = pa.Array.from_buffers(pa.binary(goal.shape[1] * 4), len(goal), [None, pa.py_buffer(goal)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [blocks, pa.array(np.full(len(inside), number == 0)), *(c.take(pa.array(inside)) for c in batch.columns)],
                names=["block", "own", "word", "n"])


class _Block:
    """Words with their letters and letter counts, ready to be compared."""

    def __init__(self, words: pa.Array, counts: pa.Array):
        self.words, self.n = words, counts
        letters, self.lengths = _flat(words)
        owner = np.repeat(np.arange(len(words)), self.lengths)
        self.flat, self.starts = letters, np.cumsum(self.lengths) - self.lengths
        self.bags = np.bincount(owner * 256 + letters, minlength=len(words) * 256).reshape(-1, 256).astype(np.float32)

    def matrix(self, rows: np.ndarray, width: int) -> np.ndarray:
        """The letters of some words, with zeros behind them."""
        place = np.arange(width)
        inside = place < self.lengths[rows, None]
        found = self.flat[np.where(inside, self.starts[rows, None] + place, 0)]
        return np.where(inside, found, 0)


def _one_edit(a: _Block, i: np.ndarray, b: _Block, j: np.ndarray) -> np.ndarray:
    """Whether the words ``i`` of one block and ``j`` of another differ by exactly one edit."""
    width = int(max(a.lengths[i].max(), b.lengths[j].max())) + 1
    longer = a.lengths[i] >= b.lengths[j]
    first, second = a.matrix(i, width), b.matrix(j, width)
    long_, short = np.where(longer[:, None], first, second), np.where(longer[:, None], second, first)
    place = np.argmax(long_ != short, axis=1)  # No word is paired with itself, so they differ somewhere.
    behind = np.arange(width - 1) >= place[:, None]
    replaced = ((long_[:, 1:] == short[:, 1:]) | ~behind).all(1)
    inserted = ((long_[:, 1:] == short[:, :-1]) | ~behind).all(1)
    return np.where(a.lengths[i] == b.lengths[j], replaced, inserted)


def near_words(own: _Block, visitors: _Block, same_block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the words of both blocks that are one edit apart; pairs within one block come once."""
    squares = (own.bags ** 2).sum(1)[:, None] + (visitors.bags ** 2).sum(1) - 2 * own.bags @ visitors.bags.T
    i, j = np.nonzero(squares <= 2)
    if same_block.any() and len(i):
        names = own.words.take(pa.array(i)).to_pylist(), visitors.words.take(pa.array(j)).to_pylist()
        kept = ~same_block[j] | np.fromiter((x < y for x, y in zip(*names)), bool, len(i))
        i, j = i[kept], j[kept]
    if not len(i):
        return i, j
    parts = [_one_edit(own, i[k:k + 65536], visitors, j[k:k + 65536]) for k in range(0, len(i), 65536)]
    near = np.concatenate(parts)
    return i[near], j[near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair, from rows sorted by block and tile with a tile's own words first."""
    key, own, waiting = None, None, []
    for batch in batches:
        keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        mine = batch.column(2).to_numpy(zero_copy_only=False)
        at = 0
        for found, group in itertools.groupby(keys):
            to = at + sum(1 for _ in group)
            if found != key:
                key, own, waiting = found, None, []
            middle = at + int(mine[at:to].sum())
            if middle > at:
                waiting.append(batch.slice(at, middle - at))
            if to > middle and waiting:
                if own is None:
                    table = pa.Table.from_batches(waiting).combine_chunks()
                    own = _Block(table["word"].combine_chunks(), table["n"].combine_chunks())
                guests = batch.slice(middle, to - middle)
                visitors = _Block(guests.column(3), guests.column(4))
                i, j = near_words(own, visitors, guests.column(5).to_numpy(zero_copy_only=False))
                if len(i):
                    i, j = pa.array(i), pa.array(j)
                    a, b, n, m = own.words.take(i), visitors.words.take(j), own.n.take(i), visitors.n.take(j)
                    yield pa.RecordBatch.from_arrays([pa.concat_arrays([a, b]), pa.concat_arrays([b, a]), pa.concat_arrays([m, n])],
                                                     names=["word", "near", "near_n"])
            at = to


def near_pairs(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: all pairs of ``words`` (``word, n``) that are one edit apart, in both directions."""
    placed = words.select("word", "n").mapInArrow(_place, "block binary, own boolean, word string, n long")
    sizes = placed.where("own").groupBy("block").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles")).where("tiles > 1")
    tiles = F.coalesce("tiles", F.lit(1))
    own = F.when(F.col("own"), F.array(F.pmod(F.xxhash64("word"), tiles).cast("int")))
    # A word is a visitor of its own block too.
    dealt = (placed.join(sizes, "block", "left")
             .select("block", "own", "word", "n", own.alias("home"), F.sequence(F.lit(0), (tiles - 1).cast("int")).alias("all_tiles"))
             .select("block", "word", "n", "own", F.inline(F.concat(
                 F.transform(F.coalesce("home", F.array().cast("array<int>")), lambda t: F.struct(t.alias("tile"), F.lit(True).alias("first"))),
                 F.transform("all_tiles", lambda t: F.struct(t.alias("tile"), F.lit(False).alias("first")))))))
    return (dealt.repartition("block", "tile").sortWithinPartitions("block", "tile", F.desc("first"))
            .select("block", "tile", "first", "word", "n", "own")
            .mapInArrow(_compare, "word string, near string, near_n long"))


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word.

    ``n_near`` words are one edit away.  ``form`` is the most frequent of these (of equally frequent ones the
    first by code points) if it occurs ``ratio`` times as often as the word or more.  ``root`` is where the
    forms of forms end, the word itself without any.
    """
    words = stage(words, "words")
    best = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near_n = -F.col("best.col1")
    fits = near_n >= ratio * F.col("n")
    forms = stage(words.join(best, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(fits, near_n).alias("form_n")), "spellings")

    # Each form is ``ratio`` times as frequent, so chains are short; every round doubles what is followed.
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        joined = stage(links.join(onward, "root", "left"), "spelling-roots")
        links = joined.select("word", F.coalesce("onward", "root").alias("root"))
        if joined.where("onward IS NOT NULL").isEmpty():
            break
    return forms.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
