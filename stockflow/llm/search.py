"""Exact top-k search by BM25 with an inverted index and block-max pruning.

Every batch of documents that a task reads is a shard with an index of its own.
Word statistics are those of the whole corpus, so scores of different shards
compare and the best of all shards' answers are the best of the corpus.

The documents are searched in sets that grow fourfold.  After each set the k-th
best score of every query is written beside the queries; later shards skip what
cannot reach it, so the answers that shards give stay in proportion to the queries.

A shard's documents lie in blocks of similar ones.  For each query the highest score that a block
can hold follows from the greatest weight of each word in the block; each
query starts with its most promising block, and any other block is only scored
for the queries whose k-th best score so far it can reach.  Words that few documents have are
scored from their postings, the others from a dense table.  A first pass in single
precision, with room for its rounding, finds the queries that need exact scores of a block.

Weights are rounded to ``STEP``, so sums are exact in any order and equal texts
get equal scores; ties go to the smaller id.  Queries without words, null ones
included, find nothing, and no document without a word of the query is found.
Queries without an id are left out.  Queries that share an id are answered one by
one, each with ranks of its own, and repeated documents are all found.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.ngrams import count_tokens, find, load, model_folder, save, word_part
from stockflow.llm.words import Words, word_blocks
from stockflow.session import stage

K1, B = 1.2, 0.75
STEP = 2.0**-12
#: Documents of a block, queries that are answered together, share of a shard's documents from which a word is dense.
BLOCK, QUERIES, DENSE = 64, 512, 1 / 24
#: Queries whose rare words are looked up at once.
TOGETHER = 16
#: Documents for each task in the first set, and how often the searched part of the corpus grows with every further set.
FIRST, GROWTH = 2048, 4
#: Values that the hash of an id is reduced to when documents are dealt out to the sets.
PLACES = 1 << 30


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct word of every text."""
    texts = words.texts()
    order = np.argsort(words.hashes)
    # Small integers are sorted without comparisons, which makes two sorts faster than one by both columns.
    order = order[np.argsort(texts[order].astype(np.min_scalar_type(len(words.first))), kind="stable")]
    text, term = texts[order], words.hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (term[1:] != term[:-1])])) if len(order) else order
    return text[first], term[first], np.diff(np.append(first, len(order)))


def _all_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``_terms`` of a whole batch, and the number of words of each text."""
    found, sizes = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))], [np.zeros(0, np.int64)]
    for low, _, words in word_blocks(texts, lower=True):
        text, term, count = _terms(words)
        found.append((text + low, term, count))
        sizes.append(np.diff(words.first))
    return *(np.concatenate(x) for x in zip(*found)), np.concatenate(sizes)


def _postings(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class Shard:
    """Inverted index of one batch of documents."""

    def __init__(self, texts: pa.Array, mean_size: float) -> None:
        text, term, count, sizes = _all_terms(texts)
        weight = count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[text] / mean_size))
        order = np.argsort(term, kind="stable")
        self.docs, self.weights = text[order], np.round(weight[order] / STEP) * STEP
        self.terms, self.starts, self.counts = np.unique(term[order], return_index=True, return_counts=True)
        self.blocks = -(-len(texts) // BLOCK)
        self.width = self.blocks * BLOCK
        dense = np.flatnonzero(self.counts > len(texts) * DENSE)
        self.row = np.full(len(self.terms), -1)
        self.row[dense] = np.arange(len(dense))
        # Weights are below 4 and multiples of STEP, so single precision holds them exactly.
        self.table = np.zeros((len(dense), self.width), np.float32)
        at = _postings(self.starts[dense], self.counts[dense])
        self.table[np.repeat(np.arange(len(dense)), self.counts[dense]), self.docs[at]] = self.weights[at]
        self._gather_similar(len(texts))
        table = self.table.reshape(len(dense), self.blocks, BLOCK)
        self.most = table.max(2).astype(float) if len(dense) else np.zeros((0, self.blocks))
        self.table = np.ascontiguousarray(table.transpose(1, 0, 2))

    def _gather_similar(self, count: int) -> None:
        """Put documents with the same common words next to each other, which lowers the bounds of most blocks.

        Every document goes to the nearest of evenly spaced ones; ``numbers`` keeps what stood at each place.
        """
        self.numbers = np.arange(self.width)
        if len(self.table):
            rarity = np.log(count / self.counts[self.row >= 0])
            vectors = (self.table[:, :count] * rarity[:, None]).astype(np.float32)
            vectors /= np.maximum(np.linalg.norm(vectors, axis=0), 1e-6)
            self.numbers[:count] = np.argsort((vectors[:, ::BLOCK].T @ vectors).argmax(0), kind="stable")
            self.table = self.table[:, self.numbers]
            places = np.empty_like(self.numbers)
            places[self.numbers] = np.arange(self.width)
            self.docs = places[self.docs]

    def search(self, cuts: np.ndarray, terms: np.ndarray, weights: np.ndarray, floor: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and numbers of the best ``k`` documents of each query that reach its ``floor``; scores of zero are no answers."""
        count = len(cuts) - 1
        query = np.repeat(np.arange(count), np.diff(cuts))
        at = np.minimum(np.searchsorted(self.terms, terms), max(0, len(self.terms) - 1))
        known = np.flatnonzero(self.terms[at] == terms) if len(self.terms) else np.zeros(0, np.int64)
        query, at, weights = query[known], at[known], weights[known]
        row = self.row[at]
        wanted = np.zeros((count, len(self.most)))
        wanted[query[row >= 0], row[row >= 0]] = weights[row >= 0]
        rare = row < 0
        query, at, weights = query[rare], at[rare], weights[rare]
        scores = np.empty((count, self.blocks, BLOCK))
        for low in range(0, count, TOGETHER):  # few at once, so that sums stay in the processor's cache
            high = min(low + TOGETHER, count)
            own = slice(*np.searchsorted(query, [low, high]))
            sizes = self.counts[at[own]]
            places = _postings(self.starts[at[own]], sizes)
            sums = np.bincount(np.repeat((query[own] - low) * self.width, sizes) + self.docs[places],
                               np.repeat(weights[own], sizes) * self.weights[places], (high - low) * self.width)
            scores[low:high] = sums.reshape(high - low, self.blocks, BLOCK)
        bound = wanted @ self.most + scores.max(2)
        best, found, limit = np.zeros((count, k)), np.full((count, k), self.width), floor.copy()
        rough = wanted.astype(np.float32)
        # Rounding lowers a sum of positive products by less than this share.
        room = 1 - (len(self.most) + 8) * 2.0**-23

        def visit(block: int, some: np.ndarray) -> None:
            near = (rough[some] @ self.table[block] + scores[some, block]).max(1)
            some = some[(near >= limit[some] * room) & (near > 0)]
            if not len(some):
                return
            new = wanted[some] @ self.table[block].astype(float) + scores[some, block]
            new = np.concatenate([best[some], new], 1)
            numbers = self.numbers[block * BLOCK:(block + 1) * BLOCK]
            docs = np.concatenate([found[some], np.broadcast_to(numbers, (len(some), BLOCK))], 1)
            order = np.lexsort((docs, -new), axis=1)[:, :k]
            best[some], found[some] = np.take_along_axis(new, order, 1), np.take_along_axis(docs, order, 1)
            limit[some] = np.maximum(limit[some], best[some, -1])

        if self.blocks:
            first = bound.argmax(1)
            for block in np.unique(first):
                visit(block, np.flatnonzero((first == block) & (bound[:, block] >= limit) & (bound[:, block] > 0)))
            bound[np.arange(count), first] = 0
        for block in np.argsort(-bound.max(0), kind="stable") if count else []:
            # A score equal to the limit may be a tie with a smaller number.
            some = np.flatnonzero((bound[:, block] >= limit) & (bound[:, block] > 0))
            if len(some):
                visit(block, some)
        best[best < floor[:, None]] = 0
        return best, found


def top_documents(queries: DataFrame, docs: DataFrame, k: int = 10, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(query_id, id, rank, score)``: the ``k`` best rows of ``docs`` for the whole text of each query.

    A word that a query repeats counts as often as it stands there.
    """
    spark = docs.sparkSession
    folder, parts = model_folder(spark, "search"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    count = rows.count()

    def distinct(words: Words) -> np.ndarray:
        # The words of texts also give the total length, under a hash of its own.
        return np.concatenate([_terms(words)[1], np.zeros(len(words.hashes), np.uint64)])

    count_tokens(rows, folder, parts, distinct)
    lengths = load(f"{folder}/words-0.npy")
    words = int(load(f"{folder}/counts-0.npy")[0]) if len(lengths) and lengths[0] == 0 else 0
    mean_size = max(1.0, words / max(1, count))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, term, often, _ = _all_terms(batch.column(0))
            some, back = np.unique(term, return_inverse=True)
            part = word_part(some, parts)
            place, known = find(folder, "words", part, some), np.zeros(len(some))
            for p in np.unique(part[place >= 0]):
                own = np.flatnonzero((part == p) & (place >= 0))
                known[own] = load(f"{folder}/counts-{p}.npy")[place[own]]
            weight = np.round(np.log(1 + (count - known + 0.5) / (known + 0.5)) / STEP) * STEP
            cuts = np.searchsorted(text, np.arange(len(batch) + 1))
            names = []
            for low in range(0, len(batch), QUERIES):
                high = min(low + QUERIES, len(batch))
                own = slice(cuts[low], cuts[high])
                names.append(f"{folder}/queries-{uuid.uuid4().hex}")
                save(f"{names[-1]}-cuts.npy", cuts[low:high + 1] - cuts[low])
                save(f"{names[-1]}-terms.npy", term[own])
                save(f"{names[-1]}-weights.npy", (weight[back] * often)[own])
                save(f"{names[-1]}-ids.npy", batch.column(1)[low:high].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["name"])

    asked = queries.where(F.col(id_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id"))
    blocks = [row["name"] for row in asked.mapInArrow(prepare, "name string").collect()]

    def search(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # In the order of their ids, so that ties within a shard go to the smaller one.
            batch = batch.sort_by("id")
            shard, ids = Shard(batch.column(0), mean_size), batch.column(1)
            for number, name in enumerate(blocks):
                cuts, terms, weights, of = (load(f"{name}-{part}.npy") for part in ("cuts", "terms", "weights", "ids"))
                known = f"{name}-floor-{turn}.npy"
                floor = load(known) if os.path.exists(known) else np.zeros(len(of))
                scores, found = shard.search(cuts, terms, weights, floor, k)
                query, place = np.nonzero(scores > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query + number * QUERIES), pa.array(of[query]), ids.take(pa.array(found[query, place])),
                     pa.array(scores[query, place])], names=["query", "query_id", "id", "score"])

    def floor_writer(turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def write(last: pd.DataFrame) -> pd.DataFrame:
            name = blocks[last["query"].iloc[0] // QUERIES]
            floor = np.zeros(len(load(f"{name}-ids.npy")))
            floor[last["query"] % QUERIES] = last["score"]
            save(f"{name}-floor-{turn}.npy", floor)
            return last[:0]
        return write

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"query long, query_id long, id {kind}, score double"
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    place = F.pmod(F.xxhash64("id"), F.lit(PLACES))
    tasks, cores = rows.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    best, turn, low, reach = spark.createDataFrame([], schema), 0, 0, FIRST * cores
    while True:
        high = min(PLACES, -(-reach * PLACES // max(1, count)))
        some = rows.where((place >= low) & (place < high)).coalesce(max(1, min(tasks, max(cores, tasks * (high - low) // PLACES))))
        found = some.mapInArrow(lambda batches, turn=turn: search(batches, turn), schema)
        best = best.union(found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if high == PLACES:
            return best.select("query_id", F.col("id").alias(id_col), "rank", "score")
        best, turn, low, reach = stage(best, "best-so-far"), turn + 1, high, reach * GROWTH
        (best.where(F.col("rank") == k).select("query", "score").groupBy(F.floor(F.col("query") / QUERIES))
         .applyInPandas(floor_writer(turn), "query long, score double")
         .write.format("noop").mode("overwrite").save())
        best = best.drop("rank")
