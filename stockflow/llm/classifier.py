"""Quality classifier on learned subword vectors.

Every word and every short run of bytes of a text falls into a hash bucket that
has a learned vector.  A text is the average of its vectors, and a softmax layer
turns that into class probabilities.  Vectors and layer are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled texts
(``sample`` of each label).  After training only the difference of the two
classes matters, so scoring needs one number per bucket; whole texts are scored
in Spark tasks.

Null and empty texts have no vectors: they get the probability of the intercept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.words import Words, word_blocks

#: Hash buckets, length of the vectors, lengths of the byte runs.
BUCKETS, SIZE, GRAMS = 1 << 16, 8, (3, 5)
#: The bucket of every word that only repeats the word before it.
REPEAT = 0


@dataclass
class Model:
    """``weights``: what each bucket adds to the log odds; ``intercept``: log odds of no text at all."""

    weights: np.ndarray
    intercept: float


def features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words and each length of byte runs: the buckets in order and the number of each text's first.

    Runs that reach into the next text are counted with the text in which they start.
    """
    shift = np.uint64(64 - 16)
    whole = (words.hashes >> shift).astype(np.int32)
    whole[1:][words.hashes[1:] == words.hashes[:-1]] = REPEAT
    found = [(whole, words.first)]
    data = np.concatenate([words.data, np.zeros(max(GRAMS), np.uint8)]).astype(np.uint64)
    count = len(words.data)
    for size in GRAMS:
        key = data[:count].copy()
        for i in range(1, size):
            key <<= np.uint64(8)
            key |= data[i:count + i]
        found.append((((key + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int32), words.offsets))
    return found


def text_features(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The buckets of each text and their shares of its features."""
    rows = []
    for text in texts:
        for _, _, words in word_blocks(pa.array([text], pa.string())):
            buckets, counts = np.unique(np.concatenate([b for b, _ in features(words)]), return_counts=True)
            rows.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)))
    return rows


def fit(texts: list[str | None], labels: np.ndarray, epochs: int = 6, rate: float = 8.0, seed: int = 1) -> Model:
    """Train on texts with labels 0 and 1."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    layer, offset = random.normal(0, 0.5, (2, SIZE)).astype(np.float32), np.zeros(2, np.float32)
    rows = text_features(texts)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(rows)):
            buckets, share = rows[i]
            mean = share @ vectors[buckets]
            odds = layer @ mean + offset
            chance = np.exp(odds - odds.max())
            error = chance / chance.sum()
            error[int(labels[i])] -= 1
            pull = error @ layer
            layer -= 0.05 * step * np.outer(error, mean)
            offset -= 0.01 * step * error
            vectors[buckets] -= step * share[:, None] * pull
    return Model((vectors @ (layer[1] - layer[0])).astype(np.float32), float(offset[1] - offset[0]))


def log_odds(model: Model, words: Words) -> np.ndarray:
    """Log odds of label 1 for each text."""
    total, count = np.zeros(len(words.first) - 1), np.zeros(len(words.first) - 1)
    for buckets, first in features(words):
        running = np.concatenate([[0.0], np.cumsum(model.weights[buckets], dtype=np.float64)])
        total += running[first[1:]] - running[first[:-1]]
        count += np.diff(first)
    return model.intercept + total / np.maximum(count, 1)


def train(docs: DataFrame, labels: DataFrame, sample: int = 1500, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> Model:
    """A model from at most ``sample`` labelled documents of each label.

    ``labels`` has ``(id_col, label_col)``; rows without a label are left out.
    The sample is balanced; the intercept is then set for the true shares.
    Without documents of both labels the model gives the known share alone.
    """
    known = labels.select(id_col, F.col(label_col).cast("int").alias("label")).where("label in (0, 1)").distinct()
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64(id_col), id_col).limit(sample) for label in (0, 1)]
    # At most 2 * sample small rows, so they can go to every task.
    rows = (docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), id_col)
            .select("label", "text").orderBy("label", F.xxhash64("text"), "text").collect())
    texts, marks = [row["text"] for row in rows], np.array([row["label"] for row in rows], int)
    prior = np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1))
    if len(set(marks.tolist())) < 2:
        return Model(np.zeros(BUCKETS, np.float32), float(prior))
    model = fit(texts, marks)
    model.intercept += float(prior - np.log(marks.sum() / (len(marks) - marks.sum())))
    return model


def score(docs: DataFrame, model: Model, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and ``score``, the probability of label 1 of the whole text.

    A column of ``docs`` that is already called ``score`` gives way to it.
    """
    keep = [name for name in keep if name != "score"]
    rows = docs.select(F.col(text_col).alias("_scored"), *keep)

    def run(batches):
        for batch in batches:
            for low, high, words in word_blocks(batch.column(0)):
                chance = 1 / (1 + np.exp(-np.clip(log_odds(model, words), -700, 700)))
                yield pa.RecordBatch.from_arrays([*batch.slice(low, high - low).columns[1:], pa.array(chance)],
                                                 names=[*keep, "score"])

    return rows.mapInArrow(run, docs.select(*keep, F.lit(0.0).alias("score")).schema)
