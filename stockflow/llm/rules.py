"""Quality rules combined by weak supervision.

Each rule looks at one measure of a text and finds a clear fault, a doubtful value
or a good one, or abstains.  Expectation-maximisation over the votes of all
documents estimates how often each rule doubts texts that nothing else speaks
against, and so how much its doubts are worth; the posterior probability that a text is good
decides.  A rule that often doubts good texts is outvoted, several doubts add up, and a clear fault decides
alone, however rare it is.  The votes are counted by pattern in Spark, so the estimate uses
every document while the driver sees at most ``4 ** len(RULES)`` counts.

Null and empty texts have no words and fail the plain length check.  Rows that repeat an id are judged one by one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.words import Words, covered, is_space, mix, sums, windows, word_blocks
from stockflow.session import stage

REPEAT_WORDS = 5
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LINE = re.compile(rb"[^\x20\x09-\x0D]")
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_shouts"]


#: What a rule can say about a text.
CLEAR_FAULT, DOUBT, ABSTAIN, GOOD = range(4)


@dataclass(frozen=True)
class Rule:
    """Votes by a ratio: good up to ``good``, a clear fault from ``bad`` on, a doubt in the upper half between, else abstains."""

    name: str
    part: str
    whole: str
    good: float
    bad: float

    def vote(self) -> Column:
        ratio = F.col(self.part) / F.greatest(F.col(self.whole), F.lit(1))
        return (F.when(ratio >= self.bad, CLEAR_FAULT).when(ratio <= self.good, GOOD)
                .when(ratio >= (self.good + self.bad) / 2, DOUBT).otherwise(ABSTAIN))


RULES = [
    Rule("symbols", "n_symbols", "n_words", 0.05, 0.3),
    Rule("repeated lines", "n_dup_lines", "n_lines", 0.25, 0.5),
    Rule("repeated words", "n_repeat_words", "n_words", 0.15, 0.3),
    Rule("capitals", "n_upper", "word_chars", 0.15, 0.4),
    Rule("exclamation marks", "n_shouts", "n_words", 0.05, 0.3),
    Rule("long words", "word_chars", "n_words", 9.0, 15.0),
]


def _repeated_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if _LINE.search(line)]
    return len(lines), len(lines) - len(set(lines))


def _repeated_words(words: Words) -> np.ndarray:
    """Per text: words in runs of REPEAT_WORDS words that the text holds twice or more."""
    keys, inside = windows(words, REPEAT_WORDS)
    twice = np.zeros(len(keys), bool)
    own = np.flatnonzero(inside)
    keys = mix(keys[own] + words.texts()[own].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    twice[own[order[1:][same]]] = True
    twice[own[order[:-1][same]]] = True
    return sums(covered(twice, REPEAT_WORDS, len(words.hashes)), words.first)


def measure(words: Words) -> list[np.ndarray]:
    """The MEASURES of each text, in order."""
    data, cuts = words.data, words.offsets
    view = data.tobytes()
    lines = np.array([_repeated_lines(view[a:b]) for a, b in zip(cuts, cuts[1:])], np.int64).reshape(-1, 2)
    chars = ((data & 0xC0) != 0x80) & ~is_space(data)
    return [np.diff(words.first), sums(chars, cuts), sums(_SYMBOLS[data], cuts), lines[:, 1], _repeated_words(words),
            lines[:, 0], sums((data >= 65) & (data <= 90), cuts), sums(data == 33, cuts)]


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, *MEASURES)`` for every row."""
    def run(batches):
        for batch in batches:
            for low, high, words in word_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], *[pa.array(x, pa.int64()) for x in measure(words)]],
                    names=[id_col, *MEASURES])

    rows = docs.select(id_col, F.col(text_col).alias("text"))
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, " + ", ".join(f"{name} long" for name in MEASURES))


#: Votes of a rule on texts that have its fault, and of every rule on texts that are poor all over.
_ON_FAULT = {CLEAR_FAULT: 0.8, DOUBT: 0.19, ABSTAIN: 1, GOOD: 0.01}
_ON_POOR = {CLEAR_FAULT: 0.1, DOUBT: 0.45, ABSTAIN: 1, GOOD: 0.45}
#: How often a good text shows what counts as a clear fault.
_CLEAR_ON_GOOD = 1e-4
#: No fault is taken to be rarer than this, so that rare ones are judged like common ones.
_LEAST_SHARE = 0.001


def _beliefs(votes: np.ndarray, share: np.ndarray, doubts: np.ndarray) -> np.ndarray:
    """Probability of each class for each pattern: good, one class for each rule's fault, poor all over."""
    on_good = np.select([votes == CLEAR_FAULT, votes == DOUBT, votes == GOOD], [_CLEAR_ON_GOOD, doubts, 1 - doubts], 1.0)
    on_fault, on_poor = (np.array([rates[v] for v in range(4)])[votes] for rates in (_ON_FAULT, _ON_POOR))
    good = np.log(on_good).sum(1)
    # Other rules do not see a text's one fault.
    faults = good[:, None] - np.log(on_good) + np.log(on_fault)
    logs = np.log(share) + np.column_stack([good, faults, np.log(on_poor).sum(1)])
    chance = np.exp(logs - logs.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def good_probabilities(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> np.ndarray:
    """Posterior probability of a good text for each pattern of votes, by expectation-maximisation.

    ``votes`` has a row for each pattern and a column for each rule, ``counts`` the texts with it.  Learned are the
    shares of the classes and how often each rule doubts good texts.  An abstention says nothing about a text, and a text
    about which nothing is said counts as good.
    """
    rules = votes.shape[1]
    share, doubts = np.array([0.9, *[0.1 / (rules + 1)] * (rules + 1)]), np.full(rules, 0.02)
    for _ in range(steps):
        belief = _beliefs(votes, share, doubts) * counts[:, None]
        share = np.maximum(belief.sum(0) / counts.sum(), _LEAST_SHARE)
        unaffected = (belief[:, :1] + belief[:, 1:-1].sum(1, keepdims=True)) - belief[:, 1:-1]
        doubts = ((unaffected * (votes == DOUBT)).sum(0) + 0.02) / ((unaffected * ((votes == DOUBT) | (votes == GOOD))).sum(0) + 1)
    share[0] = max(share[0], share[1:].sum())
    return _beliefs(votes, share, doubts)[:, 0]


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, *MEASURES, base_failed, good_probability, kept)`` for every row.

    ``base_failed`` marks texts of under ten words and texts of which over a
    fifth repeats; those are never kept.
    """
    rows = stage(measure_texts(docs, id_col, text_col), "quality-measures")
    pattern = F.concat(*[rule.vote().cast("string") for rule in RULES])
    counted = rows.groupBy(pattern.alias("votes")).count().collect()
    rows = rows.withColumn("votes", pattern)
    if counted:
        votes = np.array([[int(v) for v in row["votes"]] for row in counted])
        good = good_probabilities(votes, np.array([row["count"] for row in counted], float))
        known = F.create_map(*[F.lit(x) for row, p in zip(counted, good) for x in (row["votes"], float(p))])
        rows = rows.withColumn("good_probability", F.element_at(known, F.col("votes")))
    else:
        rows = rows.withColumn("good_probability", F.lit(0.5))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (rows.drop("votes").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5)))
