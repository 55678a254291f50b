"""Classifier, language model, URL filter and quality rules on small made-up texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from odd_texts import frame, rows, words
from pyspark.sql import functions as F

from stockflow.llm import classifier, ngrams, rules, urls


def test_classifier_on_held_out_texts(spark):
    draw = random.Random(2)
    good = [" ".join(draw.choices(["river", "stone", "walks", "evening", "quiet"], k=60)) for _ in range(60)]
    bad = [" ".join(w + "$$" for w in text.split()) for text in good[:20]] + [f"{w} " * 40 for w in "abcdefghij"]
    found = [(i, t) for i, t in enumerate(good + bad)]
    docs = frame(spark, [*found, (900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i < 60)) for i, _ in found if i % 3] + [(1, None)], "doc_id long, quality int")
    model = classifier.train(docs, labels)
    got = {r.doc_id: r.score for r in classifier.score(docs, model, docs.columns).collect()}
    assert all((got[i] >= 0.5) == (i < 60) for i, _ in found)
    assert 0 <= got[900] == got[901] <= 1
    alone = classifier.train(docs, labels.where("quality = 1"))
    assert classifier.score(docs.limit(0), alone, ["doc_id"]).count() == 0


def test_language_model_matches_its_formula(spark):
    texts = {i: words(t, lower=True) + ["</s>"] for i, t in rows()}
    seen = [t for i, t in texts.items() if i % 2]
    count, pairs = Counter(w for t in seen for w in t), Counter(p for t in seen for p in zip(["<s>", *t], t))
    before, history = Counter(w for _, w in pairs), Counter(h for t in seen for h in ["<s>", *t[:-1]])
    off, off_word = (ngrams._discounts(np.array([Counter(c.values())[i] for i in (1, 2, 3, 4)])) for c in (pairs, before))
    left, spare = defaultdict(float), sum(off_word[min(n, 3)] for n in before.values()) / len(pairs)
    for (h, _), n in pairs.items():
        left[h] += off[min(n, 3)]

    def chance(h, w):
        alone = (before[w] - off_word[min(before[w], 3)]) / len(pairs) + spare / (len(count) + 1)
        return (pairs[h, w] - off[min(pairs[h, w], 3)] + left[h] * alone) / history[h] if h in history else alone

    assert math.isclose(sum(chance("the", w) for w in [*count, "never seen"]), 1)
    docs = frame(spark)
    for r in ngrams.score(docs, ngrams.train(docs.where("doc_id % 2 = 1"))).collect():
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in count for w in own))
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 1) / (count.total() + len(count) + 1)) for w in own))
        assert math.isclose(r.score, sum(math.log10(chance(h, w)) for h, w in zip(["<s>", *own], own)))
    empty = ngrams.train(docs.limit(0))
    assert {r.n_known for r in ngrams.score(docs, empty).collect()} == {0}


def test_url_rules_and_classifier(spark):
    pages = [(1, "https://a.example.net/en/1", "example.net/en/", "allow"), (2, "http://EXAMPLE.net/de/1", "net/", "block"),
             (3, "http://x.example.com/de/2?q", "example.com/de/", "block"), (4, "http://badexample.com/de/2", None, "allow"),
             (5, "http://x.org/fr/", "org/fr/", "allow"), (6, None, None, None), (7, "no scheme", None, None),
             (8, "https://casino-pills.example.org/en/3", None, "block"), (9, "https://river-library.example.org/en/3", None, "allow"),
             (10, "http://net", None, None), (10, "x://h#/net/", None, None)]
    table = spark.createDataFrame([(i, u, "own") for i, u, *_ in pages], "page_id long, url string, host string")
    got = urls.judge_urls(table, urls.labelled_urls(spark)).collect()
    found = {r.page_id: r for r in got}
    for page, _, rule, verdict in pages[:9]:
        assert found[page].rule == rule and verdict in (None, found[page].verdict)
    assert (found[6].host, found[6].path, found[3].host, found[3].path) == ("", "", "x.example.com", "/de/2")
    assert len(got) == len(pages) and {r.host for r in got if r.page_id == 10} == {"net", "h"}


def test_url_classifier_on_names_it_was_not_trained_on(spark):
    table = urls.labelled_urls(spark).withColumn("page_id", F.monotonically_increasing_id()).cache()
    held_out = F.pmod(F.crc32(F.col("name").cast("binary")), F.lit(5)) == 0
    got = urls.judge_urls(table.where(held_out), table.where(~held_out), rules=[("allow", "no.such.host", "/")]).join(table, "page_id")
    right = {r.blocked: r.right for r in got.groupBy("blocked").agg(
        F.avg((F.col("verdict") == F.when(F.col("blocked") == 1, "block").otherwise("allow")).cast("int")).alias("right")).collect()}
    assert right[0] > 0.75 and right[0] + right[1] > 1.25


@pytest.mark.parametrize("texts", [1000, 50_000, 10**8])
def test_one_clear_fault_is_judged_alike_however_common_it_is(texts):
    clear, abstain, good = rules.CLEAR_FAULT, rules.ABSTAIN, rules.GOOD
    votes = np.array([[good] * 6, [clear, *[good] * 5], [good, clear, *[good] * 4], [abstain, *[good] * 5], [abstain] * 6])
    for share in (1e-7, 0.005, 0.01, 0.1, 0.3):
        found = rules.good_probabilities(votes, texts * np.array([0.68 - share, share, 0.3, 0.01, 0.01]))
        assert (found >= 0.5).tolist() == [True, False, False, True, True]


def test_unreliable_rule_is_outvoted_and_reliable_one_is_not():
    # Made-up votes: the first rule doubts a fifth of the good texts; the second doubts only where its fault is common too.
    draw = np.random.default_rng(4)
    votes = np.full((50_000, 6), rules.GOOD)
    votes[draw.random(50_000) < 0.2, 0] = rules.DOUBT
    votes[:2000, 1], votes[2000:2500, 1] = rules.CLEAR_FAULT, rules.DOUBT
    votes[2500:2600] = rules.DOUBT
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = rules.good_probabilities(patterns, counts.astype(float))[place.reshape(-1)] >= 0.5
    assert found[2600:].all() and (votes[2600:, 0] == rules.DOUBT).sum() > 9000
    assert not found[:2600].any()


def test_quality_measures_and_verdicts(spark):
    draw = random.Random(3)
    clean = [" ".join(draw.choices([f"word{i}" for i in range(500)], k=80)) for _ in range(80)]
    faulty = [t.replace(" ", "$$ ") for t in clean[:4]] + [t.upper().replace(" ", "!! ") for t in clean[4:8]]
    found = [(i, t) for i, t in enumerate([*clean, *faulty, *(t for _, t in rows()[-9:])])]
    got = {r.doc_id: r for r in rules.judge_quality(frame(spark, found)).collect()}
    assert all(got[i].kept == (i < 80) for i in range(88))
    for doc, text in found:
        own = words(text)
        runs = Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
        twice = {i + j for i in range(len(own) - 4) if runs[tuple(own[i:i + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(own), sum(map(len, own)), len(twice), len(lines) - len(set(lines)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
    assert rules.judge_quality(frame(spark, [])).count() == 0
