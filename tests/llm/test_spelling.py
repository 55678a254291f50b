"""Spelling groups against trying every edit of every word."""

import random
import re
from collections import Counter

import odd_texts
import pytest

from stockflow.llm import spelling


def plain_groups(counts):
    letters = sorted({c for word in counts for c in word})

    def near(word):
        edits = {word[:i] + c + word[i + cut:] for i in range(len(word) + 1) for cut in (0, 1) for c in ["", *letters]}
        return sorted((-counts[w], w) for w in edits - {word} if w in counts)

    found = {word: near(word) for word in counts}
    form = {word: n[0][1] if n and -n[0][0] >= 5 * counts[word] else None for word, n in found.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(found[w]), counts.get(form[w])) for w in counts}


def invented_words():
    """Made-up words, their misspellings in several steps, and words with the same letters in another order."""
    draw = random.Random(8)
    counts = Counter({"aaaaaa": 7, "aaaaaaa": 40, "abaaaaa": 7, "ééàüñö": 9, "éàüñö": 50, "ß" * 300: 30, "ß" * 299 + "a": 5})
    for _ in range(150):
        word = "".join(draw.choices("etaoinshrdÀé", k=draw.randint(6, 12)))
        for _ in range(5):
            counts[word] += draw.choice([5, 8, 30, 200, 5000])
            place = draw.randrange(len(word))
            word = word[:place] + draw.choice(["", "e", "t", word[place] + "a"]) + word[place + 1:]
        counts["".join(draw.sample(word, len(word)))] += 6
    return counts


@pytest.mark.parametrize("tile", [4096, 2])
def test_groups_equal_trying_every_edit(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    counts = invented_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    rows = spelling.group_spellings(words).collect()
    assert len(rows) == len(counts) and {tuple(r) for r in rows} == plain_groups(counts)
    assert spelling.group_spellings(words.limit(0)).collect() == []


def test_words_are_counted_over_whole_texts(spark):
    found = odd_texts.rows()
    got = {r.word: r.n for r in spelling.count_words(odd_texts.frame(spark, found), least_letters=3, least_count=2).collect()}
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t in found for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert got == {w: n for w, n in words.items() if len(w) >= 3 and n >= 2}
