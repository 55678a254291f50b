"""Made-up rows with the odd cases that every text operator must handle."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text, lower=False):
    text = text or ""
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)


def rows():
    """``(doc_id, text)``: copies, near copies, shared passages, null, empty, blank and long texts."""
    draw = random.Random(5)
    stock = [f"w{i}" for i in range(400)] + ["the", "of", "ñandú", "Ça", "THE"] * 20
    texts = [" ".join(draw.choices(stock, k=draw.randint(1, 120))) for _ in range(60)]
    passage = " ".join(draw.choices(stock, k=45))
    texts += [f"{t} {passage}\n{t[:50]}" for t in texts[:15]] + texts[:10] + [t + " end" for t in texts[10:20]]
    texts += [None, "", " \n\t", "one", "a b a b " * 30, "x" * 5000, " ".join(draw.choices(stock, k=9000)), "A  b\tC\nd", "\u00a0 \x0b"]
    return [(7 * i, text) for i, text in enumerate(texts)]


def frame(spark, found=None):
    """The rows as a table with a further column whose name operators use themselves."""
    found = rows() if found is None else found
    return spark.createDataFrame([(i, t, "own") for i, t in found], "doc_id long, text string, score string").repartition(3)
