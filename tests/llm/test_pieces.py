"""SentencePiece ids against the library itself."""

import os
import random

import odd_texts
import pytest
import sentencepiece

from stockflow.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def test_ids_equal_the_librarys(library):
    vocabulary = pieces.load_vocabulary(library.serialized_model_proto())
    draw = random.Random(1)
    letters = "abcdeghinorstuABCTthe   \n\t.,;:()<>=+-0123456789éñüß中国的是пр😀ａ\x00"
    texts = ["".join(draw.choices(some, k=draw.randint(1, 200)))
             for some in (letters, "aeinth ", "th ", ["-", "=", "_", " ", "*"]) for _ in range(500)]
    texts += [" " * n + word for n in range(70) for word in ("", "a", "the", "日")]
    texts += [None, "", "▁▁a b▁c", "<s></s><unk><0x41>", " " * 50_001 + "the", "a" * 50_001, "ab" * 30_000]
    got = pieces.encode_texts(vocabulary, texts, end=True).to_pylist()
    assert got == [library.encode(text or "", add_eos=True) for text in texts]


def test_table_round_trip(spark, library, model_file):
    found = odd_texts.rows() + [(7, "again, under a repeated id"), (None, "no id")]
    docs = odd_texts.frame(spark, found)
    got = sorted(map(str, pieces.round_trip(docs, model_file, end=True).collect()))
    ids = [(number, library.encode(text or "", add_eos=True)) for number, text in found]
    want = spark.createDataFrame([(n, i, library.decode(i)) for n, i in ids], "doc_id long, ids array<int>, decoded string")
    assert got == sorted(map(str, want.collect()))
    assert pieces.encode(docs.limit(0), model_file).collect() == []


def test_long_text_is_encoded_in_steps(library, monkeypatch):
    monkeypatch.setattr(pieces, "STEP_CHARS", 50)
    vocabulary = pieces.load_vocabulary(library.serialized_model_proto())
    texts = ["the quick brown fox  jumps " * 40, None, "x" * 300, "one"]
    assert pieces.encode_texts(vocabulary, texts, end=False).to_pylist() == [library.encode(t or "") for t in texts]
