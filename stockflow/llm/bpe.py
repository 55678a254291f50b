"""Byte-level BPE encoding and decoding of whole texts with a local rank file.

``encode`` adds the token ids of every text, ``decode`` the raw bytes of every
list of ids, and ``round_trip`` both in one pass, which needs half the Python
workers of one after the other.  Texts are worked on in parts of a batch, so a
task holds the tokens of about two megabytes of text (or of one longer text).
The rank file is read once on the driver (it is under a megabyte) and travels
with the tasks, so executors need no copy of it.

Texts of any length are encoded whole.  A text longer than ``LONG_TEXT``
characters is handed to the library in pieces, cut only where a letter or digit
is followed by white space: no match of the split pattern crosses such a place,
so the ids are those of the uncut text.  Null and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.words import batch_parts

#: How the texts are split before merging; fixed by the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 100_000
#: White space in runs longer than this is encoded as the one match that it is.
LONG_GAP = 50_000
_SAFE_CUT = re.compile(r"(?<=[^\W_])(?=\s)")
_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_GAP)


@functools.lru_cache(maxsize=2)
def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding whose rank file has these contents."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _pieces(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > LONG_TEXT:
        found = _SAFE_CUT.search(text, at + LONG_TEXT)
        if not found:
            break
        yield text[at:found.start()]
        at = found.start()
    yield text[at:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of one whole text."""
    if len(text) <= LONG_TEXT:
        return encoding.encode_to_numpy(text, disallowed_special=())
    parts = []
    for piece in _pieces(text):
        at = 0
        for gap in _GAP.finditer(piece):
            # The last blank before a word belongs to the word's match.
            start, end = gap.start(), gap.end() - (gap.end() < len(piece))
            parts.append(encoding.encode_to_numpy(piece[at:start], disallowed_special=()))
            parts.append(np.array(encoding._core_bpe.encode_single_piece(piece[start:end].encode()), np.uint32))
            at = end
        parts.append(encoding.encode_to_numpy(piece[at:], disallowed_special=()))
    return np.concatenate(parts)


def _encoded(encoding: tiktoken.Encoding, texts: pa.Array) -> pa.ListArray:
    found = [encode_text(encoding, t) if t else np.zeros(0, np.uint32) for t in texts.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values))


def _decoded(encoding: tiktoken.Encoding, ids: pa.ListArray) -> pa.Array:
    values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
    return pa.array([encoding.decode_bytes(values[a:b].tolist()) for a, b in zip(offsets, offsets[1:])], pa.binary())


def _read(rank_file: str) -> bytes:
    with open(rank_file, "rb") as file:
        return file.read()


def _encode(docs: DataFrame, rank_file: str, id_col: str, text_col: str, decoded: bool) -> DataFrame:
    ranks = _read(rank_file)

    def run(batches):
        encoding = load_encoding(ranks)
        for part in (part for batch in batches for part in batch_parts(batch, 1)):
            ids = _encoded(encoding, part.column(1))
            columns = {id_col: part.column(0), "ids": ids} | ({"decoded": _decoded(encoding, ids)} if decoded else {})
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    kept = docs.select(id_col, F.col(text_col).alias("text"))
    kind = kept.schema[id_col].dataType.simpleString()
    return kept.mapInArrow(run, f"`{id_col}` {kind}, ids array<int>" + ", decoded binary" * decoded)


def encode(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids)``: the token ids of every text, in order, as ``array<int>``."""
    return _encode(docs, rank_file, id_col, text_col, decoded=False)


def round_trip(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids, decoded)``: the token ids of every text and the raw bytes that they stand for."""
    return _encode(docs, rank_file, id_col, text_col, decoded=True)


def decode(tokens: DataFrame, rank_file: str, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, ids, decoded)``: the raw bytes that the ids of every row stand for."""
    ranks = _read(rank_file)

    def run(batches):
        encoding = load_encoding(ranks)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(encoding, batch.column(1))],
                                             names=[id_col, "ids", "decoded"])

    kind = tokens.schema[id_col].dataType.simpleString()
    return tokens.select(id_col, "ids").mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, decoded binary")
