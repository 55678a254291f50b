"""SentencePiece encoding and decoding of whole texts, with vectorised BPE merges.

``encode`` gives the ids that the sentencepiece library gives for a BPE model
with byte fallback and no user-defined symbols; ``round_trip`` adds the text
that they decode to.  A text is cut into words where no piece of the vocabulary
can lie across the cut.  All distinct words of a part of a batch are merged
together: their symbols lie in one flat array, every round finds the best pair of
each word and merges it wherever it occurs in that word, and finished words leave
the array.

Every text is encoded whole, in parts of about two megabytes, so a task holds
the tokens of one part (or of one stretch of text without a blank).  Null and
empty texts have the end id only, if it is asked for.  Rows that repeat an id
are encoded one by one, and other columns of the input are ignored.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.words import batch_parts

#: What stands for a blank inside pieces.
BLANK = "▁"
#: A longer text is cut into words in several steps, to hold fewer of them at once.
STEP_CHARS = 1 << 20
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_WORD_START = re.compile(f"(?<=[^{BLANK}]){BLANK}")
_NONE = np.iinfo(np.int32).max


@dataclass
class Vocabulary:
    """A model's pieces as tables over symbols; symbol numbers are piece ids.

    ``keys`` are the sorted pairs of symbols (left times ``size`` plus right)
    that merge, ``merged`` the symbols they become.  ``rank`` orders merges, best
    first.  ``eager`` marks symbols that can merge further at a rank as good as
    their own: only one such merge is safe before the next round.  ``char_of`` numbers
    the characters that occur in pieces (0 for any other), and ``joined`` tells which stand side by side in some piece.  ``longest_blank``
    is the length of the pieces that a long run of blanks turns into, 0 if it does not.
    """

    library: sentencepiece.SentencePieceProcessor
    size: int
    rank: np.ndarray
    keys: np.ndarray
    merged: np.ndarray
    eager: np.ndarray
    symbol_of: np.ndarray
    char_of: np.ndarray
    joined: np.ndarray
    bytes_from: int
    longest_blank: int


@functools.lru_cache(maxsize=2)
def load_vocabulary(model: bytes) -> Vocabulary:
    """The tables for the model file with these contents."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = library.get_piece_size()
    special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)]
    ids = {library.id_to_piece(i): i for i in range(size) if not special[i]}
    scores = np.array([library.get_score(i) for i in range(size)])
    rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)

    pairs = {ids[piece[:k]] * size + ids[piece[k:]]: whole for piece, whole in ids.items()
             for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids}
    keys = np.array(sorted(pairs), np.int64)
    merged = np.array([pairs[k] for k in keys.tolist()], np.int32)
    eager = np.zeros(size, bool)
    for part in (keys // size, keys % size):
        eager[part[rank[merged] <= rank[part]]] = True

    symbol_of = np.full(0x110000, -1, np.int32)
    for piece, number in ids.items():
        if len(piece) == 1:
            symbol_of[ord(piece)] = number
    char_of = np.zeros(0x110000, np.int32)
    chars = sorted({char for piece in ids for char in piece})
    char_of[list(map(ord, chars))] = np.arange(1, len(chars) + 1)
    joined = np.zeros((len(chars) + 1, len(chars) + 1), bool)
    for piece in ids:
        places = char_of[list(map(ord, piece))]
        joined[places[:-1], places[1:]] = True

    longest = max((len(piece) for piece in ids if piece == BLANK * len(piece)), default=1)
    run = library.normalize(" " * (3 * longest))
    if (library.encode(" " * (3 * longest), out_type=str)[:3] != [BLANK * longest] * 3 or run.strip(BLANK)
            or any(piece.startswith(BLANK * 2) and piece.strip(BLANK) for piece in ids)):
        longest = 0
    return Vocabulary(library, size, rank, keys, merged, eager, symbol_of, char_of, joined, library.piece_to_id("<0x00>"), longest)


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All characters of the words as numbers, and the word of each."""
    chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.int32)
    return chars, np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), np.int64, len(words)))


def _merged(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """What pairs of symbols merge to, -1 where they do not."""
    if not len(vocabulary.keys):
        return np.full(len(left), -1, np.int32)
    key = left.astype(np.int64) * vocabulary.size + right
    place = np.minimum(np.searchsorted(vocabulary.keys, key), len(vocabulary.keys) - 1)
    return np.where((vocabulary.keys[place] == key) & (left >= 0) & (right >= 0), vocabulary.merged[place], -1)


def _leftmost(places: np.ndarray) -> np.ndarray:
    """Every other one of each run of consecutive places, beginning with the first."""
    number = np.arange(len(places))
    start = np.diff(places, prepend=-2) != 1
    if start.all():
        return places
    return places[(number - np.maximum.accumulate(np.where(start, number, 0))) % 2 == 0]


def merge_words(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words one after the other, and where each word's ids start (one entry more)."""
    chars, owner = _codes(words)
    symbols = vocabulary.symbol_of[chars]
    unknown = symbols < 0
    symbols[unknown] = -1 - chars[unknown]
    # A cut is safe wherever no piece has the two characters side by side.
    known = vocabulary.char_of[chars]
    cut = np.ones(len(chars), bool)
    cut[1:] = ~vocabulary.joined[known[:-1], known[1:]] | (owner[1:] != owner[:-1])
    if vocabulary.longest_blank:  # Blanks merge from the left, and only the last one with what follows.
        fresh = (chars != ord(BLANK)) | cut
        place = np.arange(len(chars))
        cut |= (place > (start := np.maximum.accumulate(np.where(fresh, place, 0)))) & (
            (place - start) % vocabulary.longest_blank == 0)
    segment = np.cumsum(cut, dtype=np.int32)
    order = np.arange(len(chars), dtype=np.int32)

    # ``pieces`` is what a symbol and the next one merge to; only merges change it.
    pieces = np.full(len(symbols), -1, np.int32)
    inside = np.flatnonzero(~cut[1:])
    pieces[inside] = _merged(vocabulary, symbols[inside], symbols[inside + 1])
    rank = np.where(pieces >= 0, vocabulary.rank[pieces], _NONE)
    done = []
    while len(symbols):
        first = np.flatnonzero(np.diff(segment, prepend=-1))
        least = np.minimum.reduceat(rank, first)
        length = np.diff(first, append=len(symbols))
        if (least == _NONE).any():
            open_ = np.repeat(least < _NONE, length)
            done.append((order[~open_], symbols[~open_]))
            symbols, segment, order, pieces, rank = (x[open_] for x in (symbols, segment, order, pieces, rank))
            length, least = length[least < _NONE], least[least < _NONE]
            if not len(symbols):
                break
        place = _leftmost(np.flatnonzero(rank == np.repeat(least, length)))
        eager = vocabulary.eager[pieces[place]]
        if eager.any():
            risky = place[eager]
            again = risky[1:][segment[risky[1:]] == segment[risky[:-1]]]
            place = place[~np.isin(place, again)]
        symbols[place] = pieces[place]
        kept = np.ones(len(symbols), bool)
        kept[place + 1] = False
        place -= np.arange(len(place))  # Where the merged symbols are once their right halves are gone.
        symbols, segment, order, pieces, rank = (x[kept] for x in (symbols, segment, order, pieces, rank))
        changed = np.concatenate([place, place[place > 0] - 1])
        changed = changed[changed < len(symbols) - 1]
        found = _merged(vocabulary, symbols[changed], symbols[changed + 1])
        found[segment[changed] != segment[changed + 1]] = -1
        last = place[place == len(symbols) - 1]
        pieces[last], rank[last] = -1, _NONE
        pieces[changed], rank[changed] = found, np.where(found >= 0, vocabulary.rank[found], _NONE)
    order = np.concatenate([np.zeros(0, np.int32), *(x[0] for x in done)])
    symbols = np.concatenate([np.zeros(0, np.int32), *(x[1] for x in done)])
    final = np.full(len(chars), _NONE, np.int32)
    final[order] = symbols
    kept = np.flatnonzero(final != _NONE)
    return _with_bytes(vocabulary, final[kept], owner[kept], len(words))


def _with_bytes(vocabulary: Vocabulary, symbols: np.ndarray, owner: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Write characters without a piece as the ids of their UTF-8 bytes; ids and where each word starts."""
    unknown = symbols < 0
    char = np.where(unknown, -1 - symbols, 0)
    size = np.where(unknown, 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF), 1)
    ids, owners = np.repeat(symbols, size), np.repeat(owner, size)
    if unknown.any():
        text = "".join(map(chr, char[unknown].tolist())).encode("utf-8", "surrogatepass")
        ids[np.repeat(unknown, size)] = np.frombuffer(text, np.uint8).astype(np.int32) + vocabulary.bytes_from
    return ids, np.searchsorted(owners, np.arange(count + 1))


def _steps(text: str) -> Iterator[str]:
    at = 0
    while len(text) - at > STEP_CHARS:
        found = _WORD_START.search(text, at + STEP_CHARS)
        if not found:
            break
        yield text[at:found.start()]
        at = found.start()
    yield text[at:]


def encode_texts(vocabulary: Vocabulary, texts: list[str | None], end: bool) -> pa.ListArray:
    """Piece ids of every text, followed by the end id if ``end``."""
    ids, sizes = [], np.zeros(len(texts), np.int64)
    words: list[str] = []
    counts: list[tuple[int, int]] = []

    def flush() -> None:
        column = pa.array(words, pa.large_string()).dictionary_encode()
        flat, starts = merge_words(vocabulary, column.dictionary.to_pylist())
        word = column.indices.to_numpy()
        length = np.diff(starts)[word]
        shift = np.repeat(starts[word] - np.concatenate([[0], np.cumsum(length)[:-1]]), length)
        ids.append(flat[np.arange(len(shift)) + shift])
        ends = np.concatenate([[0], np.cumsum(length)])
        at = 0
        for text, count in counts:
            sizes[text] += ends[at + count] - ends[at]
            at += count
        words.clear()
        counts.clear()

    for number, text in enumerate(texts):
        for step in _steps(vocabulary.library.normalize(text)) if text else ():
            found = _WORD.findall(step)
            words += found
            counts.append((number, len(found)))
            if len(words) > STEP_CHARS // 4:
                flush()
    if words:
        flush()
    values = np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int32)
    if end:
        values = np.insert(values, np.cumsum(sizes), vocabulary.library.eos_id())
        sizes += 1
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32()))


def _decoded(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    return pa.array(vocabulary.library.decode(ids.to_pylist()) if len(ids) else [], pa.string())


def _run(docs: DataFrame, model_file: str, end: bool, id_col: str, text_col: str, decoded: bool) -> DataFrame:
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches):
        vocabulary = load_vocabulary(model)
        for part in (part for batch in batches for part in batch_parts(batch, 1)):
            ids = encode_texts(vocabulary, part.column(1).to_pylist(), end)
            columns = {id_col: part.column(0), "ids": ids} | ({"decoded": _decoded(vocabulary, ids)} if decoded else {})
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    kept = docs.select(id_col, F.col(text_col).alias("text"))
    kind = kept.schema[id_col].dataType.simpleString()
    return kept.mapInArrow(run, f"`{id_col}` {kind}, ids array<int>" + ", decoded string" * decoded)


def encode(docs: DataFrame, model_file: str, end: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids)``: the piece ids of every text, with the end id behind them if ``end``."""
    return _run(docs, model_file, end, id_col, text_col, decoded=False)


def round_trip(docs: DataFrame, model_file: str, end: bool = False, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``(id_col, ids, decoded)``: the piece ids of every text and the text that they decode to."""
    return _run(docs, model_file, end, id_col, text_col, decoded=True)
