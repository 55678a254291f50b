"""Repairs the structure of conversations with the cheapest edits.

A good conversation is empty, or an optional system turn and then user and
assistant turns in alternation, ending with the assistant.  Roles count by their
first letter.  ``audit_conversations`` finds for each conversation the edits that
make it good, and ``repair_conversations`` applies them to the texts.

An audit has one letter for each edit: ``K`` keeps a turn, ``R`` gives it the
other role of user and assistant, ``D`` deletes it, ``I`` inserts an empty turn.
Of several cheapest audits the first in ASCII order counts.  The search goes
through the turns once and keeps the best audit for each of the four places in
the pattern.  Audits are linked nodes that share their beginnings; equally cheap ones
are compared by hashes of their beginnings, found over ancestors at distances of powers of two.

Conversations of any length are spread over tasks: turns are sorted by conversation
and order, each task finds the best audits of its stretch between all places of the pattern,
and a last step joins the stretches.  That step sees letters, not texts.

Turns of one conversation follow each other by ``turn``, those without one first, and equal
ones by role and text.  A missing role or text counts as one blank.  Equal rows are copies: all but
the first are duplicates.  Rows without a conversation id form one conversation.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: What edits cost; a cut-off turn that stays costs one more.
DELETE_COST, REROLE_COST, INSERT_COST, CUT_COST = 3, 2, 2, 1
#: Places in the pattern: nothing yet, after the system turn, after a user, after an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NOTHING, ASSISTANT)
_NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER,
         (USER, "a"): ASSISTANT}
#: Longer stretches are searched in pieces of this many turns.
STRETCH = 10_000
_LEGAL = ("su", "ua", "au")
_HASH_BASE, _HASH_PRIME = 1_000_003, (1 << 61) - 1


class Audit:
    """The last edit of an audit; ``ancestors[k]`` is the node 2**k edits before it."""

    __slots__ = ("letter", "depth", "hash", "ancestors")

    def __init__(self, before: Audit | None, letter: str):
        self.letter = letter
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * _HASH_BASE + ord(letter)) % _HASH_PRIME if before else 0
        self.ancestors = []
        node, k = before, 0
        while node:
            self.ancestors.append(node)
            node = node.ancestors[k] if k < len(node.ancestors) else None
            k += 1

    def back(self, steps: int) -> Audit:
        node = self
        for k in range(steps.bit_length()):
            if steps >> k & 1:
                node = node.ancestors[k]
        return node

    def letters(self) -> str:
        found, node = [], self
        while node.depth:
            found.append(node.letter)
            node = node.ancestors[0]
        return "".join(reversed(found))


def first_difference(a: Audit, b: Audit) -> tuple[Audit, Audit] | None:
    """The first edits in which two audits differ; none if one begins with the other."""
    depth = min(a.depth, b.depth)
    a, b = a.back(a.depth - depth), b.back(b.depth - depth)
    found = None
    if a.hash != b.hash:
        for k in reversed(range(len(a.ancestors))):
            if k < len(a.ancestors) and a.ancestors[k].hash != b.ancestors[k].hash:
                a, b = a.ancestors[k], b.ancestors[k]
        found = a, b
        a, b = a.ancestors[0], b.ancestors[0]
    while a is not b:  # Equal hashes are no proof: go back to the node that both share.
        if a.letter != b.letter:
            found = a, b
        a, b = a.ancestors[0], b.ancestors[0]
    return found


def _before(a: tuple[int, Audit, str], b: tuple[int, Audit, str]) -> bool:
    """Whether the first of two candidates (cost, audit so far, next edit) is better.

    Equally cheap audits over the same turns never begin with one another, since
    only insertions could make one longer, and these cost.
    """
    if a[0] != b[0]:
        return a[0] < b[0]
    if a[1] is b[1]:
        return a[2] < b[2]
    differ = first_difference(a[1], b[1])
    if differ:
        return differ[0].letter < differ[1].letter
    if a[1].depth == b[1].depth:
        return a[2] < b[2]
    short, long_ = (a, b) if a[1].depth < b[1].depth else (b, a)
    follows = long_[1].back(long_[1].depth - short[1].depth - 1).letter
    return (short[2] < follows) == (short is a)


def _insertions(best: dict[int, tuple[int, Audit]]) -> None:
    """Allow empty turns after the turns so far."""
    changed = True
    while changed:
        changed = False
        for place, role in ((NOTHING, "u"), (SYSTEM, "u"), (ASSISTANT, "u"), (USER, "a")):
            if place in best:
                cost, audit = best[place]
                to, option = _NEXT[place, role], (cost + INSERT_COST, audit, "I")
                if to not in best or option[0] < best[to][0] or option[0] == best[to][0] and _before(
                        option, (best[to][0], best[to][1].ancestors[0], best[to][1].letter)):
                    best[to] = option[0], Audit(audit, "I")
                    changed = True


def cheapest_audits(turns: str, start: int) -> dict[int, tuple[int, str]]:
    """The cheapest audits of some turns that lead from ``start`` to each place: their costs and letters.

    ``turns`` has a letter for each turn: the first of its role, in upper case if it is
    cut off, or ``x`` for one that must be deleted and ``-`` (``_`` if cut off) for any other role.
    """
    best = {start: (0, Audit(None, ""))}
    _insertions(best)
    for turn in turns:
        cut = CUT_COST if turn.isupper() or turn == "_" else 0
        options: dict[int, tuple[int, Audit, str]] = {}
        for place, (cost, audit) in best.items():
            edits = [(place, (cost + DELETE_COST, audit, "D"))]
            if turn != "x":
                if (place, turn.lower()) in _NEXT:
                    edits.append((_NEXT[place, turn.lower()], (cost + cut, audit, "K")))
                edits += [(_NEXT[place, role], (cost + REROLE_COST + cut, audit, "R"))
                          for role in "ua" if (place, role) in _NEXT]
            for to, option in edits:
                if to not in options or _before(option, options[to]):
                    options[to] = option
        best = {place: (cost, Audit(audit, edit)) for place, (cost, audit, edit) in options.items()}
        _insertions(best)
    return {place: (cost, audit.letters()) for place, (cost, audit) in best.items()}


_cheapest_audits = functools.lru_cache(maxsize=100_000)(cheapest_audits)


def _audits(turns: str, start: int) -> dict[int, tuple[int, str]]:
    """Many short conversations have the same shape; theirs are kept."""
    return _cheapest_audits(turns, start) if len(turns) <= 32 else cheapest_audits(turns, start)


def _texts(turns: DataFrame) -> DataFrame:
    """The columns of a turn, with what it is sorted by."""
    blank = F.lit(" ")
    text = F.coalesce("text", blank)
    return turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), text.alias("text"),
                        F.md5(text.cast("binary")).alias("digest"))


_ORDER = ["conv_id", "turn", "role", "digest"]
_STRETCH_FIELDS = [
    ("part", pa.int64()), ("n_turns", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
    ("illegal", pa.int64()), ("first_role", pa.string()), ("last_role", pa.string()), ("first_turn", pa.int64()),
    ("last_turn", pa.int64()), ("turn_values", pa.int64()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())),
    ("costs", pa.list_(pa.int64())), ("audits", pa.list_(pa.string()))]
_STRETCH_SCHEMA = ("part long, n_turns long, blank long, duplicate long, truncated long, illegal long, first_role string, "
                   "last_role string, first_turn long, last_turn long, turn_values long, starts array<int>, ends array<int>, "
                   "costs array<long>, audits array<string>")
_AUDIT_FIELDS = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
    ("audit", pa.string())]
_AUDIT_SCHEMA = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _batches(rows: Iterator[tuple], fields: list) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of up to 4,096 rows, or of about a million letters."""
    part, letters = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(zip(*part), fields)],
                                          names=[name for name, _ in fields])

    for row in rows:
        part.append(row)
        letters += len(row[-1]) if isinstance(row[-1], str) else sum(map(len, row[-1]))
        if len(part) == 4096 or letters > 1_000_000:
            yield batch()
            part, letters = [], 0
    if part:
        yield batch()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _stretch(rows: list[tuple], starts: range) -> tuple:
    """What the rest of a conversation must know of some consecutive turns, which begin at one of ``starts``.

    Each row has the turn, its role, its first fault and how many copies it has besides.
    """
    shape, initials, faults = [], [], {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    for _, role, fault, copies in rows:
        letter = role[:1] if role[:1] in ("s", "u", "a") else "-"
        forced = fault in ("blank", "duplicate")
        shape.append("x" if forced else letter if fault != "truncated" else {"-": "_"}.get(letter, letter.upper()))
        faults[fault] += 1
        shape.append("x" * copies)
        faults["blank" if fault == "blank" else "duplicate"] += copies
        initials.append(letter * (copies + 1))
    initials = "".join(initials)
    dated = [r[0] for r in rows if r[0] is not None]
    shape = "".join(shape)
    found = [(start, end, cost, audit) for start in starts for end, (cost, audit) in _audits(shape, start).items()]
    return (len(initials), faults["blank"], faults["duplicate"], faults["truncated"],
            sum(a + b not in _LEGAL for a, b in itertools.pairwise(initials)), initials[0], initials[-1],
            dated[0] if dated else None, dated[-1] if dated else None, len(set(dated)), *map(list, zip(*found)))


def _summarise(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    def stretches() -> Iterator[tuple]:
        number = 0
        for conversation, rows in itertools.groupby(_rows(batches), lambda r: r[0]):
            begins = number > 0  # The first one may have begun in the partition before.
            while part := list(itertools.islice(rows, STRETCH)):
                yield conversation, (part[0][1] << 32) + number, *_stretch([r[2:] for r in part], range(1 if begins else 4))
                number, begins = number + 1, False

    return _batches(stretches(), [("conv_id", kind), *_STRETCH_FIELDS])


class _Joined:
    """An audit of several stretches, sharing what it has in common with others."""

    def __init__(self, before: _Joined | None, audit: str):
        self.before, self.audit = before, audit

    def since(self, other: _Joined) -> tuple[str, str]:
        """Both audits (of equally many stretches) from where they part."""
        a, b, ours, theirs = self, other, [], []
        while a is not b:
            ours.append(a.audit)
            theirs.append(b.audit)
            a, b = a.before, b.before
        return "".join(reversed(ours)), "".join(reversed(theirs))

    def whole(self) -> str:
        found, node = [], self
        while node:
            found.append(node.audit)
            node = node.before
        return "".join(reversed(found))


def _join(batches: Iterator[pa.RecordBatch], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Join the stretches of each conversation, which follow each other."""
    def conversations() -> Iterator[tuple]:
        for conversation, parts in itertools.groupby(_rows(batches), lambda r: r[0]):
            best: dict[int, tuple[int, _Joined]] = {NOTHING: (0, _Joined(None, ""))}
            blank = duplicate = truncated = illegal = values = 0
            last_role = low = high = None
            for _, _, _, *counts, first, last, from_turn, to_turn, dated, starts, ends, costs, audits in parts:
                blank, duplicate, truncated = blank + counts[0], duplicate + counts[1], truncated + counts[2]
                illegal += counts[3] + (last_role is not None and last_role + first not in _LEGAL)
                last_role = last
                if dated:
                    values += dated - (from_turn == high)
                    low, high = from_turn if low is None else low, to_turn
                found: dict[int, tuple[int, _Joined]] = {}
                for start, end, cost, audit in zip(starts, ends, costs, audits):
                    if start in best:
                        option = best[start][0] + cost, _Joined(best[start][1], audit)
                        if end not in found or option[0] < found[end][0]:
                            found[end] = option
                        elif option[0] == found[end][0]:
                            ours, theirs = option[1].since(found[end][1])
                            if ours < theirs:
                                found[end] = option
                best = found
            cost, audit = min(((best[e][0], best[e][1].whole()) for e in ENDS if e in best))
            yield conversation, high - low + 1 - values if values else 0, blank, duplicate, truncated, illegal, cost, audit

    return _batches(conversations(), [("conv_id", kind), *_AUDIT_FIELDS])


def _with_faults(turns: DataFrame) -> DataFrame:
    """One row for equal turns, without their text: its first fault and how many copies it has besides."""
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))
    rows = _texts(turns).groupBy(*_ORDER, fault.alias("fault")).agg((F.count("*") - 1).alias("copies"))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    again = (rows.groupBy("conv_id", "role", "digest").agg(F.min(place).alias("earliest"), F.count("*").alias("n"))
             .where("n > 1").select(*[F.col(c).alias(f"same_{c}") for c in ("conv_id", "role", "digest")], "earliest"))
    match = functools.reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"same_{c}")) for c in ("conv_id", "role", "digest")))
    fault = F.when((F.col("fault") != "blank") & (place > F.col("earliest")), "duplicate").otherwise(F.col("fault"))
    return rows.join(again, match, "left").select(*_ORDER, fault.alias("fault"), "copies")


def _id_kind(turns: DataFrame) -> tuple[str, pa.DataType]:
    kind = turns.schema["conv_id"].dataType
    return f"conv_id {kind.simpleString()}", to_arrow_type(kind)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` of every conversation.

    ``turns`` has ``conv_id, turn, role, text``.  Each turn counts for its first fault: blank, a
    duplicate of an earlier turn, or truncated (no end mark).  ``gaps`` are missing turn numbers,
    ``illegal`` the neighbours that do not alternate.  An empty table gives no rows.
    """
    column, kind = _id_kind(turns)
    stretches = (_with_faults(turns).repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
                 .select("conv_id", F.spark_partition_id().cast("long"), "turn", "role", "fault", "copies")
                 .mapInArrow(lambda batches: _summarise(batches, kind), f"{column}, {_STRETCH_SCHEMA}"))
    return (stretches.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .mapInArrow(lambda batches: _join(batches, kind), f"{column}, {_AUDIT_SCHEMA}"))


def _apply(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The turns that the edits leave or make."""
    due = "user"
    for edit in audit:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = due
        due = "assistant" if role[:1] == "u" else "user"
        yield role, text


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the turns once each conversation's ``audit`` is applied.

    A task holds the letters of one audit and a batch of turns, however long the conversation is.  Each
    partition has whole conversations, one after the other, with their turns in order of ``place`` (from 0).
    """
    column, kind = _id_kind(turns)
    rows = _texts(turns).withColumn("of_turns", F.lit(True)).unionByName(
        audits.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("of_turns")), allowMissingColumns=True)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conversation, found in itertools.groupby(_rows(batches), lambda r: r[0]):
                audit = next(found)[2]
                for place, (role, text) in enumerate(_apply(audit, (r[1:] for r in found))):
                    yield conversation, place, role, text

        return _batches(repaired(), [("conv_id", kind), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "of_turns", *_ORDER[1:])
            .select("conv_id", "role", "text").mapInArrow(apply, f"{column}, place long, role string, text string"))


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)``: the SHA-256 of each conversation's ``role:text`` lines, as ``repair_conversations`` orders them."""
    column, kind = _id_kind(repaired)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conversation, turns in itertools.groupby(_rows(batches), lambda r: r[0]):
                total = hashlib.sha256()
                for _, place, role, text in turns:
                    total.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
                yield conversation, total.hexdigest()

        return _batches(digests(), [("conv_id", kind), ("repaired_sha256", pa.string())])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, f"{column}, repaired_sha256 string")
