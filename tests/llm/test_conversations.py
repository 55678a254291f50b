"""Conversation repair against a search that builds every audit as plain text."""

import hashlib
import itertools
import random
import re

import pyarrow as pa

from stockflow.llm import conversations

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def plain_audit(turns):
    """``(cost, audit)`` for ``(role, fault)`` turns, from the last turn to the first."""
    after = {0: (0, ""), 3: (0, "")}
    for number in range(len(turns), -1, -1):
        best = dict(after) if number == len(turns) else {}
        if number < len(turns):
            role, fault = turns[number]
            for place in range(4):
                edits = [("D", place, 3)]
                if fault not in ("blank", "duplicate"):
                    cut = fault == "truncated"
                    edits += [("K", NEXT.get((place, role[:1])), cut)]
                    edits += [("R", NEXT.get((place, r)), 2 + cut) for r in "ua"]
                options = [(after[to][0] + cost, edit + after[to][1]) for edit, to, cost in edits if to in after]
                if options:
                    best[place] = min(options)
        for _, ((place, role), to) in itertools.product(range(4), NEXT.items()):
            if role != "s" and to in best:
                best[place] = min(best.get(place, (float("inf"), "")), (best[to][0] + 2, "I" + best[to][1]))
        after = best
    return after[0]


def plain_repair(rows):
    """Everything the operators find about one conversation, from its ``(turn, role, text)`` rows."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    seen, turns = set(), []
    for _, role, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, fault))
    cost, audit = plain_audit(turns)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    source, left = iter(rows), []
    for edit in audit:
        _, role, text = next(source) if edit != "I" else (0, "", "")
        if edit in "RI":
            role = "assistant" if left and left[-1][0][:1] == "u" else "user"
        if edit != "D":
            left.append((role, text))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(f == kind for _, f in turns) for kind in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns)), cost, audit), left


def made_up_rows():
    """Invented conversations with every fault, nulls, repeated turns and rows, and one very long conversation."""
    draw = random.Random(4)
    texts = ["Hello.", "Why?", "no end", "", None, " \n", "Yes!", "Fine. ", "cut\n"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    rows = [(conversation, draw.choice([None, *range(8)]), draw.choice(roles), draw.choice(texts))
            for conversation in range(150) for _ in range(draw.randint(1, 9))]
    rows += [(1000, turn, draw.choice(roles), f"{draw.choice(texts)}{turn % 90}") for turn in range(900)]
    return rows + [(None, 1, "user", "Without an id."), (None, 2, "assistant", "Really?")]


def test_repairs_equal_the_plain_search(spark):
    rows = made_up_rows()
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int").repartition(5)
    audits = conversations.audit_conversations(turns)
    repaired = conversations.repair_conversations(turns, audits)
    digests = {r[0]: r[1] for r in conversations.digest_conversations(repaired).collect()}
    found = {r[0]: tuple(r)[1:] for r in audits.collect()}
    by_id = {}
    for number, *row in rows:
        by_id.setdefault(number, []).append(tuple(row))
    assert found.keys() == by_id.keys()
    texts = {}
    for r in repaired.orderBy("place").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    for number, own in by_id.items():
        facts, left = plain_repair(own)
        assert found[number] == facts
        assert texts.get(number, []) == left
        if left:
            assert digests[number] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
    again = conversations.audit_conversations(turns.limit(0))
    assert again.collect() == [] and conversations.repair_conversations(turns.limit(0), again).collect() == []


def test_stretches_join_to_the_whole(monkeypatch):
    monkeypatch.setattr(conversations, "STRETCH", 3)
    draw = random.Random(9)
    for _ in range(300):
        rows = [(draw.choice(["system", "user", "assistant", "tool"]), draw.choice(["", "", "blank", "duplicate", "truncated"]))
                for _ in range(draw.randint(1, 14))]
        batch = pa.RecordBatch.from_arrays(
            [pa.array([5] * len(rows)), pa.array([0] * len(rows)), pa.array(range(len(rows))), pa.array([r for r, _ in rows]),
             pa.array([f for _, f in rows]), pa.array([0] * len(rows))], names=list("abcdef"))
        joined = list(conversations._join(conversations._summarise(iter([batch]), pa.int64()), pa.int64()))
        assert tuple(joined[0].to_pylist()[0][c] for c in ("cost", "audit")) == plain_audit(rows)


def test_equal_hashes_do_not_hide_a_difference(monkeypatch):
    monkeypatch.setattr(conversations, "_HASH_PRIME", 3)
    draw = random.Random(2)
    kinds = {"s": ("system", ""), "u": ("user", ""), "a": ("assistant", ""), "U": ("user", "truncated"),
             "A": ("assistant", "truncated"), "x": ("user", "blank"), "-": ("tool", "")}
    for _ in range(400):
        shape = "".join(draw.choices(list(kinds), k=draw.randint(0, 12)))
        found = conversations.cheapest_audits(shape, conversations.NOTHING)
        assert min(found[e] for e in conversations.ENDS if e in found) == plain_audit([kinds[c] for c in shape])
