"""Passage removal and near duplicates against plain versions that compare everything."""

import numpy as np
import pytest
import xxhash
from odd_texts import frame, rows, words

from stockflow.llm import passages, simhash
from stockflow.llm.components import components


def plain_removal(found):
    seen, result = set(), {}
    for doc, text in sorted(found):
        own = words(text)
        gone = [False] * len(own)
        for i in range(len(own) - 19):
            window = tuple(own[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        result[doc] = (" ".join(w for w, g in zip(own, gone) if not g), len(own), sum(gone))
    return result


@pytest.mark.parametrize("shard_words", [200_000, 100])
def test_passages_match_plain_removal(spark, monkeypatch, shard_words):
    monkeypatch.setattr(passages, "SHARD_WORDS", shard_words)
    got = {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in passages.remove_repeats(frame(spark)).collect()}
    want = plain_removal(rows())
    assert got == want
    assert sum(removed for _, _, removed in want.values()) > 1000


def test_passages_of_repeated_rows_and_null_ids(spark):
    text = " ".join(f"v{i}" for i in range(30))
    got = passages.remove_repeats(frame(spark, [(1, text), (1, text), (None, "a"), (2, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert passages.remove_repeats(frame(spark, [])).count() == 0


def plain_groups(found):
    prints = {}
    for doc, text in found:
        own = words(text, lower=True)
        parts = [" ".join(own[i:i + 3]) for i in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group, moved = {doc: doc for doc in prints}, True
    while moved:
        moved = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
            moved |= least < group[a]
            group[a] = min(group[a], least)
    return {doc: (prints[doc], group[doc]) for doc in prints}


def test_near_duplicates_match_all_pairs(spark):
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(frame(spark)).collect()}
    want = plain_groups(rows())
    assert got == want
    assert sum(doc != group for doc, (_, group) in want.items()) >= 10
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_links_find_every_pair_within_two_bits(spark):
    random = np.random.default_rng(4)
    base = random.integers(0, 2**63, 40)
    prints = {int(b) ^ sum(1 << int(bit) for bit in random.choice(62, n, replace=False)) for b in base for n in (0, 1, 2, 2, 3)}
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links)

    def groups(pairs):
        of = {p: {p} for p in prints}
        for a, b in pairs:
            if of[a] is not of[b]:
                of[a] |= of[b]
                for p in of[b]:
                    of[p] = of[a]
        return {frozenset(x) for x in of.values()}

    near = [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2]
    assert groups([(r.a, r.b) for r in links]) == groups(near)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (1, 0)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 140)}
