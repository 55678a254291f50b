"""Tokens, surrogates, source mix, search and the whole pipeline."""

import math
import re
from collections import Counter

import pytest
from odd_texts import frame, rows, words

import corpus_pipeline
from stockflow.llm import bpe, jobs, mixing, privacy, search

KEY = b"a key made up for this test"


def test_tokens_match_the_library_and_decode_to_the_text(spark):
    found = [*rows(), (9001, "word  " * 40_000 + " " * 60_000 + "\n end"), (9002, "é'll 12ab " * 15_000), (9003, " " * 120_000)]
    with open(jobs.rank_file(), "rb") as file:
        encoding = bpe.load_encoding(file.read())
    docs, ranks = frame(spark, found), jobs.rank_file()
    for tokens in (bpe.decode(bpe.encode(docs, ranks), ranks), bpe.round_trip(docs, ranks)):
        got = {r.doc_id: r for r in tokens.collect()}
        for doc, text in found:
            assert got[doc].ids == encoding.encode_ordinary(text or "")
            assert bytes(got[doc].decoded).decode() == (text or "")


def test_blanks_too_many_for_the_library_are_encoded():
    with open(jobs.rank_file(), "rb") as file:
        encoding = bpe.load_encoding(file.read())
    text = "a" + " " * 3_000_000 + "b"
    assert encoding.decode_bytes(bpe.encode_text(encoding, text).tolist()).decode() == text


# All people, numbers and secrets below are made up for the test.
PRIVATE = [
    "Write to Ana.Lopez@firm.co.uk or ANA.LOPEZ@FIRM.CO.UK.", "+1 (017) 555-7713, +1 017 555 7713", "from 10.20.30.40###",
    "card 4111 1111 1111 1111 or 4111111111111112", 'token = "6df57b16f87eabefefcab67b433efd90636bb6bd"',
    "Mrs. Anna Schmidt met Herr Schmidt. Schmidt left.", "Госпожа Иванова"]


def test_surrogates_hide_and_keep_the_format(spark):
    found = [*enumerate(PRIVATE), (50, None), (51, ""), (52, "CC BY-NC 4.0. version 3, page 1234"), (0, PRIVATE[0])]
    got = privacy.replace_private(frame(spark, found), KEY).collect()
    new = {r.doc_id: r.text for r in got}
    assert len(got) == len(found) and [new[50], new[51], new[52]] == [None, "", found[9][1]]
    for doc, text in enumerate(PRIVATE):
        assert not any(m[m.lastgroup] in new[doc] for m in privacy.PATTERN.finditer(text))
    first, second = re.findall(r"\S+@\S+\w", new[0])
    assert first.upper() == second and first.endswith(".example")
    assert re.sub(r"\D", "", new[1].split(", ")[0]) == re.sub(r"\D", "", new[1].split(", ")[1])
    assert [privacy.check_sum(re.sub(r"\D", "", c)) for c in re.findall(r"[\d ]{16,}", new[3])] == [0, 1]
    name = new[5].split()[2]
    assert new[5] == f"Mrs. {new[5].split()[1]} {name} met Herr {name}. {name} left." and new[5].split()[1].endswith("a")
    assert re.fullmatch("Госпожа [А-Я][а-я]+", new[6])


# All names are made up for the test.
@pytest.mark.parametrize("text, names", [
    ("Mr 王小明 met 王小明.", ["王小明"]), ("Mrs محمد is here", ["محمد"]), ("Frau Łęcka", ["Łęcka"]), ("Mr Šťáv and Mr Šťáva", ["Šťáv", "Šťáva"]),
    ("Mrs. O'Neil's dog", ["O'Neil"]), ("Herr Jean-Luc Müller-Weiß", ["Jean-Luc", "Müller-Weiß"]), ("Mr Дмитрий Щёкин", ["Дмитрий", "Щёкин"]),
    ("Κυρία Ελένη Παπαδοπούλου", ["Ελένη", "Παπαδοπούλου"]), ("Mr דוד לוי", ["דוד", "לוי"]), ("Mr Garci\u0301a", ["Garci\u0301a"]),
    ("mail 王小明@example.com", ["王小明"]), ("Mr 김철수", ["김철수"]), ("Ms Đặng", ["Đặng"])])
def test_names_of_any_script_are_replaced(text, names):
    new, count = privacy.replace_entities(text, KEY)
    assert count and new != text
    for name in names:
        letters = [c for c in name if c.isalpha()]
        moved = privacy.surrogate("name", name, KEY)
        assert name not in new.split() and len(moved) == len(name)
        assert not any(a == b for a, b in zip(name, moved) if a.isalpha()) and letters
    assert len({privacy.surrogate("name", name, KEY) for name in names}) == len(names)


def test_a_hash_is_found_without_four_digits_in_a_row():
    text = "build a1b2c3d4e5f6a1b2c3d4e5f6a1b2c3d4 passed"  # made up for the test
    new, count = privacy.replace_entities(text, KEY)
    assert count == 1 and re.fullmatch("build [0-9a-f]{32} passed", new) and new != text


# All numbers are made up for the test.
@pytest.mark.parametrize("number", [
    "555-123-4567", "555.123.4567", "555 123 4567", "1-555-123-4567", "020 7946 0958", "01632 960983", "06 12 34 56 78",
    "06.12.34.56.78", "030/1234567", "0171 123 45 67", "(030) 1234567", "(11) 91234-5678", "tel. 612 345 678", "Phone: 5551234567"])
def test_national_phone_numbers_are_replaced(number):
    new, count = privacy.replace_entities(f"Ask {number}, please.", KEY)
    digits = re.search(r"\d[\d ./()-]*\d", number)[0]
    assert count == 1 and digits not in new and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Ask {number}, please.")


def test_plain_numbers_are_no_phone_numbers():
    text = ("On 2024-01-02 10:20:30, 01.02.2024 10:30, 01-02-2024 and 01/02/2024; ISBN 978-3-16-148410-0 and 0-306-40615-2, "
            "ISSN 0317-8471, 1 234 567 890 people, 612 345 678 euros, 1,555,123.4567, pages 100-200, 3.141.592, order 5551234567, "
            "rows 100 200 300 4000 5000, scores 01 02 03 04 05 06 07, a cell 12 wide, version 2.10.3")
    assert privacy.replace_entities(text, KEY) == (text, 0)


@pytest.mark.parametrize("kind", ["phone", "card", "address", "name", "secret"])
def test_surrogates_are_one_to_one(kind):
    found = {"phone": [f"+1 555 {i:04}" for i in range(3000)], "card": [f"4000 0000 0000 {i:04}" for i in range(3000)],
             "address": [f"10.0.{i // 250}.{i % 250}" for i in range(3000)], "name": [f"A{a}{b}" for a in "aeiou" for b in "bcdfg"],
             "secret": [f"{i:032x}" for i in range(3000)]}[kind]
    new = [privacy.surrogate(kind, text, KEY) for text in found]
    assert len(set(new)) == len(found) and not any(a == b for a, b in zip(new, found))


def plain_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, over = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    while over > 1e-9:
        free = [s for s in names if target[s] < most * sizes[s]]
        whole = sum(weight[s] for s in free)
        for s in free:
            target[s] += over * weight[s] / whole
        over = sum(max(0.0, target[s] - most * sizes[s]) for s in names)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
    return target


def test_mix_meets_its_targets(spark):
    found = [(i, "w " * (i % 50), [None, "a", "b", "c", "Z", "é"][min(5, i % 11)]) for i in range(3000)] + [(9000, None, "empty")]
    docs = spark.createDataFrame(found, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, [3, 1, 2]).collect()
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    want = plain_targets(sizes, [3, 1, 2], 1.5, 2.0)
    assert len(got) == len(found)
    assert all(math.isclose(r.target, want[r.source], abs_tol=1e-3) and r.source_size == sizes[r.source] for r in got)
    assert all(abs(taken[s] - want[s]) <= 2 * mixing.BLOCK_WORDS for s in sizes)
    assert sorted(map(str, mixing.mix_sources(docs.repartition(5), [3, 1, 2]).collect())) == sorted(map(str, got))
    assert mixing.mix_sources(docs.limit(0), [1]).count() == 0


def test_apportionment_takes_the_highest_quotients(spark):
    values = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0, "e": 24.0}
    quotients = sorted(((-v / (2 * k + 1), s) for s, v in values.items() for k in range(50)))
    for seats in (0, 1, 7, 20):
        units = spark.createDataFrame([(s, v, seats) for s, v in values.items()], "unit string, v double, seats long")
        got = {r.unit: r.won for r in mixing.apportion(units, [], ["unit"], "v", "seats", "won").collect()}
        assert got == {s: Counter(s for _, s in quotients[:seats])[s] for s in values}


@pytest.mark.parametrize("first", [search.FIRST, 1])
def test_search_matches_scoring_every_pair(spark, monkeypatch, first):
    monkeypatch.setattr(search, "FIRST", first)  # with 1, the documents are searched in several sets
    texts = {i: Counter(words(t, lower=True)) for i, t in rows()}
    known, mean = Counter(w for t in texts.values() for w in t), sum(t.total() for t in texts.values()) / len(texts)

    def rounded(x):
        return round(x / search.STEP) * search.STEP

    rarity = {w: rounded(math.log(1 + (len(texts) - n + 0.5) / (n + 0.5))) for w, n in known.items()}
    weight = {i: {w: rounded(c * 2.2 / (c + 1.2 * (0.25 + 0.75 * t.total() / mean))) for w, c in t.items()} for i, t in texts.items()}
    docs, got = frame(spark), {}
    for r in search.top_documents(docs.where("doc_id % 2 = 0"), docs, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.doc_id))
    for query in (i for i in texts if i % 2 == 0):
        best = sorted((-sum(rarity[w] * c * own.get(w, 0) for w, c in texts[query].items()), i) for i, own in weight.items())[:5]
        assert got.get(query, []) == [x for x in best if x[0] < 0]


def test_queries_with_one_id_are_answered_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(search, "FIRST", 1)
    texts = [f"{w} common" for w in ("red", "green", "blue") for _ in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    queries = spark.createDataFrame([(1, "red"), (1, "green"), (1, None), (None, "blue")], docs.schema)
    got = sorted((r.rank, r.doc_id) for r in search.top_documents(queries, docs, k=4).collect())
    assert got == sorted((rank + 1, start + rank) for start in (0, 6) for rank in range(4))
    assert search.top_documents(queries, docs.where("false")).count() == 0


def test_pipeline_keeps_columns_and_removes_what_it_should(spark, tmp_path):
    clean = [(i, " ".join(f"word{(i * 37 + j * j) % 997}" for j in range(60)), "a" if i % 3 else "b") for i in range(90)]
    junk = [(100 + i, t.replace(" ", "$$ "), s) for i, t, s in clean[:30]]
    copies = [(200 + i, t, s) for i, t, s in clean[:20]]
    docs = spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in clean + junk + copies],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i, _, _ in clean + junk], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    ids = set()
    for name, function in corpus_pipeline.STAGES[:3]:
        after = spark.createDataFrame(function(spark, docs, str(tmp_path)).collect(), docs.schema)
        assert after.columns == docs.columns, name
        docs, ids = after, {r.doc_id for r in after.collect()}
    assert ids == {i for i, _, _ in clean}
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 60


def test_pipeline_handles_missing_and_repeated_ids(spark, tmp_path):
    texts = [" ".join(f"word{(i * 37 + j * j) % 997}" for j in range(60)) for i in range(60)]
    ids = [None if i < 20 else 7 if i < 40 else i for i in range(60)]
    found = [(i, t, "en", "a", len(t)) for i, t in zip(ids, texts)]
    # Ten texts are delivered three times under one id or none.
    docs = spark.createDataFrame(found + 2 * found[15:25], "doc_id long, text string, lang string, source string, n_chars long")
    junk = spark.createDataFrame([(900 + i, t.replace(" ", "$$ "), "en", "a", 1) for i, t in enumerate(texts[:20])], docs.schema)
    docs.union(junk).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 900)) for i in [*range(40, 60), *range(900, 920)]], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    after = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, function in corpus_pipeline.STAGES[:3]:
        after = spark.createDataFrame(function(spark, after, str(tmp_path)).collect(), docs.schema)
        assert {(r.doc_id, r.text) for r in after.collect()} == set(zip(ids, texts)), name
    assert after.count() == 60
    mixed = corpus_pipeline.mix(spark, after, str(tmp_path))
    times = Counter((r.doc_id, r.text) for r in mixed.collect())
    assert set(times) <= set(zip(ids, texts)) and max(times.values()) <= 2 and abs(times.total() - 90) <= 2
    assert Counter((r.doc_id, r.text) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()).total() == times.total()
