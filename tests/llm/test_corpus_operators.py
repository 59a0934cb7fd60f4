"""Corpus operators against brute force, on made-up texts with odd rows."""

import hashlib
import random
import re
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailyseries.llm import (
    decontaminate,
    language,
    licences,
    mixing,
    near_duplicates,
    passage_removal,
    quality,
    repeats,
    sharding,
    substring_removal,
    toxicity,
)
from dailyseries.llm import blocks as B
from dailyseries.llm.licence_texts import licence_texts

WORDS = r"[^\x20\x09-\x0D]+"


def words(text):
    return re.findall(WORDS, text or "")


def digest(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Random word sequences with copies, near copies, shared passages and odd rows."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeéßo", k=rng.randint(1, 7))) for _ in range(400)]
    make = lambda n: rng.choices(vocabulary, k=n)
    passage, out = make(60), []
    for i in range(60):
        body = make(rng.randint(20, 150))
        if i % 4 == 0:
            body[5:5] = passage
        out.append(" ".join(body))
    out += [out[0], out[0], out[3] + " end", "X " + out[3], out[5].upper()]
    out += [None, "", " \n\t ", "one", "two words", "ab " * 400, "\n".join(["same line here"] * 30), "é" * 3000]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "s%d" % (i % 3), i) for i, t in texts], "doc_id bigint, text string, source string, n_words bigint").repartition(3).cache()


def as_input(docs):
    return docs.select(F.col("doc_id").alias("id"), "text")


def test_repeated_strings_go_and_first_ones_stay(docs, texts):
    seen, expected = set(), {}
    for i, t in texts:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            part = data[k : k + 100]
            if part in seen:
                gone[k : k + 100] = True
            seen.add(part)
        expected[i] = (len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    rows = substring_removal.remove_repeated_strings(as_input(docs)).collect()
    got = {r["id"]: (r["n_bytes"], sum(s["end"] - s["start"] for s in r["spans"]), bytes(r["kept"])) for r in rows}
    assert got == expected and sum(e[1] for e in expected.values()) > 1000


def test_repeated_passages_go_everywhere(docs, texts):
    count = Counter(tuple(w[k : k + 35]) for w in (words(t) for _, t in texts) for k in range(len(w) - 34))
    expected = {}
    for i, t in texts:
        w = words(t)
        gone = [False] * len(w)
        for k in range(len(w) - 34):
            if count[tuple(w[k : k + 35])] > 1:
                gone[k : k + 35] = [True] * 35
        expected[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    rows = passage_removal.remove_repeated_passages(as_input(docs)).collect()
    assert {r["id"]: (r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["kept"]) for r in rows} == expected


@pytest.mark.parametrize("parts", [1, 2])
def test_repeated_rows_count_as_one_document(spark, parts):
    """In one block and in two, for texts alone and for one whose middle also stands in other surroundings."""
    rng = random.Random(5)
    make = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    middle = make(8)
    rows = [(1, make(80)), (2, f"{make(40)} {middle} {make(40)}"), (3, f"{make(40)} {middle} {make(40)}")]
    once = spark.createDataFrame(rows, "id bigint, text string").coalesce(1)
    twice = once.unionAll(once) if parts == 2 else once.unionAll(once).coalesce(1)
    for remove in (substring_removal.remove_repeated_strings, passage_removal.remove_repeated_passages):
        got = remove(twice).collect()
        assert len(got) == 6 and all(not r["spans"] for r in got)


def test_common_phrase_in_many_surroundings_makes_no_large_group(spark, monkeypatch):
    rng = random.Random(6)
    make = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    phrase = make(8)
    texts = [f"{make(45)} {phrase} {make(45)}" for _ in range(300)]
    texts += [f"new {t[100:-100]} end" for t in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string").repartition(3)
    removals = (substring_removal.remove_repeated_strings, passage_removal.remove_repeated_passages)
    whole = [remove(docs).orderBy("id").collect() for remove in removals]
    assert [sum(bool(r["spans"]) for r in rows) for rows in whole] == [20, 40]
    groups, settle = [], repeats._settle

    def watched(pieces, keep_first):
        groups.append(pieces.groupBy("key").agg(F.countDistinct("piece").alias("n")).agg(F.max("n")).first()[0])
        return settle(pieces, keep_first)

    monkeypatch.setattr(repeats, "_settle", watched)
    monkeypatch.setattr(repeats, "CONTEXTS", 50)
    monkeypatch.setattr(repeats, "SHARE", 1)
    assert [remove(docs).orderBy("id").collect() for remove in removals] == whole
    assert len(groups) == 2 and max(groups) <= 50


def test_passage_in_every_text_sends_few_rows_to_its_key(spark, monkeypatch):
    rng = random.Random(8)
    passage = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    rows = [(i, " ".join([*(f"a{i}x{k}" for k in range(20)), passage, *(f"b{i}x{k}" for k in range(20))])) for i in range(400)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "id bigint, text string").coalesce(2)
    largest, settle = [], repeats._settle

    def watched(pieces, keep_first):
        largest.append(pieces.groupBy("key", "piece").count().agg(F.max("count")).first()[0])
        return settle(pieces, keep_first)

    monkeypatch.setattr(repeats, "_settle", watched)
    monkeypatch.setattr(repeats, "CUT_BYTES", 2000)  # about three texts in a block
    for bits in (18, 4):  # with room for all pieces, and with pieces that push each other out
        monkeypatch.setattr(repeats, "SEEN_BITS", bits)
        strings = substring_removal.remove_repeated_strings(docs).collect()
        assert all((r["id"] == 0) == (not r["spans"]) and (r["id"] == 0 or passage.encode() not in bytes(r["kept"])) for r in strings)
        passages = passage_removal.remove_repeated_passages(docs).collect()
        assert all(len(words(r["kept"])) == 40 for r in passages)
    assert max(largest[:2]) < 40


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(3)
    for _ in range(200):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 50)), 0).astype(np.uint16)
        found = substring_removal.suffix_array(text, B.Rolling(), 100)
        assert found.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_common_prefixes_with_the_suffix_before():
    rng = np.random.default_rng(4)
    for most in (1, 2, 5, 8):
        text = np.append(rng.integers(1, 3, 60), 0).astype(np.uint16)
        order = [i for i in substring_removal.suffix_array(text, B.Rolling(), 100).tolist() if i + most <= len(text)]
        expected = [0] * len(text)
        for a, b in zip(order, order[1:]):
            expected[b] = next((k for k in range(most) if text[a + k] != text[b + k]), most)
        assert substring_removal.common_prefixes(text, np.array(order), B.Rolling(), most).tolist() == expected


def test_repetition_counts(docs, texts):
    rows = {r["doc_id"]: r for r in quality.repetition_report(docs).collect()}
    for i, t in texts:
        w, lines, seen = words(t), 0, set()
        for line in (t or "").split("\n"):
            if words(line):
                lines += line in seen
                seen.add(line)
        count, inside = Counter(zip(w, w[1:], w[2:])), set()
        for k in range(len(w) - 2):
            if count[tuple(w[k : k + 3])] > 1:
                inside |= {k, k + 1, k + 2}
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), lines, len(inside))
        assert not r["kept"] or (len(w) >= 50 and 2 * len(inside) <= len(w))
    assert rows[1]["kept"] and rows[1]["source"] == "s1"


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_are_complete(docs, texts, size):
    sets = {}
    for i, t in texts:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r["id"]: (r["n_shingles"], r["group"]) for r in near_duplicates.group_near_duplicates(docs, words=size).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_duplicates.keep_first(docs.unionAll(docs.where("doc_id = 1")), words=size)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i in group if group[i] == i)


def test_edited_copies_are_grouped_through_their_original(spark):
    """Each copy is close to the original only; texts with more edits stay alone."""
    original = [f"w{n}" for n in range(200)]

    def edited(i, edits):
        places = random.Random(i).sample(range(1, 199, 3), edits)
        return " ".join(f"new{i}x{n}" if n in places else w for n, w in enumerate(original))

    rows = [(i, edited(i, 8)) for i in range(40)] + [(40, " ".join(original))] + [(i, edited(i, 14)) for i in range(41, 60)]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words=2)
    assert {r["id"]: r["group"] for r in got.collect()} == {i: 0 if i <= 40 else i for i in range(60)}


def test_benchmark_passages(spark, docs, texts):
    items = [(1, " ".join(words(texts[1][1])[3:30])), (2, "two, words"), (None, "one"), (4, None), (5, "never seen at all")]
    marked = decontaminate.mark_items(docs, spark.createDataFrame(items, "item_id int, text string"))
    rows = {r["doc_id"]: r for r in marked.collect()}
    assert rows[1]["hit_items"] == ["1"] and [tuple(x) for x in rows[1]["hit_words"]] == [(3, 30)]
    one = next(i for i, t in texts if t == "one")
    assert rows[one + 1]["hit_items"] == ["2"] and rows[one]["hit_items"] == [] and rows[one]["hit_words"]
    left = decontaminate.drop_contaminated(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert left.columns == docs.columns and {1, one, one + 1}.isdisjoint(r["doc_id"] for r in left.collect())


def test_patterns_are_found_in_several_passes(spark, docs, texts, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(words(texts[i][1])[:15])) for i in range(8)], "item_id int, text string")
    whole = decontaminate.mark_items(docs, items).orderBy("doc_id").collect()
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 150)
    assert decontaminate.mark_items(docs, items).orderBy("doc_id").collect() == whole


def test_language_model_sums_all_segmentations():
    rolling, pieces = B.Rolling(), [b"a", b"b", b"ab", b"ba"]
    data = np.frombuffer(b"abab", np.uint8)
    lattice = language.Lattice(language.Pieces(pieces, rolling), rolling, rolling.sums(B.byte_values()[data]), np.array([0, 1]), np.array([4, 3]))
    chance = np.array([[0.1], [0.2], [0.3], [0.4], [0.0]])
    whole = lattice.whole(lattice.forward(chance))[:, 0]
    a, b, ab, ba = chance[:4, 0]
    assert np.allclose(whole, [a * b * a * b + ab * a * b + a * ba * b + a * b * ab + ab * ab, b * a + ba])


def test_language_model_sums_long_words_whole():
    rng = random.Random(5)
    pieces = [b" ", b"a", b"b", b"ab", b"bba", b"a" * 9, b"ab" * 20]
    chance = np.array([[rng.uniform(0.001, 0.1) for _ in range(2)] for _ in pieces] + [[0.0, 0.0]])
    texts = [bytes(rng.choices(b"ab", k=n)) for n in (33, 34, 64, 65, 96, 700)] + [b"a" * 2000, b"ab" * 150]
    rolling, data = B.Rolling(), np.frombuffer(b"".join(texts), np.uint8)
    end = np.cumsum([len(t) for t in texts])
    data, start, end = language._spaced(data, end - [len(t) for t in texts], end)
    got = language.long_words(language.Pieces(pieces, rolling), rolling, rolling.sums(B.byte_values()[data]), start, end, chance)
    for text, logs in zip(texts, got):
        text = b" " + text
        for lang in range(2):
            exact = [Decimal(1)]
            for t in range(1, len(text) + 1):
                exact.append(sum(exact[t - len(p)] * Decimal(chance[i, lang]) for i, p in enumerate(pieces) if text[:t].endswith(p)))
            assert abs(float(exact[-1].ln()) - logs[lang]) < 1e-6


def test_languages_of_odd_rows(spark):
    pieces = [bytes([b]) for b in range(256)] + [b" ab", b"gh"]
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("abab abba", "x"), ("ghgh hhg", "y")] * 4)]
    model = language.fit(spark.createDataFrame(rows, "id int, text string, lang string"), pieces)
    asked = [(0, "ab" * 40_000, 7, "k"), (1, "ab" * 40_000, 7, "k"), (2, "", None, None), (3, " \t\n", 1, "k"), (4, "gh " * 900_000, 1, "k")]
    docs = spark.createDataFrame(asked, "id int, text string, has_letter int, lang_pred string")
    got = sorted(language.identify(docs, *model, pieces).collect())
    assert [(r["id"], r["has_letter"], r["lang_pred"]) for r in got] == [(0, 7, "x"), (1, 7, "x"), (2, None, "und"), (3, 1, "und"), (4, 1, "y")]
    assert got[0]["score"] == got[1]["score"] and language.identify(docs.limit(0), *model, pieces).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)  # made-up languages with different letters
    say = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(i, say("abcde" if i % 2 else "defgh"), "x" if i % 2 else "y") for i in range(60)]
    pieces = [bytes([b]) for b in range(256)] + [b"ab", b"gh"]
    model = language.fit(spark.createDataFrame(rows[:40], "id int, text string, lang string"), pieces)
    asked = spark.createDataFrame([*rows[40:], (100, None, "x"), (101, "12 !", "x")], "id int, text string, lang string")
    got = {r["id"]: (r["lang"], r["lang_pred"]) for r in language.identify(asked, *model, pieces).collect()}
    assert all(a == b for i, (a, b) in got.items() if i < 100) and got[100][1] == got[101][1] == "und"
    assert language.fit(asked.limit(0), pieces)[0] == []


def test_toxic_words_and_misspellings(spark):
    rng = random.Random(2)  # made-up insults
    say = lambda: ["".join(rng.choices("abcdefghij", k=5)) for _ in range(40)]
    rows = []
    for i in range(400):
        w = say()
        if i % 4 == 0:
            w[7] = w[20] = rng.choice(["zorkwit", "plunkzor"])
        rows.append((" ".join(w), int(i % 4 == 0)))
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id int, toxic int")
    model = toxicity.fit(docs, labels)
    asked = [(0, " ".join(say())), (1, " ".join(say() + ["zorkwitt"] + say())), (2, None), (3, "")]
    got = {r["id"]: r["score"] for r in toxicity.score_texts(spark.createDataFrame(asked, "id int, text string"), model).collect()}
    assert got[1] > 0.5 > got[0] and 0 <= got[2] == got[3] <= 0.5


def test_toxicity_sample_is_bounded_and_takes_copies_once(spark):
    rows = [(i, f"text {i % 300}" if i < 900 else "copy", int(i % 2)) for i in range(3000)] + [(3000, None, 1), (3001, "", 1)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    sample, sizes = toxicity.sample_labelled(table.drop("toxic"), table.drop("text"), documents=50)
    assert sizes == {0: 151, 1: 152} and not sample.duplicated().any()
    assert (sample.groupby("toxic").size().between(20, 90)).all()
    again, _ = toxicity.sample_labelled(table.drop("toxic").repartition(5), table.drop("text"), documents=50)
    assert sample.equals(again)
    assert toxicity.fit(table.drop("toxic").limit(0), table.drop("text")) is None


def test_targets_and_flow():
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert mixing.targets([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    # b is small, and c's documents also belong to b: they fill b's share before b's own are repeated
    given = mixing.route([(("a",), 100), (("b",), 10), (("b", "c"), 50)], {"a": 50, "b": 40, "c": 20})
    assert given == [50, 10, 50]


def test_mix_comes_close_to_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.randint(0, 300), ["big" if i % 10 else None]) for i in range(3000)]
    mixed, sources = mixing.mix(spark.createDataFrame(rows, "id bigint, size bigint, sources array<string>"))
    got = {r["s"]: r["taken"] for r in mixed.groupBy(F.col("pattern")[0].alias("s")).agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    assert mixed.count() == len(rows) and all(abs(got[s] - target) < 300 for s, (_, target) in sources.items())
    assert mixed.agg(F.max("copies")).first()[0] <= 3


def test_shards_grow_into_the_new_one_only(spark):
    tree = sharding.even_tree(16)
    rows = spark.range(20000).select(F.col("id").alias("doc_id"), sharding.place(F.col("id"), tree).alias("shard"), sharding.place(F.col("id"), sharding.grow(tree)).alias("grown"))
    moved = rows.where("shard <> grown")
    assert {r["grown"] for r in moved.select("grown").distinct().collect()} == {16} and 900 < moved.count() < 1500
    for r in sharding.number_slots(rows).groupBy("shard").agg(F.count("slot"), F.countDistinct("slot"), F.min("slot"), F.max("slot")).collect():
        assert r[1] == r[2] == r[4] + 1 and r[3] == 0


def test_every_further_shard_takes_rows_only_into_itself(spark):
    sizes = (16, 17, 18, 19, 64, 65)
    rows = spark.range(20000).select(*[sharding.place(F.col("id"), sharding.even_tree(n)).alias(f"of{n}") for n in sizes]).toPandas()
    for old, new in zip(sizes, sizes[1:]):
        moved = rows[rows[f"of{old}"] != rows[f"of{new}"]]
        assert len(moved) and moved[f"of{new}"].min() >= old
        assert rows[f"of{new}"].nunique() == new and rows[f"of{new}"].value_counts().min() > 0.7 * 20000 / new


def test_documents_without_sources_stay_in_the_mix_once(spark):
    rows = [(1, 10, ["a"]), (2, 10, None), (3, 10, []), (4, 10, ["a", "b"]), (5, None, None)]
    mixed, _ = mixing.mix(spark.createDataFrame(rows, "id bigint, size bigint, sources array<string>"))
    found = {r["id"]: r["copies"] for r in mixed.collect()}
    assert mixed.count() == 5 and found[2] == found[3] == found[5] == 0


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "no"), ("a/d/x", None), (None, "All rights reserved."), ("z", ""), ("a/b/COPYING", "x\nGNU General Public License, version 3. y")]
    got = {r["path"]: (r["licence"], r["inherited"]) for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", False), "a/b/c.txt": ("GPL-3.0", True), "a/d/x": ("MIT", True), None: ("Proprietary", False), "z": (None, None), "a/b/COPYING": ("GPL-3.0", False)}


def test_notice_cosines_equal_brute_force(spark):
    """Every made-up notice against every template; and every template speaks of licensing."""
    rng = random.Random(9)
    vocabulary = sorted({w for t in licences.TEMPLATES.values() for w in re.findall("[a-z0-9]+", t.lower())}) + ["acme", "year", "and", "so", "on"]
    notices = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 12))) for _ in range(300)] + list(licences.TEMPLATES.values()) + ["", "??"]
    templates = licences.Templates(spark, list(licences.TEMPLATES.items()), licences.LEAST_COSINE)
    counts = {n: Counter(re.findall("[a-z0-9]+", t.lower())) for n, t in licences.TEMPLATES.items()}
    rare = lambda w: np.log((len(counts) + 1) / (sum(w in c for c in counts.values()) + 1)) + 1
    length = lambda c: np.sqrt(sum((n * rare(w)) ** 2 for w, n in c.items()))
    want = {}
    for i, text in enumerate(notices):
        c = Counter(re.findall("[a-z0-9]+", text.lower()))
        dots = {name: sum(c[w] * t[w] * rare(w) ** 2 for w in t) / length(t) / max(length(c), 1e-9) for name, t in counts.items()}
        best = min(dots, key=lambda name: (-round(dots[name], 9), name))
        if dots[best] >= licences.LEAST_COSINE:
            want[i] = (best, pytest.approx(dots[best], abs=1e-6))
    rows = spark.createDataFrame(list(enumerate(notices)), "id bigint, notice string")
    matched = {r["id"]: (r["licence"], r["cosine"]) for r in templates.match(rows).collect()}
    assert matched == want and len(want) > 20
    speaks = re.compile(licences.MARKERS)
    assert all(speaks.search(text) for _, text in [*licences.TEMPLATES.items(), *licence_texts()])


def test_licence_tags(spark):
    names = {"MIT": "MIT", "Apache-2.0": "Apache-2.0", "GPL-2.0-only": "GPL-2.0", "GPL-3.0": "GPL-3.0", "LGPL-3.0-or-later": "LGPL-3.0", "GPL-2.0+": "GPL-2.0", "BSD-3-Clause": "BSD-3-Clause", "(MPL-2.0 OR MIT)": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    rows = [(f"{i}/a.c", f"// SPDX-License-Identifier: {tag}\nint main;") for i, tag in enumerate(names)]
    got = {r["path"]: r["licence"] for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert list(names.values()) == [got[path] for path, _ in rows]
    assert licences.scan_licences(spark.createDataFrame(rows[:0], "path string, text string")).count() == 0


def test_licence_texts_are_compared_as_a_whole(spark):
    full = {k: max((t for n, t in licence_texts() if n == k), key=len) for k, _ in licence_texts()}
    comment = lambda text: "".join(f"# {line}\n" for line in text.split("\n"))
    untitled = full["MIT"][full["MIT"].index("Permission is") :]
    rows = [(f"{k}/LICENSE", f"Copyright (c) 2020 Some Owner. All rights reserved.\n\n{t}", k) for k, t in full.items()]
    rows += [(f"{k}/deep/er/code.py", "x = 1", k) for k in full]
    rows += [("untitled/COPYING", untitled, "MIT"), ("code/a.py", comment(untitled) + "import os\n" * 500, "MIT")]
    rows += [(f"code/{i}.c", f"/*\n{t}\n*/\n" + "int main;\n" * 500, k) for i, (k, t) in enumerate(licence_texts())]
    prose = "The owner of the house and the copyright of the book went to the end of the street, and the rest of it is for you. "
    rows += [("prose/a.txt", prose * 30, None)]
    got = {r["path"]: r["licence"] for r in licences.scan_licences(spark.createDataFrame(rows, "path string, text string, expected string")).collect()}
    assert got == {path: licence for path, _, licence in rows}


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    items = spark.createDataFrame([], "item_id int, text string")
    assert quality.keep_good(none).count() == near_duplicates.keep_first(none).count() == 0
    assert substring_removal.remove_repeated_strings(as_input(none)).count() == passage_removal.remove_repeated_passages(as_input(none)).count() == 0
    assert decontaminate.drop_contaminated(none, items).count() == 0 and decontaminate.drop_contaminated(docs, items).count() == docs.count()
    assert mixing.repeat_by_mix(none).count() == sharding.number_slots(sharding.assign_shards(none, sharding.even_tree(4))).count() == 0
