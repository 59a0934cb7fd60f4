"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from dailyseries.llm import lexical_search as L

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def brute(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    total = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    queries = {}
    for name, text in items:
        queries.setdefault(name, set()).update(terms(text))
    out = set()
    for name, words in queries.items():
        scored = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * total // length if c else 0
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * m))
                for t in words
                if c[t]
            )
            if score > 0:
                scored.append((-score, i))
        out |= {(name, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts over few common and many rare words, with copies, ties and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéÄß7", k=rng.randint(1, 6))) for _ in range(600)]
    weights = [1 / (i + 1) for i in range(600)]
    make = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    docs = [make(rng.randint(1, 120)) for _ in range(900)]
    docs += [docs[0]] * 70 + [docs[5].upper(), None, "", " ,.; ", "word " * 40_000]
    items = [(i, make(rng.randint(1, 25))) for i in range(40)]
    items += [(40, docs[0]), (41, None), (42, "?!"), (43, "nowhere"), (None, "a b"), (7, "extra " + vocabulary[3])]
    return list(enumerate(docs)), items


@pytest.mark.parametrize("cells, pass_terms", [(L.INDEX_CELLS, L.PASS_TERMS), (1 << 15, 60)])
def test_ranks_equal_brute_force(spark, corpus, monkeypatch, cells, pass_terms):
    """Also with small indexes and several passes over the queries."""
    monkeypatch.setattr(L, "PASS_TERMS", pass_terms)
    docs, items = corpus
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id int, text string, score string").repartition(4)
    queries = spark.createDataFrame(items, "item_id int, text string")
    monkeypatch.setattr(L, "INDEX_CELLS", cells)
    found = L.search(table, queries, top=12)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == brute(docs, items, 12)


def test_blocks_are_skipped_only_below_their_bound(spark, corpus):
    """With one similar group that matches, the index opens fewer documents than hold the words."""
    import numpy as np
    import pyarrow as pa

    rng = random.Random(1)
    n = 640
    words = [sorted(rng.sample(range(0, 20), 8)) if i % 20 else [0, 30, 31, 32] for i in range(n)]
    table = pa.table({"id": range(n), "n": [len(w) for w in words], "terms": words, "counts": [[1] * len(w) for w in words]})
    table = table.set_column(2, "terms", table["terms"].cast(pa.list_(pa.int32())))
    index = L.Index(table, np.full(33, 1000), n, sum(map(len, words)))
    place, score = index.search(np.array([0, 30, 31, 32]), 0, 10)
    assert index.ids[place].tolist() == list(range(0, 200, 20))
    docs, start, summary = index._blocks(0)
    open_blocks = summary[:, [0, 30, 31, 32]].astype(np.int64).sum(axis=1) * 1000 >= score[-1]
    assert 0 < open_blocks.sum() < len(start)


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0][:5], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert L.search(docs.limit(0), items).count() == 0
    assert L.search(docs, items.limit(0)).count() == 0
