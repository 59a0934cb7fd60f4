"""Periodic runs against a search at every distance."""

import hashlib
import random

from dailyseries.llm import periodic_runs as R


def brute_runs(words, least=12):
    n, found = len(words), {}
    for lag in range(1, n // 2 + 1):
        i = 0
        while i < n - lag:
            j = i
            while j < n - lag and words[j] == words[j + lag]:
                j += 1
            if j - i >= lag and j - i + lag >= least:
                found.setdefault((i, j - i + lag), lag)
            i = j + 1
    return sorted((start, lag, length) for (start, length), lag in found.items())


def made_up_texts():
    """Random words with repeated stretches, words that repeat at many distances, and odd rows."""
    rng = random.Random(11)
    parity = [str(i.bit_count() % 2) for i in range(2048)]  # has no run of three or more periods
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [None, "", " \n\t", "one", "a " * 100, "ab" * 90, " ".join("ab" * 60 + "a" + "ab" * 60), " ".join(parity)]
    texts += [" ".join(parity[:700] * 2), " ".join(fibonacci[-1]), "é\x0bé\x0c" * 9, "x  y\n" * 12]
    for _ in range(150):
        letters = "abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 26])]
        words = rng.choices(letters, k=rng.randint(1, 250))
        for _ in range(rng.randint(0, 4)):
            period = rng.randint(1, 60)
            at = rng.randint(0, len(words))
            words[at:at] = (rng.choices(letters, k=period) * 8)[: rng.randint(period, min(8 * period, 300))]
        texts.append(" ".join(words))
    return texts


def test_runs_and_remaining_words(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    marked = R.mark_runs(docs.repartition(3))
    assert marked.columns == ["doc_id", "text", "runs", "collapsed"]
    report = {r.doc_id: r for r in R.run_report(docs).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for row in marked.collect():
        words = (row.text or "").split()
        want = brute_runs(words)
        assert [(r.start, r.period, r.length) for r in row.runs] == want
        again = {i for start, lag, length in want for i in range(start + lag, start + length)}
        left = " ".join(w for i, w in enumerate(words) if i not in again)
        assert row.collapsed == left
        got = report[row.doc_id]
        best = min(want, key=lambda r: (-r[2], r[0], r[1]), default=(None,) * 3)
        assert (got.n_runs, got.start, got.period, got.length) == (len(want), *best)
        assert got.exponent_milli == (1000 * best[2] // best[1] if want else None)
        assert got.runs_sha256 == sha("".join(f"{s},{n},{q}\n" for s, q, n in want))
        assert got.collapsed_sha256 == sha(left)


def test_empty_table_and_very_long_text(spark):
    docs = spark.createDataFrame([("x " * 1_200_000,)], "text string")  # longer than one block
    row = R.mark_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 1_200_000, 1)] and row.collapsed == "x"
    assert R.mark_runs(docs.limit(0)).count() == 0
