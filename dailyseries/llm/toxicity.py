"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so a misspelling that was never
seen shares most of its vector with the words it resembles. The vectors of a few neighbouring words are
averaged and go through a linear softmax; vectors and softmax are trained together. A document takes the
score of its most toxic passage, turned into a chance on labelled rows that the vectors were not fitted on.

Rules for odd input: a null or empty text has the score of a passage without evidence; equal rows score
alike; without labelled rows of both kinds every score is 0; a very long text is scored as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm import blocks as B
from dailyseries.sources.shared import keep_table
from dailyseries.sources.tables import read_table

GRAMS = (3, 4, 5)
BUCKET_BITS = 18
WIDTH = 8
PASSAGE_WORDS = 12
STEPS = 80
RATE = 0.05
# Labelled documents of each label that the model is fitted on, chosen by a hash of their text.
FIT_DOCUMENTS = 1500

_BREAKS = bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122))


class Words:
    """Words of a block as numbers of distinct words, and the n-gram buckets of each distinct word."""

    def __init__(self, block: B.Block, rolling: B.Rolling):
        sums = rolling.sums(B.byte_values(B.lower_table())[block.data])
        start, end, self.row = block.tokens(B.byte_class(_BREAKS))
        keys, one, self.word = np.unique(rolling.ranges(sums, start, end), return_index=True, return_inverse=True)
        start, end = start[one], end[one]
        n = np.arange(len(one))
        owner, grams = [n], [keys * np.uint64(5)]
        for size in GRAMS:
            count = np.maximum(end - start - size + 1, 0)
            at = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            owner.append(np.repeat(n, count))
            grams.append(rolling.ranges(sums, at, at + size))
            long = n[count > 0]  # first and last n-gram count as such, too
            owner += [long, long]
            grams += [rolling.ranges(sums, start[long], start[long] + size) * np.uint64(7), rolling.ranges(sums, end[long] - size, end[long]) * np.uint64(11)]
        self.owner = np.concatenate(owner)
        self.gram = (B.mix(np.concatenate(grams)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        self.grams = np.maximum(np.bincount(self.owner, minlength=len(one)), 1)

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Mean over the n-grams of each distinct word of one value per bucket."""
        return np.bincount(self.owner, weights=values[self.gram], minlength=len(self.grams)) / self.grams


def strongest(words: Words, values: np.ndarray, texts: int) -> np.ndarray:
    """Highest mean of word values over ``PASSAGE_WORDS`` neighbouring words of each text; 0 without words."""
    row, n = words.row, len(words.row)
    total = np.concatenate([[0.0], np.cumsum(words.averages(values)[words.word])])
    past = np.searchsorted(row, row, side="right") if n else row
    first = np.searchsorted(row, row, side="left") if n else row
    # a passage starts at every word that has enough words after it, or at the first word of a short text
    end = np.minimum(np.arange(n) + PASSAGE_WORDS, past)
    full = (end - np.arange(n) == PASSAGE_WORDS) | (np.arange(n) == first)
    mean = (total[end] - total[:-1]) / np.maximum(end - np.arange(n), 1)
    out = np.full(texts, -np.inf)
    np.maximum.at(out, row[full], mean[full])
    return np.where(np.isinf(out), 0.0, out)


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


class _Adam:
    def __init__(self, shape, rate):
        self.m, self.v, self.t, self.rate = np.zeros(shape), np.zeros(shape), 0, rate

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.t += 1
        self.m += 0.1 * (gradient - self.m)
        self.v += 0.01 * (gradient**2 - self.v)
        return self.rate * (self.m / (1 - 0.9**self.t)) / (np.sqrt(self.v / (1 - 0.99**self.t)) + 1e-9)


def train(texts: list[str], labels: np.ndarray, seed: int = 5) -> tuple[np.ndarray, float, float]:
    """Value of each n-gram bucket (its vector times the softmax weights), and slope and offset of the score."""
    rolling = B.Rolling()
    block = B.Block(pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"]), "text")
    words = Words(block, rolling)
    random = np.random.default_rng(seed)
    tuned = random.random(len(texts)) < 0.3  # for the slope and offset
    first = np.searchsorted(words.row, words.row, side="left")
    passage = np.unique(words.row * (len(words.row) + 1) + (np.arange(len(words.row)) - first) // PASSAGE_WORDS, return_inverse=True)[1]
    count = np.bincount(passage)
    owner = np.zeros(len(count), dtype=np.int64)
    owner[passage] = words.row
    toxic = labels[owner] == 1
    weight = np.where(tuned[owner], 0.0, 1.0)
    vectors, softmax = random.normal(0, 0.1, (1 << BUCKET_BITS, WIDTH)), random.normal(0, 0.1, (WIDTH, 2))
    bias = np.zeros(2)
    moves = _Adam(vectors.shape, RATE), _Adam(softmax.shape, RATE), _Adam(2, RATE)
    target = toxic.astype(float)
    for step in range(STEPS):
        # the mean of vectors times the softmax weights is the mean of their products
        pull = softmax[:, 1] - softmax[:, 0]
        evidence = words.averages(vectors @ pull)[words.word]
        logit = np.bincount(passage, weights=evidence) / count + bias[1] - bias[0]
        chance = _chance(logit)
        if step >= STEPS // 3:  # in a toxic text, only passages close to its worst one count as toxic
            worst = np.zeros(len(texts))
            np.maximum.at(worst, owner, chance)
            target = np.where(toxic & (chance >= 0.5 * worst[owner]), 1.0, 0.0)
            weight = np.where(tuned[owner] | (toxic & (target == 0)), 0.0, 1.0)
        balance = weight * np.where(target == 1, 0.5 / max((weight * target).sum(), 1), 0.5 / max((weight * (1 - target)).sum(), 1))
        error = balance * (chance - target)
        on_word = np.bincount(words.word, weights=(error / count)[passage], minlength=len(words.grams)) / words.grams
        on_gram = np.bincount(words.gram, weights=on_word[words.owner], minlength=1 << BUCKET_BITS)
        pooled, total = on_gram @ vectors, error.sum()
        vectors -= moves[0].step(on_gram[:, None] * pull + 1e-7 * vectors)
        softmax = softmax - moves[1].step(np.stack([-pooled, pooled], axis=1) + 1e-5 * softmax)
        bias = bias - moves[2].step(np.array([-total, total]))
    values = vectors @ (softmax[:, 1] - softmax[:, 0])
    return (values, *_calibrate(strongest(words, values, len(texts))[tuned], labels[tuned]))


def _calibrate(value: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from value to label, by Newton steps on a scaled value."""
    centre, spread = value.mean(), value.std() + 1e-9
    x = np.stack([(value - centre) / spread, np.ones(len(value))], axis=1)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = _chance(x @ w)
        slope = x.T @ (p - label) + 0.05 * w
        w = w - np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), slope), -2, 2)
    return float(w[0] / spread), float(w[1] - w[0] * centre / spread)


def sample_labelled(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", documents: int = FIT_DOCUMENTS
) -> tuple[pd.DataFrame, dict[int, int]]:
    """About ``documents`` different texts per label, chosen by hash, and how many different texts each label has.

    Documents and labels meet as ids and hashes of texts. Only the chosen texts are then fetched, so whole texts
    are never shuffled, and copies of a text count once.
    """
    hashes = docs.where(F.col(text).isNotNull()).select(key, F.xxhash64(text, F.lit("fit")).alias("hash"))
    labelled = labels.where("toxic IN (0, 1)").select(key, "toxic").join(hashes, key)
    different = keep_table(labelled.groupBy("hash", "toxic").agg(F.min(key).alias(key)))
    sizes = {r["toxic"]: r["count"] for r in different.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, documents / sizes.get(1, 1))).otherwise(min(1.0, documents / sizes.get(0, 1)))
    chosen = keep_table(different.where(F.shiftrightunsigned("hash", 11) / F.lit(float(1 << 53)) < share))
    # the number of chosen ids is bounded by the parameter, so they can go to every task
    found = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).dropDuplicates(["hash", "toxic"])
    return found.orderBy("hash", "toxic").select("text", "toxic").toPandas(), sizes


def score_texts(docs: DataFrame, model: tuple[np.ndarray, float, float] | None, text: str = "text") -> DataFrame:
    """Other columns of every row with ``score``, the chance that its text is toxic."""
    if model is None:
        return docs.drop(text).withColumn("score", F.lit(0.0))
    rest = [c for c in docs.columns if c not in (text, "score")]
    fields = docs.select(*[f"`{c}`" for c in rest]).schema
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["score double"])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = B.Rolling()
        values, slope, offset = shared.value
        for block in B.blocks(batches, text):
            score = _chance(slope * strongest(Words(block, rolling), values, block.rows) + offset)
            yield pa.RecordBatch.from_arrays([*(block.batch.column(i) for i in range(len(rest))), pa.array(score)], [*rest, "score"])

    return docs.select(*[f"`{c}`" for c in rest], f"`{text}`").mapInArrow(run, schema)


def fit(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", documents: int = FIT_DOCUMENTS
) -> tuple[np.ndarray, float, float] | None:
    """A model from texts and their labels (``key``, ``toxic``); None unless both labels occur."""
    rows, sizes = sample_labelled(docs, labels, key, text, documents)
    used = rows["toxic"].value_counts()
    if len(used) < 2:
        return None
    values, slope, offset = train(rows["text"].tolist(), rows["toxic"].to_numpy())
    # the sample holds more of the rarer label than the table does
    return values, slope, offset + float(np.log(sizes[1] / sizes[0]) - np.log(used[1] / used[0]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = fit(docs.where(~held_out), labels.where(~held_out))
    scored = score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
