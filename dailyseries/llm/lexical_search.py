"""Ranked search: the documents that match the words of each query best.

Words that many documents hold count little, repeated ones add less each time, and long texts are held back.
All scores are whole numbers, so that results don't depend on how rows are dealt out.

1. One pass over the texts keeps, for each document, how often it holds each word of the queries.
2. Each task indexes its documents. The documents of a word are clustered by similarity and cut into blocks; a block's
   summary holds, for every word of the queries, the largest part that any of its documents gives it.
3. The summary bounds the score of every document in the block. A query opens its rarest words first, skips a block only
   if the bound lies below what it has found already, and stops when all words left together can't reach that.
4. Tasks return their best documents for each query, and the best of those remain.

A first search over one document in ``SCOUT``, chosen by hash, gives a score that enough documents reach. The search
over all documents starts from there, so tasks return few rows however many there are. This changes no result.

Rules for odd input: null and empty texts hold no words and match nothing, and queries without words find
nothing; rows without an id are not searched; queries with the same id are one query with the words of all;
equal rows are ranked side by side; further columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dailyseries.llm import blocks as B
from dailyseries.sources.shared import keep_table
from dailyseries.sources.tables import read_table

TOP = 50
SCOUT = 64
# Different words that one pass searches for; more queries take more passes.
PASS_TERMS = 8192
# Numbers in the table of one index, documents times words: 64 MB.
INDEX_CELLS = 1 << 24
BLOCK_ROWS = 32
SKETCH = 32

_LETTERS = bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_BREAKS = ~B.byte_class(_LETTERS)


def terms_of(block: B.Block) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The lower-cased words of a block and the number of each one's text."""
    start, end, row = block.tokens(_BREAKS)
    return B.spelled(B.lower_table()[block.data], start, end), row


class Queries:
    """The words of some queries: their spelling, and the numbers of each query's words."""

    def __init__(self, texts: dict[object, list[str]]):
        self.ids, found = list(texts), {}
        self.words = []
        for parts in texts.values():
            block = B.Block(pa.RecordBatch.from_arrays([pa.array(parts, pa.string())], ["text"]), "text")
            spelled = sorted(set(terms_of(block)[0].to_pylist()))
            self.words.append(np.array([found.setdefault(w, len(found)) for w in spelled], dtype=np.int64))
        self.spelling = list(found)


def _passes(items: DataFrame, key: str, text: str) -> Iterator[Queries]:
    """Queries in groups with a bounded number of words each (more only where one query has more)."""
    rows = items.select(key, text).repartitionByRange(key).sortWithinPartitions(key).toLocalIterator()
    texts: dict[object, list[str]] = {}
    size = 0
    for name, words in rows:
        more = len((words or "").split())
        if name not in texts and texts and size + more > PASS_TERMS:
            yield Queries(texts)
            texts, size = {}, 0
        texts.setdefault(name, []).append(words or "")
        size += more
    if texts:
        yield Queries(texts)


def _word_counts(docs: DataFrame, spelling: list[bytes]) -> DataFrame:
    """Per document its length in words and, for each word searched for, how often it holds it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, n_terms = pa.array(spelling, pa.large_binary()), max(len(spelling), 1)
        for block in B.blocks(batches, "text"):
            spelled, row = terms_of(block)
            term = pc.index_in(spelled, wanted)
            known = term.is_valid().to_numpy(zero_copy_only=False)
            pair = row[known] * n_terms + term.drop_null().to_numpy()
            pair, count = np.unique(pair, return_counts=True)
            ends = np.searchsorted(pair, np.arange(block.rows + 1) * n_terms).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (pair % n_terms, count)]
            yield pa.RecordBatch.from_arrays(
                [block.batch.column(0), pa.array(B.per_text(row, block.rows)), *lists], ["id", "n", "terms", "counts"]
            )

    return docs.mapInArrow(run, "id bigint, n bigint, terms array<int>, counts array<int>")


class Index:
    """Documents of one task: the part that each word gives to each document's score, before its weight."""

    def __init__(self, table: pa.Table, weight: np.ndarray, total: int, length: int):
        ids, n = table.column("id").to_numpy(), table.column("n").to_numpy()
        order = np.argsort(ids, kind="stable")
        lists = table.column("terms").combine_chunks()
        doc = np.repeat(np.argsort(order), lists.value_lengths().to_numpy())
        term = lists.flatten().to_numpy()
        count = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        # the text's length against the mean, in hundredths, half of it fixed
        norm = (50 + (50 * n[order].astype(object) * total) // length).astype(np.int64)
        self.ids, self.weight = ids[order], weight
        self.part = np.zeros((len(ids), len(weight)), dtype=np.int32)
        self.part[doc, term] = 1_000_000_000 * count // (1000 * count + 20 * norm[doc])
        self.largest = self.part.max(axis=0).astype(np.int64)
        # similar documents get similar sketches: sums of weighted parts under fixed random signs
        sign = np.random.default_rng(0).choice([-1.0, 1.0], (len(weight), SKETCH)).astype(np.float32)
        self.sketch = (self.part * weight.astype(np.float32)) @ sign
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-9)
        by_term = np.lexsort((doc, term))
        self.posting, self.first = doc[by_term], np.searchsorted(term[by_term], np.arange(len(weight) + 1))
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def _blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The word's documents in order of similarity, where each block starts, and the summaries."""
        if term not in self.blocks:
            docs = self.posting[self.first[term] : self.first[term + 1]]
            # each document joins the most similar of some of them; clusters are cut into blocks
            leaders = docs[:: 2 * BLOCK_ROWS]
            cluster = np.argmax(self.sketch[docs] @ self.sketch[leaders].T, axis=1)
            order = np.argsort(cluster, kind="stable")
            docs, cluster = docs[order], cluster[order]
            begin = np.flatnonzero(np.diff(cluster, prepend=-1))
            within = np.arange(len(docs)) - np.repeat(begin, np.diff(np.append(begin, len(docs))))
            start = np.flatnonzero(within % BLOCK_ROWS == 0)
            self.blocks[term] = docs, start, np.maximum.reduceat(self.part[docs], start, axis=0)
        return self.blocks[term]

    def search(self, words: np.ndarray, least: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (by place) and scores above 0 and not below ``least``; at most ``top``, best first."""
        weight = self.weight[words]
        order = np.argsort(-weight * self.largest[words], kind="stable")
        words, weight = words[order], weight[order]
        left = np.cumsum((weight * self.largest[words])[::-1])[::-1]
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        least = max(least, 1)
        for i, word in enumerate(words):
            if left[i] < least:
                break
            docs, start, summary = self._blocks(int(word))
            # documents that hold an earlier word have been decided, so only the words from here on count
            open_blocks = summary[:, words[i:]].astype(np.int64) @ weight[i:] >= least
            docs = np.setdiff1d(docs[np.repeat(open_blocks, np.diff(np.append(start, len(docs))))], found)
            score = self.part[np.ix_(docs, words)].astype(np.int64) @ weight
            good = score >= least
            found, scores = np.concatenate([found, docs[good]]), np.concatenate([scores, score[good]])
            if len(found) > top:
                best = np.lexsort((found, -scores))[:top]  # places are in order of ids
                found, scores = found[best], scores[best]
            if len(found) == top:
                least = max(least, int(scores.min()))
        best = np.lexsort((found, -scores))
        return found[best], scores[best]


def _tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of ``rows`` rows; the last holds the rest."""
    pieces = (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows))
    held, size = [], 0
    for piece in pieces:
        if size + piece.num_rows > rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        held.append(piece)
        size += piece.num_rows
    if held:
        yield pa.Table.from_batches(held)


def _best(counts: DataFrame, queries: Queries, weight: np.ndarray, total: int, length: int, least: np.ndarray, top: int) -> DataFrame:
    """The best documents of each query (by number) with their rank and score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bar = least.copy()
        kept = [(np.zeros(0, dtype=np.int64),) * 2 for _ in bar]
        for table in _tables(batches, max(BLOCK_ROWS, INDEX_CELLS // max(len(weight), 1))):
            index = Index(table, weight, total, length)
            for q, words in enumerate(queries.words):
                place, score = index.search(words, int(bar[q]), top)
                ids, score = np.concatenate([kept[q][0], index.ids[place]]), np.concatenate([kept[q][1], score])
                best = np.lexsort((ids, -score))[:top]
                kept[q] = ids[best], score[best]
                if len(best) == top:
                    bar[q] = max(bar[q], kept[q][1][-1])
        query = np.repeat(np.arange(len(bar), dtype=np.int32), [len(ids) for ids, _ in kept])
        if len(query):
            ids, score = (np.concatenate(x) for x in zip(*kept))
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(score)], ["query", "id", "score"])

    found = counts.mapInArrow(run, "query int, id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= top)


def search(
    docs: DataFrame, items: DataFrame, top: int = TOP, key: str = "doc_id", item_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``top`` documents of each query: the query's id, ``rank`` from 1, the document's id and ``score``.

    A word's weight is the logarithm of how rare it is, in thousandths. Ids of documents are whole numbers.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    kind = items.schema[item_key].dataType.simpleString()
    out = spark.createDataFrame([], f"`{item_key}` {kind}, rank int, `{key}` bigint, score bigint")
    for queries in _passes(items, item_key, text):
        counts = keep_table(_word_counts(texts, queries.spelling))
        total, length = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not total or not queries.spelling:
            continue
        holding = np.zeros(len(queries.spelling), dtype=np.int64)
        for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            holding[term] = n
        weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)

        least = np.zeros(len(queries.ids), dtype=np.int64)
        matching = counts.where(F.size("terms") > 0)
        scouts = matching.where(F.pmod(F.xxhash64("id"), F.lit(SCOUT)) == 0)
        for row in _best(scouts, queries, weight, total, length, least, top).where(F.col("rank") == top).toLocalIterator():
            least[row["query"]] = row["score"]
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query int, `{item_key}` {kind}")
        best = _best(matching, queries, weight, total, length, least, top).join(F.broadcast(names), "query")
        out = out.unionAll(best.select(f"`{item_key}`", "rank", F.col("id").alias(key), "score"))
    return out


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
