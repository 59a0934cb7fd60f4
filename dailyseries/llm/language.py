"""Language identification with unigram pieces, summed over all ways to cut a text into pieces.

Every language has a probability for each piece of one fixed public vocabulary. A word's probability is
the sum over all its segmentations of the product of piece probabilities; a forward pass computes it
without listing them. The probabilities are learned by expectation maximisation over the same sums. A
text gets the language under which its words are likeliest.

The vocabulary is a byte-level rank file (``base64 rank`` per line), named by its path or by the folder
in the environment variable TOKENIZER_DIR. All single bytes are pieces, so every text can be scored. Words
are read with a space in front, because most pieces of such vocabularies begin with one.
Rules for odd input: a null text or one without a letter is ``und`` with score 0, as is every text when
nothing was learned; words of any length are summed whole; equal rows are scored alike.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailyseries.llm import blocks as B
from dailyseries.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Bytes of a word summed in one go; the sums of longer words are carried on from run to run, and only learning cuts them there.
WORD_BYTES = 32
# Longer words summed side by side.
LONG_WORDS = 64
# Documents per language that the model is fitted on, chosen by a hash of their text.
FIT_DOCUMENTS = 400
ROUNDS = 4
UNKNOWN = "und"


def read_pieces(path: str | None = None) -> list[bytes]:
    """Pieces of a rank file that a word with a space in front can hold."""
    path = path or os.environ["TOKENIZER_DIR"]
    if os.path.isdir(path):
        path = os.path.join(path, RANK_FILE)
    with open(path, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    return [p for p in pieces if not set(p.removeprefix(b" ")) & set(B.SPACES)]


class Pieces:
    """Numbers of the vocabulary's pieces, found by the hash of their bytes."""

    BITS = 20

    def __init__(self, pieces: list[bytes], rolling: B.Rolling):
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        end = np.cumsum([len(p) for p in pieces])
        start = end - [len(p) for p in pieces]
        self.keys = np.append(rolling.ranges(rolling.sums(B.byte_values()[data]), start, end), np.uint64(0))
        self.table = np.full((1 << self.BITS) + len(pieces), -1, dtype=np.int32)
        for i, slot in enumerate((self.keys[:-1] >> np.uint64(64 - self.BITS)).tolist()):
            while self.table[slot] >= 0:
                slot += 1
            self.table[slot] = i
        self.lengths = np.unique([len(p) for p in pieces])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece number of each hash, or the number of pieces where there is none."""
        slot = (keys >> np.uint64(64 - self.BITS)).astype(np.int64)
        found = self.table[slot]
        wrong = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(wrong):
            slot[wrong] += 1
            found[wrong] = self.table[slot[wrong]]
            wrong = wrong[(found[wrong] >= 0) & (self.keys[found[wrong]] != keys[wrong])]
        return np.where(found < 0, len(self.keys) - 1, found)


class Lattice:
    """All pieces inside distinct words, longest word first, and sums over their segmentations."""

    def __init__(self, pieces: Pieces, rolling: B.Rolling, sums: np.ndarray, start: np.ndarray, end: np.ndarray):
        length = end - start
        self.order = np.argsort(-length, kind="stable")
        start, self.length = start[self.order], length[self.order]
        self.longest = int(self.length[0]) if len(start) else 0
        # edges[t]: for the words of at least t bytes, (k, piece of the k bytes that end at t)
        self.alive = [int(np.searchsorted(-self.length, -t, side="right")) for t in range(self.longest + 1)]
        self.edges = [
            [(k, pieces.find(rolling.ranges(sums, start[: self.alive[t]] + t - k, start[: self.alive[t]] + t))) for k in pieces.lengths[pieces.lengths <= t].tolist()]
            for t in range(self.longest + 1)
        ]

    def forward(self, chance: np.ndarray) -> list[np.ndarray]:
        """At [t][word, language]: total probability of the first t bytes. ``chance``: [piece, language]."""
        sums = [np.ones((len(self.length), chance.shape[1]))]
        for t in range(1, self.longest + 1):
            n = self.alive[t]
            sums.append(sum(sums[t - k][:n] * chance[piece] for k, piece in self.edges[t]))
        return sums

    def whole(self, sums: list[np.ndarray]) -> np.ndarray:
        """Probability of each whole word, in the order the words were given."""
        out = np.empty_like(sums[0])
        for t in range(self.longest + 1):
            past = self.alive[t + 1] if t < self.longest else 0
            out[self.order[past : self.alive[t]]] = sums[t][past : self.alive[t]]
        return out

    def expected(self, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece by language over all segmentations of counted words."""
        sums = self.forward(chance)
        counts, whole = counts[self.order], self.whole(sums)[self.order]
        after = [np.zeros((self.alive[t], chance.shape[1])) for t in range(self.longest + 1)]
        uses = np.zeros_like(chance)
        for t in range(self.longest, 0, -1):
            past = self.alive[t + 1] if t < self.longest else 0
            after[t][past:] = 1.0  # words that end here
            n = self.alive[t]
            for k, piece in self.edges[t]:
                step = chance[piece] * after[t]
                after[t - k][:n] += step
                part = sums[t - k][:n] * step * counts[:n] / whole[:n]
                for lang in range(chance.shape[1]):
                    uses[:, lang] += np.bincount(piece, weights=part[:, lang], minlength=len(chance))
        return uses


def long_words(pieces: Pieces, rolling: B.Rolling, sums: np.ndarray, start: np.ndarray, end: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Logarithm of the probability of each word [word, language], for words too long to be summed without scaling."""
    out = np.empty((len(start), chance.shape[1]))
    reach = int(pieces.lengths[-1])
    order = np.argsort(start - end, kind="stable")
    for first in range(0, len(order), LONG_WORDS):
        word = order[first : first + LONG_WORDS]
        scale = np.zeros((len(word), chance.shape[1]))
        # past[:, reach + j]: probability of the first ``done + j`` bytes, divided by that of the first ``done``
        past = np.zeros((len(word), reach + WORD_BYTES + 1, chance.shape[1]))
        past[:, reach] = 1
        done = 0
        while len(word):
            stop = np.minimum(start[word, None] + done + np.arange(1, WORD_BYTES + 1), len(sums) - 1)[:, :, None]
            keys = rolling.ranges(sums, np.maximum(stop - pieces.lengths, 0), stop)
            step = chance[pieces.find(keys.ravel()).reshape(keys.shape)]
            for j in range(1, WORD_BYTES + 1):
                past[:, reach + j] = np.einsum("wkl,wkl->wl", step[:, j - 1], past[:, reach + j - pieces.lengths])
            left = (end - start)[word] - done
            last = left <= WORD_BYTES
            out[word[last]] = np.log(past[last, reach + left[last]]) + scale[last]
            word, scale, past = word[~last], scale[~last], past[~last]
            newest = past[:, -1].copy()
            past[:, : reach + 1] = past[:, WORD_BYTES:] / newest[:, None]
            scale += np.log(newest)
            done += WORD_BYTES
    return out


def _spaced(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words end to end, each with a space in front: their bytes, and where each starts and ends."""
    size = end - start + 1
    stop = np.cumsum(size)
    source = np.arange(size.sum()) - np.repeat(stop - size - start + 1, size)
    source[stop - size] = -1
    return np.where(source < 0, np.uint8(32), data[source]), stop - size, stop


def _runs(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of at most ``WORD_BYTES`` bytes, and the word that each belongs to."""
    count = -(-(end - start) // WORD_BYTES)
    word = np.repeat(np.arange(len(start)), count)
    begin = start[word] + (np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count)) * WORD_BYTES
    return begin, np.minimum(end[word], begin + WORD_BYTES), word


def fit(labelled: DataFrame, pieces: list[bytes], documents: int = FIT_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and the piece probabilities [piece, language], from rows with ``text`` and ``lang``.

    About ``documents`` rows of each language are used, chosen by a hash of the text; only their word
    counts reach the driver.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((len(pieces) + 1, 0))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, documents / sizes[lang]))])
    draw = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(1 << 53))
    words = labelled.where(draw < share[F.col("lang")]).select("lang", F.explode(F.split("text", r"[ \t\n\x0B\f\r]+")).alias("word"))
    counted = words.where("word <> ''").groupBy("word", "lang").count().toPandas()
    texts, at = np.unique(counted["word"].to_numpy(dtype=object), return_inverse=True)
    counts = np.zeros((len(texts), len(languages)))
    counts[at, np.searchsorted(languages, counted["lang"].to_numpy(dtype=str))] = counted["count"]

    rolling = B.Rolling()
    block = B.Block(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["word"]), "word")
    data, *words = _spaced(block.data, block.at[:-1], block.at[1:])
    start, end, word = _runs(*words)
    lattice = Lattice(Pieces(pieces, rolling), rolling, rolling.sums(B.byte_values()[data]), start, end)
    chance = np.full((len(pieces) + 1, len(languages)), 1.0 / len(pieces))
    chance[-1] = 0
    for _ in range(ROUNDS):
        uses = lattice.expected(chance, counts[word])
        uses[:-1] += 0.1 + 0.01 * uses[:-1].mean(axis=1, keepdims=True)  # no piece is impossible in any language
        chance = uses / uses[:-1].sum(axis=0)
        chance[-1] = 0
    return languages, chance


def identify(docs: DataFrame, languages: list[str], chance: np.ndarray, pieces: list[bytes], text: str = "text") -> DataFrame:
    """Other columns of every row with ``lang_pred`` and ``score``, the chance of that language among all."""
    if not languages:
        return docs.drop(text).withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    rest = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    fields = docs.select(*[f"`{c}`" for c in rest]).schema
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["lang_pred string", "score double"])
    model = docs.sparkSession.sparkContext.broadcast((pieces, chance))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = B.Rolling()
        names, odds = model.value
        table, spaces, values = Pieces(names, rolling), B.byte_class(B.SPACES), B.byte_values()
        for block in B.blocks(batches, text):
            start, end, row = block.tokens(spaces)
            _, one, at = np.unique(rolling.ranges(rolling.sums(values[block.data]), start, end), return_index=True, return_inverse=True)
            data, start, end = _spaced(block.data, start[one], end[one])
            sums = rolling.sums(values[data])
            long = end - start > WORD_BYTES
            lattice = Lattice(table, rolling, sums, start[~long], end[~long])
            logs = np.empty((len(one), len(languages)))
            logs[~long] = np.log(lattice.whole(lattice.forward(odds)))
            logs[long] = long_words(table, rolling, sums, start[long], end[long], odds)
            logs = logs[at]
            total = np.stack([np.bincount(row, weights=logs[:, i], minlength=block.rows) for i in range(len(languages))], axis=1)
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            letters = block.batch.column(len(rest)).to_numpy(zero_copy_only=False).astype(bool)
            found = [languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
            columns = [block.batch.column(i) for i in range(len(rest))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found), pa.array(np.where(letters, score, 0.0))], [*rest, "lang_pred", "score"])

    letter = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False)).alias("has_letter".ljust(1 + max(map(len, docs.columns)), "_"))  # longer than any other name
    return docs.select(*[f"`{c}`" for c in rest], letter, f"`{text}`").mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    pieces = read_pieces(vocabulary)
    languages, chance = fit(docs.where(~held_out).select("text", "lang"), pieces)
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), languages, chance, pieces)
