"""Encoding of texts into the pieces of a public vocabulary by pair merges, and back.

The file is a sentencepiece model of pair merges with byte fallback. A text gets one space in front, and
its characters are merged pair by pair: always the pair whose piece has the best score, the leftmost of
several. Characters without a piece become their UTF-8 bytes.

No piece of the vocabulary can span certain pairs of characters, so a text falls apart there into words
that are encoded alone, each distinct word of a block once. All words are merged at the same time in flat
numpy arrays: every round finds the best pair of each word, merges it and closes the gaps, until no word has
a pair left.

Rules for odd input: a null or empty text has no pieces, and no ids decode to an empty text; a very long
text is encoded as a whole; equal texts get equal ids; all other columns pass through, except one with the
name of the result column, which is replaced.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dailyseries.llm import blocks as B
from dailyseries.sources.tables import read_table

SPACE = "▁"  # stands for a blank in pieces
# Symbols from here on are single characters without a piece: this number plus the code point.
_CHARACTER = 1 << 24
_NO_PAIR = np.iinfo(np.int64).max
_JOIN_BITS = 24


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)


def _join_slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * 40503 + right) & ((1 << _JOIN_BITS) - 1)


class Vocabulary:
    """Tables of a model: which characters may join, what each pair of symbols becomes, and each piece's bytes.

    Their size depends on the vocabulary alone.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        if model.normalize(" a  b") != f"{SPACE * 2}a{SPACE * 2}b" or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError("the model must keep texts as they are, put a blank in front and have a piece for each byte")
        names = [model.id_to_piece(i) for i in range(len(model))]
        self.first_byte = model.piece_to_id("<0x00>")
        plain = {
            name: i for i, name in enumerate(names) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        }
        self.bytes = [name.replace(SPACE, " ").encode() for name in names]
        for i in range(len(names)):
            if model.is_byte(i):
                self.bytes[i] = bytes([int(names[i][3:5], 16)])
            elif model.is_control(i):
                self.bytes[i] = b""
            elif model.is_unknown(i):
                self.bytes[i] = " ⁇ ".encode()

        characters = {name: i for name, i in plain.items() if len(name) == 1}
        self.characters = np.array(sorted(map(ord, characters)), dtype=np.int64)
        self.character_ids = np.array([characters[chr(c)] for c in self.characters], dtype=np.int64)
        symbol = dict(plain)
        joins, pairs = set(), {}
        for name, i in plain.items():
            joins.update(zip(name, name[1:]))
            for cut in range(1, len(name)):
                halves = [symbol.get(x, _CHARACTER + ord(x) if len(x) == 1 else None) for x in (name[:cut], name[cut:])]
                if None not in halves:
                    pairs[tuple(halves)] = i
        self.joins = np.zeros(1 << _JOIN_BITS, dtype=bool)
        self.joins[_join_slot(*np.array([[ord(a), ord(b)] for a, b in joins], dtype=np.int64).T)] = True

        # Equal scores share a rank. Pairs are looked up by one number made of both symbols.
        _, rank = np.unique([-model.get_score(i) for i in range(len(names))], return_inverse=True)
        keys = np.array([(a << 32) | b for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ids = np.array(list(pairs.values()), dtype=np.int64)[order]
        self.pair_ranks = rank[self.pair_ids].astype(np.int64)
        # A piece is orderly if no pair that it takes part in comes before or together with it.
        self.orderly = np.ones(len(names), dtype=bool)
        for (left, right), i in pairs.items():
            for half in (left, right):
                if half < _CHARACTER and rank[i] <= rank[half]:
                    self.orderly[half] = False
        self.blank_rank = -1
        self._add_blank_runs(plain, pairs, rank)

    def _add_blank_runs(self, plain: dict, pairs: dict, rank: np.ndarray) -> None:
        """Table of how a run of blanks is cut, if pieces of several blanks tie and join nothing else.

        Such a run grows from the left, and the longest piece is complete before the next one begins. So
        a run is cut into longest pieces and a rest, both found once by merging pair by pair.
        ``blank_pieces[n, i]`` is the piece that begins at blank ``i`` of ``n``, or -1.
        """
        longer = {i for name, i in plain.items() if len(name) > 1 and not name.strip(SPACE)}
        if not longer or len({rank[i] for i in longer}) > 1:
            return
        tied = {i for i in plain.values() if rank[i] == rank[min(longer)]} - {plain[SPACE]}
        if tied != longer or any(i not in longer for pair, i in pairs.items() if longer & set(pair)):
            return
        size = {i: len(self.bytes[i]) for i in (plain[SPACE], *longer)}
        longest = max(size.values())
        table = np.full((longest + 1, longest), -1, dtype=np.int64)
        for n in range(1, longest + 1):
            ids, _ = merge_words(np.full(n, ord(SPACE)), np.array([0, n]), self)
            table[n, np.cumsum([0, *(size[i] for i in ids[:-1].tolist())])] = ids
        if table[longest, 0] in longer and (table[longest, 1:] < 0).all():
            self.blank_pieces, self.blank_rank = table, int(rank[min(longer)])

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.characters, codes), len(self.characters) - 1)
        return np.where(self.characters[at] == codes, self.character_ids[at], _CHARACTER + codes)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of neighbours; pairs without a piece have the rank ``_NO_PAIR``."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = self.pair_keys[at] == keys
        return np.where(known, self.pair_ranks[at], _NO_PAIR), self.pair_ids[at]


def _cut_blanks(symbol: np.ndarray, word: np.ndarray, chosen: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """New symbols and which to keep, after the runs of blanks in the chosen words were cut into their pieces."""
    table = vocabulary.blank_pieces
    blank = np.flatnonzero(chosen & (symbol == table[1, 0]))
    new_run = (np.diff(blank, prepend=-2) != 1) | (np.diff(word[blank], prepend=-1) != 0)
    begin = np.flatnonzero(new_run)
    size = np.diff(np.append(begin, len(blank)))
    within = np.arange(len(blank)) - np.repeat(begin, size)
    offset = within % table.shape[1]
    piece = table[np.minimum(np.repeat(size, size) - within + offset, table.shape[1]), offset]
    symbol, keep = symbol.copy(), np.ones(len(symbol), dtype=bool)
    symbol[blank], keep[blank] = piece, piece >= 0
    return symbol, keep


def _before_better(
    symbol: np.ndarray, word: np.ndarray, at: np.ndarray, piece: np.ndarray, best: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Which of the best pairs merge in this round: in each word, all up to the first whose piece forms a
    pair with a neighbour that is as good or better, since that pair comes before the remaining ones."""
    better = np.zeros(len(at), dtype=np.int64)
    risky = np.flatnonzero(~vocabulary.orderly[piece])
    if not len(risky):
        return better == 0
    new, limit = piece[risky], best[risky]
    left, right = symbol[np.maximum(at[risky] - 1, 0)], symbol[np.minimum(at[risky] + 2, len(symbol) - 1)]
    for pair in ((left, new), (new, right), (new, new)):
        better[risky] |= vocabulary.pairs(*pair)[0] <= limit
    before = np.cumsum(better) - better
    first = np.flatnonzero(np.diff(word[at], prepend=-1))
    return before == np.repeat(before[first], np.diff(np.append(first, len(at))))


def merge_words(codes: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of many words end to end, and where each word's ids start (one more at the end).

    ``codes`` holds the characters of all words, ``first`` the first one of each (one more at the end).
    """
    words = len(first) - 1
    word = np.repeat(np.arange(words), np.diff(first))
    symbol = vocabulary.symbols(codes)
    done_symbols, done_words = [], []
    rank, piece = np.full(len(symbol), _NO_PAIR), np.zeros(len(symbol), dtype=np.int64)
    stale = np.arange(len(symbol))
    while len(symbol):
        # look up the pairs that the last round changed; the last symbol of a word has none
        stale = stale[stale < len(symbol) - 1]
        rank[-1] = _NO_PAIR
        rank[stale], piece[stale] = vocabulary.pairs(symbol[stale], symbol[stale + 1])
        rank[stale[word[stale] != word[stale + 1]]] = _NO_PAIR

        begin = np.flatnonzero(np.diff(word, prepend=-1))
        size = np.diff(np.append(begin, len(word)))
        best = np.repeat(np.minimum.reduceat(rank, begin), size)
        finished = best == _NO_PAIR
        done_symbols.append(symbol[finished])
        done_words.append(word[finished])

        hit = (rank == best) & ~finished
        blanks = ~finished & (best == vocabulary.blank_rank)
        kept = ~finished
        if blanks.any():
            hit &= ~blanks
            symbol, keep = _cut_blanks(symbol, word, blanks, vocabulary)
            kept &= keep
        # of pairs that overlap, every other one merges, from the left
        at = np.flatnonzero(hit)
        begin = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))) % 2 == 0]
        at = at[_before_better(symbol, word, at, piece[at], best[at], vocabulary)]
        symbol[at] = piece[at]
        kept[at + 1] = False

        changed = np.zeros(len(symbol) + 1, dtype=bool)
        changed[at] = True
        changed[:-1] |= blanks
        place = np.cumsum(kept) - 1
        moved = place[np.flatnonzero(changed[:-1] & kept)]
        symbol, word, rank, piece = symbol[kept], word[kept], rank[kept], piece[kept]
        stale = np.unique(np.concatenate([moved, moved[moved > 0] - 1]))
    symbol, word = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (done_symbols, done_words))
    order = np.argsort(word, kind="stable")
    return _with_bytes(symbol[order], word[order], words, vocabulary.first_byte)


def _with_bytes(symbol: np.ndarray, word: np.ndarray, words: int, first_byte: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the pieces of their UTF-8 bytes."""
    bare = np.flatnonzero(symbol >= _CHARACTER)
    if len(bare):
        code = symbol[bare] - _CHARACTER
        length = 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000)
        size = np.ones(len(symbol), dtype=np.int64)
        size[bare] = length
        start = np.cumsum(size) - size
        symbol, word = np.repeat(symbol, size), np.repeat(word, size)
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])
        for i in range(4):
            some = length > i
            tail = length[some] - 1 - i
            bits = code[some] >> (6 * tail)
            symbol[start[bare[some]] + i] = first_byte + (lead[length[some]] | bits if i == 0 else 0x80 | (bits & 0x3F))
    return symbol, np.concatenate([[0], np.cumsum(np.bincount(word, minlength=words))])


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> pa.ListArray:
    """Piece ids of each text."""
    texts = [f" {t}" if t else "" for t in texts]
    codes = _codes("".join(texts))
    codes = np.where(codes == 32, ord(SPACE), codes)
    at = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    if not len(codes):
        return pa.array([[] for _ in texts], pa.list_(pa.int32()))
    cut = np.ones(len(codes) + 1, dtype=bool)
    cut[1:-1] = ~vocabulary.joins[_join_slot(codes[:-1], codes[1:])]
    cut[at] = True
    edges = np.flatnonzero(cut)
    # each distinct word is merged once
    raw = codes.astype(np.uint32)
    spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges * 4), pa.py_buffer(raw)])
    distinct = spelled.dictionary_encode()
    spelling = distinct.dictionary
    ends = np.frombuffer(spelling.buffers()[1], dtype=np.int64)[: len(spelling) + 1]
    letters = np.frombuffer(spelling.buffers()[2], dtype=np.uint32)[: ends[-1] // 4].astype(np.int64)
    ids, first = merge_words(letters, ends // 4, vocabulary)

    word = distinct.indices.to_numpy()
    size = np.diff(first)[word]
    after = np.concatenate([[0], np.cumsum(size)])
    flat = ids[np.arange(after[-1]) + np.repeat(first[word] - after[:-1], size)]
    return pa.ListArray.from_arrays(pa.array(after[np.searchsorted(edges, at)].astype(np.int32)), pa.array(flat.astype(np.int32)))


def _replace_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("dailyseries-each-byte", _replace_byte)


def decode_ids(ids: pa.ListArray, vocabulary: Vocabulary) -> list[str]:
    """The text of each list of ids; bytes that form no character become U+FFFD, one each."""
    pieces = pa.array(vocabulary.bytes, pa.large_binary()).take(ids.flatten())
    ends = np.frombuffer(pieces.buffers()[1], dtype=np.int64)
    raw = pieces.buffers()[2].to_pybytes() if len(pieces) else b""
    at = ends[np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])].tolist() if len(pieces) else [0] * (len(ids) + 1)
    texts = (raw[i + (raw[i : i + 1] == b" " and i < j) : j] for i, j in zip(at, at[1:]))
    return [t.decode("utf-8", "dailyseries-each-byte") for t in texts]


def _with_column(docs: DataFrame, name: str, kind: str, source: str, model_file: str, convert) -> DataFrame:
    """``docs`` with the column ``name``, made from the column ``source`` in bounded blocks."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    rows = docs.withColumn(name, F.lit(None).cast(kind)) if name != source else docs
    names, place = rows.columns, rows.columns.index(name)
    given = names.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in convert(batch, given, vocabulary.value):
                batch_part, made = part
                columns = list(batch_part.columns)
                columns[place] = made
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, rows.schema)


def encode(docs: DataFrame, model_file: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """Every row with the piece ids of its text."""

    def convert(batch: pa.RecordBatch, given: int, vocabulary: Vocabulary):
        for block in B.blocks([batch], batch.schema.names[given]):
            raw, at = block.data.tobytes(), block.at.tolist()
            yield block.batch, encode_texts([raw[i:j].decode("utf-8", "replace") for i, j in zip(at, at[1:])], vocabulary)

    return _with_column(docs, ids, "array<int>", text, model_file or default_model(), convert)


def decode(docs: DataFrame, model_file: str | None = None, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Every row with the text of its piece ids."""

    def convert(batch: pa.RecordBatch, given: int, vocabulary: Vocabulary):
        if batch.num_rows:
            yield batch, pa.array(decode_ids(batch.column(given), vocabulary), pa.string())

    return _with_column(docs, text, "string", ids, model_file or default_model(), convert)


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of every document's piece ids, and the digest of the text that they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = decode(encode(docs, model_file).drop("text"), model_file)
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
