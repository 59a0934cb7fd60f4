"""Piece ids and decoded texts equal those of the sentencepiece library."""

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from dailyseries.llm import piece_tokens as P


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=P.default_model())


@pytest.fixture(scope="module")
def vocabulary():
    return P.Vocabulary(P.default_model())


def odd_texts():
    """Made-up texts: blanks of every length, literal marker characters, characters without a piece."""
    rng = random.Random(3)
    texts = [None, "", " ", "▁", "▁▁ x", "\x00\x01", "\r\n a", "😀😀x", "日本語", "<s></s><0x41>", "é", "﻿a"]
    texts += [" " * n + "a b" + " " * (3 * n) for n in range(40)]
    texts += ["".join(rng.choices("aabet hino  \n▁é日😀́.,01<>sx", k=rng.randint(1, 60))) for _ in range(800)]
    return texts


def test_ids_and_texts_equal_the_library(library, vocabulary):
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, len(library))]
    rng = random.Random(4)
    texts = odd_texts() + ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(800)]
    ids = P.encode_texts(texts, vocabulary)
    assert ids.to_pylist() == library.encode([t or "" for t in texts])
    assert P.decode_ids(ids, vocabulary) == [library.decode(i) for i in ids.to_pylist()]


@pytest.mark.parametrize("text", [" " * 200_000, "a" * 50_000, "ab" * 30_000, "é" * 20_000, "".join(random.Random(5).choices("aeintsrAB01+/", k=60_000))])
def test_one_very_long_word(library, vocabulary, text):
    assert P.encode_texts([text], vocabulary).to_pylist() == [library.encode(text)]


def test_bytes_that_form_no_character(library, vocabulary):
    import pyarrow as pa

    ids = [[library.piece_to_id(f"<0x{b:02X}>") for b in data] for data in (b"\xe6\x97", b"\xff\x41", b"\xf0\x9f\x98\x80\x80")]
    assert P.decode_ids(pa.array(ids, pa.list_(pa.int32())), vocabulary) == [library.decode(i) for i in ids]


def test_rows_keep_their_other_columns(spark, library):
    rows = [(i, t, [7]) for i, t in enumerate(odd_texts()[:60])] * 2
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids array<int>").repartition(3)
    coded = P.decode(P.encode(docs))
    assert coded.columns == ["doc_id", "text", "ids", "decoded"]
    for row in coded.collect():
        assert row.ids == library.encode(row.text or "") and row.decoded == library.decode(row.ids)
    assert P.decode(P.encode(docs.limit(0))).count() == 0


def test_document_digests(spark, library, scratch_dir):
    texts = odd_texts()[:30]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    found = {r.doc_id: tuple(r)[1:] for r in P.document_pieces(spark, scratch_dir).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert found[i] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
