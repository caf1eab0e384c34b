"""Piece ids and decoded texts: against the sentencepiece library."""

from __future__ import annotations

import random

import sentencepiece

from tillpark.llm.piece_tokenizer import PieceTokenizer, encode_documents, read_model

#: Made up for the test: control strings, spaces, line breaks, rare characters.
ODD = [
    "", " ", "  ", "   x", "a  b   c    d", "\n", " \n ", "\n\n\t", "<s> </s> <unk> <0x0A>", "▁", "x▁▁y", "é́ ñ 漢字 😀👩‍👩‍👧",
    "\x00a", "​ ﻿", "aaaa" * 50, " " * 40 + "end", "end" + " " * 37, "supercalifragilistic" * 9, "\r\nWindows\r\n", "१२३ ٣٤", " x　y",
]


def texts(folder):
    import pyarrow.parquet as pq

    return pq.read_table(f"{folder}/documents.parquet", columns=["text"])["text"].to_pylist()


def test_equals_the_library(data_dir):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    own = PieceTokenizer(model)
    rng = random.Random(3)
    alphabet = "abcdefghijklmnopqrstuvwxyz  \n.,-'éüñçTHE0123456789" + "漢😀▁"
    noise = ["ab" * 40, "the " * 40 + "antidisestablishment" * 5] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60))) for _ in range(4000)]
    for text in ODD + noise + texts(f"{data_dir}/sf0.001"):
        ids = own.encode(text).tolist()
        assert ids == library.encode(text), text[:80]
        assert own.decode(own.encode(text)) == library.decode(ids), text[:80]


def test_documents_keep_every_row(spark):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (2, None, "y"), (None, "", "z"), (3, "word " * 30000, "ids")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = encode_documents(docs).collect()
    assert sorted((str(r.doc_id), r.decoded_text) for r in got) == sorted((str(i), t or "") for i, t, _ in rows)
    assert encode_documents(docs.limit(0)).collect() == []
