"""Word hashes: the same for a word wherever it stands, however long it or its neighbours are."""

from __future__ import annotations

import re

import pyarrow as pa

from tillpark.llm.words import hash_words, text_bytes


def test_long_words_are_one_word():
    long = "Ab3/" * (5 << 18)
    texts = [f"start {long} end", "", long, f"{long}x", long + long[:-1], "end " * 400_000 + long, f"{long[:-1]}", f"a {long}\tb", "end"]
    words = hash_words(*text_bytes(pa.array(texts)))
    said = [word for text in texts for word in re.findall(r"[^\x20\x09-\x0D]+", text)]
    assert len(words.hashes) == len(said)
    hashes = {}
    assert all(hashes.setdefault(word, h) == h for word, h in zip(said, words.hashes.tolist()))
    assert len(set(hashes.values())) == len(hashes)
    alone = [hash_words(*text_bytes(pa.array([word]))).hashes[0] for word in ("start", "end", "b")]
    assert alone == [hashes["start"], hashes["end"], hashes["b"]]
    lowered = hash_words(*text_bytes(pa.array([long])), lower=True).hashes
    assert lowered == hash_words(*text_bytes(pa.array([long.lower()]))).hashes
