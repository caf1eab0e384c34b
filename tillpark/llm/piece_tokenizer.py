"""SentencePiece BPE encoding and decoding through a table of last tokens.

BPE gives every prefix of a text one encoding, and that encoding has one last token. The last token of a
prefix is the vocabulary piece ending there whose predecessor (the last token of what comes before the piece)
stays unmerged next to it. So one pass stores the last token of each prefix: an automaton lists the pieces
that end at each character, and a test on the pair of tokens picks the right one. Walking back from the end
through the table gives the ids.

Texts are cut where no piece can reach across (before spaces, around line breaks), so each distinct word is
encoded once per worker.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tillpark.llm.frames import read_table
from tillpark.llm.words import text_groups

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_NORMAL, _BYTE = 1, 6
_CACHED_WORDS = 500_000
_CACHED_PAIRS = 1_000_000
_SHORT = 64


class PieceTokenizer:
    """Encoder and decoder for a BPE model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("only models that keep texts as they are and add a leading space are supported")
        if {p.type for p in proto.pieces} - {1, 2, 3, _BYTE}:
            raise ValueError("user-defined and unused pieces are not supported")
        self.pieces = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        self.byte_ids = [0] * 256
        self.spelled = [b""] * len(self.pieces)
        for i, p in enumerate(proto.pieces):
            if p.type == _BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.spelled[i] = bytes([int(p.piece[3:5], 16)])
            elif p.type == _NORMAL:
                self.spelled[i] = p.piece.replace(SPACE, " ").encode()
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if len(piece) == 1 or self.merge(piece) == [piece]:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        inner = {c for piece in self.ids if len(piece) > 1 for c in piece}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("only models whose pieces hold no space after a letter are supported")
        breaks = "".join(c for c in "\n\t\r" if c not in inner)
        self.units = re.compile(f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+" + (f"|[{breaks}]" if breaks else "")).findall
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def merge(self, text: str) -> list[str]:
        """BPE by its definition: join the neighbours with the best-scored piece, leftmost first, until none is left."""
        if len(text) > _SHORT:
            return self._merge_long(text)
        score, none = self.scores.get, -float("inf")
        parts = list(text)
        offers = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while offers and (best := max(offers)) > none:
            at = offers.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del offers[at]
            if at:
                offers[at - 1] = score(parts[at - 1] + parts[at], none)
            if at < len(offers):
                offers[at] = score(parts[at] + parts[at + 1], none)
        return parts

    def _merge_long(self, text: str) -> list[str]:
        """The same with a queue, whose time grows little faster than the text."""
        parts: list[str | None] = list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        queue: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                joined = parts[left] + parts[right]
                if joined in self.scores:
                    heapq.heappush(queue, (-self.scores[joined], left, right, joined))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while queue:
            _, left, right, joined = heapq.heappop(queue)
            if parts[left] is None or parts[right] is None or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right] = joined, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]

    def _stays(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are what BPE makes of their joint text."""
        if len(self.pairs) >= _CACHED_PAIRS:
            self.pairs.clear()
        a, b = self.pieces[left], self.pieces[right]
        stays = self.pairs[left, right] = self.merge(a + b) == [a, b]
        return stays

    def _spell(self, char: str) -> list[int]:
        return [self.byte_ids[b] for b in char.encode()]

    def encode_unit(self, text: str) -> list[int]:
        """Ids of a text that holds spaces only at its start."""
        if text.startswith(SPACE * 2):
            # Pieces of several spaces share one score, so their merges depend on the position in the run.
            return [i for p in self.merge(text) for i in ([self.ids[p]] if p in self.ids else self._spell(p))]
        last, width = [-1] * len(text), [1] * len(text)
        known = self.pairs.get
        for end, (token, length) in self.automaton.iter(text):
            if last[end] >= 0:
                continue
            start = end - length
            if start >= 0 and (previous := last[start]) >= 0:
                stays = known((previous, token))
                if not (self._stays(previous, token) if stays is None else stays):
                    continue
            last[end], width[end] = token, length
        out: list[int] = []
        at = len(text) - 1
        while at >= 0:
            out += [last[at]] if last[at] >= 0 else reversed(self._spell(text[at]))
            at -= width[at]
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        words, out = self.words, []
        for unit in self.units(SPACE + text.replace(" ", SPACE)):
            ids = words.get(unit)
            if ids is None:
                if len(words) >= _CACHED_WORDS:
                    words.clear()
                ids = np.array(self.encode_unit(unit), np.int32).tobytes()
                if len(unit) < 100:
                    words[unit] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        spelled = b"".join(map(self.spelled.__getitem__, ids.tolist()))
        return (spelled[1:] if spelled[:1] == b" " else spelled).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def tokenizer_of(model: bytes) -> PieceTokenizer:
    """One tokenizer for each model and Python worker."""
    return PieceTokenizer(model)


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default that in the folder TOKENIZER_DIR names. They travel with the job."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    tokenizer = tokenizer_of(model)
    for whole in batches:
        for batch in text_groups(whole):
            ids = [tokenizer.encode(text or "") for text in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                "decoded_text": pa.array([tokenizer.decode(x) for x in ids], pa.string()),
            })


def encode_documents(docs: DataFrame, model: bytes | None = None) -> DataFrame:
    """Token ids of every whole text, and the text they decode to.

    Reads doc_id and text; returns one row per input row: doc_id, ids and decoded_text. A null text counts
    as empty, and an empty text has no ids. A literal U+2581 is read as a space, as the model's own library does.
    """
    model = model or read_model()
    return docs.select("doc_id", "text").mapInArrow(
        lambda rows: _encoded(rows, model), "doc_id long, ids array<int>, decoded_text string"
    )


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    encoded = encode_documents(read_table(spark, folder, "documents"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
