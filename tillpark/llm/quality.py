"""Document quality from passages: attention-based multiple-instance learning.

Labels belong to documents, but what spoils one may stand in a few passages. Every passage of a document is
encoded; a gated attention layer, learnt from document labels alone, weighs the passages; and the weighted
average of their codes gives the score. The network is fitted on a bounded sample of labelled documents and then
applied to every passage of every text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.llm.frames import read_table
from tillpark.llm.words import hash_words, text_bytes, text_groups

PASSAGE_WORDS = 32
SAMPLE_DOCUMENTS = 4000
SAMPLE_PASSAGES = 128
#: Bytes of text encoded at a time. Each takes some hundred bytes of memory meanwhile.
_ENCODED = 1 << 20
_PIECE = 1 << 18
_CODES, _GATES, _ROUNDS, _RATE, _DECAY = 24, 12, 250, 0.02, 1e-4

#: Byte groups: each ASCII sign by itself, then digits, capitals, small letters, white space, other bytes.
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_GROUPS = len(_SIGNS) + 5
_GROUP = np.full(256, _GROUPS - 1)
_GROUP[_SIGNS] = np.arange(len(_SIGNS))
_GROUP[48:58], _GROUP[65:91], _GROUP[97:123] = len(_SIGNS), len(_SIGNS) + 1, len(_SIGNS) + 2
_GROUP[[32, 9, 10, 11, 12, 13]] = len(_SIGNS) + 3
FEATURES = _GROUPS + 4


def encode_passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of `PASSAGE_WORDS` words, and where each text's passages begin. Every text has one at least."""
    data, offsets = text_bytes(column)
    words = hash_words(data, offsets, lower=True)
    count = np.diff(words.first)
    passages = np.maximum(1, -(-count // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(passages)])
    text = np.repeat(np.arange(len(count)), count)
    passage = first[text] + (np.arange(len(text)) - words.first[text]) // PASSAGE_WORDS
    total = int(first[-1])
    out = np.zeros((total, FEATURES), np.float32)
    if len(text):
        shares = np.zeros((total, _GROUPS), np.int64)
        for at in range(0, len(data), _PIECE):
            place = np.arange(at, min(at + _PIECE, len(data)))
            # Bytes before the first word of a passage belong to the passage before it, or to the first one.
            begins = np.searchsorted(words.begin, place, "right") - 1
            owner = np.maximum(passage[np.maximum(begins, 0)], first[np.searchsorted(offsets, place, "right") - 1])
            low, high = owner[0], owner[-1] + 1
            shares[low:high] += np.bincount((owner - low) * _GROUPS + _GROUP[data[place]], minlength=(high - low) * _GROUPS).reshape(-1, _GROUPS)
        out[:, :_GROUPS] = np.sqrt(shares / np.maximum(1, shares.sum(1, keepdims=True)))
        size = np.bincount(passage, minlength=total)
        order = np.lexsort((words.hashes, passage))
        again = np.concatenate([[False], (passage[order][1:] == passage[order][:-1]) & (words.hashes[order][1:] == words.hashes[order][:-1])])
        next_to = np.concatenate([[False], (passage[1:] == passage[:-1]) & (words.hashes[1:] == words.hashes[:-1])])
        per_word = np.maximum(1, size)
        out[:, _GROUPS] = np.bincount(passage[order], again, total) / per_word
        out[:, _GROUPS + 1] = np.bincount(passage, next_to, total) / per_word
        out[:, _GROUPS + 2] = np.log1p(np.bincount(passage, words.end - words.begin, total) / per_word)
        out[:, _GROUPS + 3] = size / PASSAGE_WORDS
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the network; `scores` applies it to encoded passages."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, begin, count = self.weights, first[:-1], np.diff(first)
        x = (passages - self.mean) / self.spread
        code = np.tanh(x @ w["code"] + w["code_bias"])
        heard, gate = np.tanh(code @ w["heard"]), _sigmoid(code @ w["gate"])
        weight = (heard * gate) @ w["attend"]
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, begin), count))
        weight /= np.repeat(np.add.reduceat(weight, begin), count)
        whole = np.add.reduceat(code * weight[:, None], begin)
        return {"x": x, "code": code, "heard": heard, "gate": gate, "weight": weight, "whole": whole, "score": _sigmoid(whole @ w["out"] + w["bias"])}

    def scores(self, passages: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.forward(passages, first)["score"]


def fit(passages: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = _ROUNDS) -> AttentionModel:
    """Fit by gradient descent (Adam) on the log loss of document labels; always starts from the same weights."""
    rng = np.random.default_rng(0)
    start = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    w = {
        "code": start(passages.shape[1], _CODES), "code_bias": np.zeros(_CODES, np.float32), "heard": start(_CODES, _GATES),
        "gate": start(_CODES, _GATES), "attend": start(_GATES), "out": start(_CODES), "bias": np.zeros(1, np.float32),
    }
    model = AttentionModel(passages.mean(0), passages.std(0) + 0.02, w)
    pace = {k: np.zeros_like(v) for k, v in w.items()}
    size = {k: np.zeros_like(v) for k, v in w.items()}
    begin, of = first[:-1], np.repeat(np.arange(len(labels)), np.diff(first))
    for step in range(1, rounds + 1):
        f = model.forward(passages, first)
        error = ((f["score"] - labels) / len(labels)).astype(np.float32)
        to_code = np.outer(error, w["out"])[of]
        to_weight = (to_code * f["code"]).sum(1)
        to_weight = f["weight"] * (to_weight - np.add.reduceat(f["weight"] * to_weight, begin)[of])
        both = np.outer(to_weight, w["attend"])
        to_heard, to_gate = both * f["gate"] * (1 - f["heard"] ** 2), both * f["heard"] * f["gate"] * (1 - f["gate"])
        to_code = (to_code * f["weight"][:, None] + to_heard @ w["heard"].T + to_gate @ w["gate"].T) * (1 - f["code"] ** 2)
        slope = {
            "code": f["x"].T @ to_code, "code_bias": to_code.sum(0), "heard": f["code"].T @ to_heard, "gate": f["code"].T @ to_gate,
            "attend": (f["heard"] * f["gate"]).T @ to_weight, "out": f["whole"].T @ error, "bias": error.sum(keepdims=True),
        }
        for k, g in slope.items():
            g = g + _DECAY * w[k]
            pace[k] = 0.9 * pace[k] + 0.1 * g
            size[k] = 0.99 * size[k] + 0.01 * g * g
            w[k] -= (_RATE * pace[k] / (1 - 0.9**step) / (np.sqrt(size[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def _sampled(batches):
    """Encoded passages of the sampled documents; of a long one, SAMPLE_PASSAGES at even distances."""
    for whole in batches:
        for batch in text_groups(whole, most=_ENCODED):
            rows, first = encode_passages(batch.column("text"))
            kept = [rows[a:b][np.linspace(0, b - a - 1, min(b - a, SAMPLE_PASSAGES)).astype(int)].tobytes() for a, b in zip(first, first[1:])]
            yield pa.record_batch({"label": batch.column("label").cast(pa.int32()), "passages": pa.array(kept, pa.binary())})


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> AttentionModel:
    """Fit on at most `sample` labelled documents, picked by a hash of doc_id, and SAMPLE_PASSAGES passages of each.

    `labels` has doc_id and label (0 or 1); rows without either are left out. Without any labelled text, as in
    empty tables, the model gives every text 0.5.
    """
    chosen = labels.where("doc_id is not null and label is not null").select("doc_id", "label")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    rows = texts.mapInArrow(_sampled, "label int, passages binary").toArrow()
    if not rows.num_rows:
        undecided = fit(np.zeros((1, FEATURES), np.float32), np.array([0, 1]), np.array([0.5], np.float32), rounds=0)
        undecided.weights["out"][:] = 0
        return undecided
    rows = sorted(zip(rows["passages"].to_pylist(), rows["label"].to_pylist()))
    parts = [np.frombuffer(p, np.float32).reshape(-1, FEATURES) for p, _ in rows]
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return fit(np.concatenate(parts), first, np.array([label for _, label in rows], np.float32))


def quality_score(model: AttentionModel) -> Callable[[Column | str], Column]:
    """A column function: the score (0 to 1) of a text column. Null and empty texts are scored as one empty passage."""

    def score(texts: pa.Array) -> pa.Array:
        found = [
            model.scores(*encode_passages(group.column("text")))
            for group in text_groups(pa.record_batch({"text": texts}), most=_ENCODED)
        ]
        return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a checksum of doc_id, never to learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def quality_model(spark: SparkSession, folder: str) -> AttentionModel:
    """The classifier of quality labels, fitted on the documents that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return train_quality(read_table(spark, folder, "documents"), labels)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and the decision at 0.5."""
    score = quality_score(quality_model(spark, folder))
    docs = read_table(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return docs.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
