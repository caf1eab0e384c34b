"""Benchmark passages inside documents, exact or lightly edited, found by q-gram filtering.

An item of m characters that stands in a document with at most k edits still shares m - q + 1 - k * q of its
q-grams, all on nearly the same diagonal (place in the document minus place in the item). So shared q-grams are
counted in overlapping bands of diagonals, and only bands that reach the bound are aligned. Lengths and places
count UTF-8 bytes; A-Z equals a-z and all white space is alike.

The benchmark is read in blocks of bounded size; each block travels to the workers and meets every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.llm.frames import join_rows, keyed_texts, read_table, whole_rows
from tillpark.llm.words import text_bytes, text_groups

Q = 8
EDITS_PER_100 = 8
BLOCK_BYTES = 1 << 20
_TABLE_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - _TABLE_BITS)
_BAND_BITS = 31

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[9, 10, 11, 12, 13]] = 32

LEAKS = "doc_id long, row_key long, item_id long, begin long, edits int"


def _grams(data: np.ndarray) -> np.ndarray:
    """Every run of 8 bytes as a number; a view without copying."""
    return np.ndarray((max(0, len(data) - Q + 1),), "<u8", np.ascontiguousarray(data), strides=(1,))


@dataclass
class Items:
    """One block of benchmark texts with the places of their q-grams, sorted by q-gram."""

    ids: list[int | None]
    texts: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    table: np.ndarray


def index_items(rows: list[tuple[int | None, bytes]], edits_per_100: int = EDITS_PER_100) -> Items:
    texts = [_PLAIN[np.frombuffer(text, np.uint8)] for _, text in rows]
    size = np.array([len(t) for t in texts])
    edits = np.minimum(size * edits_per_100 // 100, np.maximum(0, size - Q) // Q)
    grams = np.concatenate([_grams(t) for t in texts])
    count = size - Q + 1
    item = np.repeat(np.arange(len(rows)), count)
    place = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    order = np.argsort(grams, kind="stable")
    unique, first = np.unique(grams[order], return_index=True)
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[(unique * _SPREAD) >> _SHIFT] = True
    return Items([i for i, _ in rows], texts, edits, count - edits * Q, unique, np.append(first, len(order)), item[order], place[order], table)


def align(item: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn `item` into a part of `text`, and where that part ends.

    Only diagonals first to first + width - 1 are visited. Places outside the text match nothing.
    """
    low, high = max(0, first), min(len(text), first + width + len(item))
    window = np.full(width + len(item), -1, np.int16)
    window[low - first : high - first] = text[low:high]
    steps = np.arange(width)
    cost = np.zeros(width, np.int64)
    for row, char in enumerate(item):
        changed = cost + (window[row : row + width] != char)
        changed[:-1] = np.minimum(changed[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(changed - steps) + steps
    at = int(cost.argmin())
    return int(cost[at]), first + at + len(item)


def find_items(data: np.ndarray, offsets: np.ndarray, items: Items) -> list[tuple[int, int, int, int]]:
    """(text number, item number, begin, edits): the best place of each item in each text that holds it."""
    data = _PLAIN[data]
    grams = _grams(data)
    at = np.flatnonzero(items.table[(grams * _SPREAD) >> _SHIFT])
    slot = np.searchsorted(items.grams, grams[at])
    slot[slot == len(items.grams)] = 0
    doc = np.searchsorted(offsets, at, "right") - 1
    real = (items.grams[slot] == grams[at]) & (at + Q <= offsets[doc + 1])
    at, slot, doc = at[real], slot[real], doc[real]
    count = items.first[slot + 1] - items.first[slot]
    hit = np.repeat(items.first[slot] - np.cumsum(count) + count, count) + np.arange(count.sum())
    item = items.item[hit]
    longest = max(map(len, items.texts))
    diagonal = np.repeat(at - offsets[doc], count) - items.place[hit] + longest
    width = items.edits[item] + 1
    keys = ((np.repeat(doc, count) * len(items.ids) + item) << _BAND_BITS) | (diagonal // width)
    keys, shared = np.unique(keys, return_counts=True)
    both = shared.copy()
    neighbour = np.flatnonzero(keys[1:] == keys[:-1] + 1)
    both[neighbour] += shared[neighbour + 1]
    pair, band = keys >> _BAND_BITS, keys & ((1 << _BAND_BITS) - 1)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for k in np.flatnonzero(both >= items.least[pair % len(items.ids)]).tolist():
        of, which = divmod(int(pair[k]), len(items.ids))
        text, wanted, allowed = data[offsets[of] : offsets[of + 1]], items.texts[which], int(items.edits[which])
        if best.get((of, which), (1, 0))[0] == 0:
            continue
        first = int(band[k]) * (allowed + 1) - longest - allowed
        low = max(0, first)
        exact = text[low : first + 4 * allowed + 3 + len(wanted)].tobytes().find(wanted.tobytes())
        edits, end = (0, low + exact + len(wanted)) if exact >= 0 else align(wanted, text, first, 4 * allowed + 3)
        if edits <= allowed:
            best[of, which] = min(best.get((of, which), (edits, end)), (edits, end))
    return [(of, which, max(0, end - len(items.texts[which])), edits) for (of, which), (edits, end) in best.items()]


def _leaks(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_groups(whole):
            found = find_items(*text_bytes(batch.column("text")), items)
            row = pa.array([f[0] for f in found], pa.int64())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()).take(row),
                "row_key": batch.column("row_key").take(row),
                "item_id": pa.array([items.ids[f[1]] for f in found], pa.int64()),
                "begin": pa.array([f[2] for f in found], pa.int64()),
                "edits": pa.array([f[3] for f in found], pa.int32()),
            })


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int | None, bytes]]]:
    held, size = [], 0
    for row in benchmark.select("item_id", "text").where(F.octet_length("text") >= Q).toLocalIterator():
        text = row.text.encode()
        if held and size + len(text) > block_bytes:
            yield held
            held, size = [], 0
        held.append((row.item_id, text))
        size += len(text)
    if held:
        yield held


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, edits_per_100: int = EDITS_PER_100, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, row_key, item_id, begin, edits): the benchmark items that each document holds.

    `docs` has doc_id, row_key and text (see keyed_texts), `benchmark` item_id and text. An item counts when it
    stands in a document with at most edits_per_100 edits for 100 bytes (fewer in items under about 40 bytes).
    begin is about where it starts. Null texts and items under 8 bytes match nothing; repeated rows and items
    each give their rows.
    """
    found = [
        docs.mapInArrow(lambda rows, items=index_items(block, edits_per_100): _leaks(rows, items), LEAKS)
        for block in _blocks(benchmark, block_bytes)
    ]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], LEAKS)


def remove_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, with all their columns."""
    leaks = benchmark_leaks(keyed_texts(docs), benchmark).select("doc_id", "row_key").distinct()
    return join_rows(whole_rows(docs), leaks, "left_anti").select("row.*")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, where it begins and with how many edits."""
    docs = keyed_texts(read_table(spark, folder, "documents"))
    return benchmark_leaks(docs, read_table(spark, folder, "benchmark")).drop("row_key")
