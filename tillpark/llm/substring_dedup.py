"""Removal of passages that occur more than once, found by recompression.

Recompression rewrites a text in rounds. One round names every run of equal symbols, the others name
every pair whose left symbol is of type "left" and whose right symbol is of type "right"; the type is a
bit of the symbol's own name. Names are hashes of what they stand for, so every executor gives equal
runs and pairs the same name without exchanging a dictionary. Only the outermost symbol on either side of
a passage can depend on what surrounds the passage, so two equal passages share all their inner symbols.

A window of `width` words is filed under one inner symbol, its anchor. Neighbouring windows with the same
anchor form a segment. Spark then

1. keeps the segments whose anchor occurs more than once (equal windows always share their anchor);
2. settles segments whose whole word sequence occurs more than once: all their windows are repeated;
3. compares window by window, one copy of each remaining distinct segment: the borders of repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.llm.frames import join_rows, keyed_texts, read_table, stored
from tillpark.llm.words import Words, chain, hash_words, mix, range_hashes, text_bytes, text_groups

WIDTH = 35
PAIR_ROUNDS = 5
LONG_SYMBOL = 5

_U = np.uint64
_SEGMENT = "doc_id long, row_key long, begin int, windows int, anchor long, content long"


def _anchors(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, anchor position and anchor name of every window of `width` words inside one text.

    low and high bound, for each window, the symbols that any other occurrence of the same words also has:
    each round drops a border symbol that could merge with a neighbour outside the window.
    """
    name, first = words.hashes.copy(), words.first
    count = len(name)
    last = np.zeros(count, bool)
    last[first[1:][np.diff(first) > 0] - 1] = True
    window = np.flatnonzero(np.arange(count) + width <= np.repeat(first[1:], np.diff(first)))
    if not len(window):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, _U)
    start = np.arange(count + 1)
    low, high = window.copy(), window + width
    anchor, place = name[window], window.copy()
    for round_no in range(PAIR_ROUNDS + 1):
        size = len(name)
        if round_no == 0:
            joined = np.concatenate([[False], (name[1:] == name[:-1]) & ~last[:-1]])
        else:
            left = (mix(name + _U(round_no)) & _U(1)).astype(bool)
            joined = np.concatenate([[False], left[:-1] & ~left[1:] & ~last[:-1]])
        heads = np.flatnonzero(~joined)
        bounds = np.append(heads, size)
        of = np.append(np.cumsum(~joined) - 1, len(heads))
        length = np.diff(bounds)
        renamed = name[heads]
        merged = length > 1
        if round_no == 0:
            low, high = of[low] + 1, of[high - 1]
            renamed[merged] = chain(renamed[merged], length[merged].astype(_U))
        else:
            low, high = of[np.minimum(low + ~left[np.minimum(low, size - 1)], size)], of[high - left[high - 1]]
            renamed[merged] = chain(renamed[merged], name[heads[merged] + 1])
        last, start, name = last[bounds[1:] - 1], start[bounds], renamed
        inner = np.flatnonzero(low < high)
        if round_no < PAIR_ROUNDS:
            anchor[inner], place[inner] = chain(name[low[inner]], np.full(len(inner), round_no, _U)), start[low[inner]]
        spent = low >= high
        low[spent], high[spent] = len(name), 1
    # At the top level the anchor is the inner symbol of least rank; long symbols come first.
    low, high = low[inner], high[inner]
    if len(inner):
        fresh = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])]))
        low, high, repeats = low[fresh], high[fresh], np.diff(np.append(fresh, len(inner)))
        rank = mix(name + _U(PAIR_ROUNDS + 1)) >> _U(1)
        rank[np.diff(start) < LONG_SYMBOL] |= _U(1 << 63)
        best = low.copy()
        for step in range(1, int((high - low).max())):
            more = np.flatnonzero(low + step < high)
            other = low[more] + step
            better = rank[other] < rank[best[more]]
            best[more[better]] = other[better]
        best = np.repeat(best, repeats)
        anchor[inner], place[inner] = chain(name[best], np.full(len(best), PAIR_ROUNDS, _U)), start[best]
    return window, place, anchor


def _segment_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_groups(whole):
            words = hash_words(*text_bytes(batch.column("text")))
            window, place, anchor = _anchors(words, width)
            if not len(window):
                continue
            new = np.ones(len(window), bool)
            new[1:] = (place[1:] != place[:-1]) | (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)
            head = np.flatnonzero(new)
            count = np.diff(np.append(head, len(window)))
            begin = window[head]
            row = np.searchsorted(words.first, begin, "right") - 1
            content = range_hashes(words.hashes, begin, begin + count + width - 1, 1)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(row)).cast(pa.int64()),
                "row_key": batch.column("row_key").take(pa.array(row)),
                "begin": pa.array((begin - words.first[row]).astype(np.int32)),
                "windows": pa.array(count.astype(np.int32)),
                "anchor": pa.array(anchor[head].view(np.int64)),
                "content": pa.array(content.view(np.int64)),
            })


def _ranges(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and flat values of a list<struct<begin, windows, ...>> column."""
    lengths = np.diff(lists.offsets.to_numpy())
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def _window_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Two independent hashes of every window in the listed segments."""
    for whole in batches:
        for batch in text_groups(whole):
            words = hash_words(*text_bytes(batch.column("text")))
            row, spans = _ranges(batch.column("spans"))
            count = spans.field("windows").to_numpy().astype(np.int64)
            row, copies = np.repeat(row, count), np.repeat(spans.field("copies").to_numpy(), count)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            begin = np.repeat(spans.field("begin").to_numpy().astype(np.int64), count) + offset
            at = begin + words.first[row]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(row)).cast(pa.int64()),
                "row_key": batch.column("row_key").take(pa.array(row)),
                "begin": pa.array(begin.astype(np.int32)),
                "copies": pa.array(copies.astype(np.int32)),
                "high": pa.array(range_hashes(words.hashes, at, at + width, 2).view(np.int64)),
                "low": pa.array(range_hashes(words.hashes, at, at + width, 3).view(np.int64)),
            })


def repeated_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, row_key, begin, windows): runs of windows whose word sequence starts anywhere else too.

    `docs` has doc_id, row_key and text (see keyed_texts). A run covers words begin to
    begin + windows + width - 2 of its document, counted from 0.
    """
    segments = stored(docs.mapInArrow(lambda rows: _segment_rows(rows, width), _SEGMENT), "segments")
    shared = segments.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = segments.join(shared, "anchor").withColumn("variant", F.xxhash64("anchor", "content"))
    shared = stored(shared.drop("content"), "shared-segments")
    variants = stored(
        shared.groupBy("variant").agg(
            F.count("*").alias("copies"),
            F.min("anchor").alias("anchor"),
            F.min(F.struct("doc_id", "row_key", "begin", "windows")).alias("one"),
        ),
        "segment-variants",
    )
    settled = shared.join(variants.where("copies > 1").select("variant"), "variant")

    contested = variants.groupBy("anchor").count().where("count > 1").select("anchor")
    spans = (
        variants.join(contested, "anchor")
        .select("one.*", F.least("copies", F.lit(2)).cast("int").alias("copies"))
        .groupBy("doc_id", "row_key")
        .agg(F.collect_list(F.struct("begin", "windows", "copies")).alias("spans"))
    )
    borders = join_rows(docs, spans).select("doc_id", "row_key", "text", "spans")
    borders = stored(
        borders.mapInArrow(
            lambda rows: _window_rows(rows, width),
            "doc_id long, row_key long, begin int, copies int, high long, low long",
        ),
        "border-windows",
    )
    again = borders.groupBy("high", "low").agg(F.sum("copies").alias("copies")).where("copies > 1")
    single = borders.where("copies = 1").join(again.select("high", "low"), ["high", "low"])
    columns = ("doc_id", "row_key", "begin", "windows")
    return settled.select(*columns).unionByName(single.withColumn("windows", F.lit(1)).select(*columns))


def _kept_rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_groups(whole):
            row, spans = _ranges(batch.column("spans").fill_null([]))
            begin, count = spans.field("begin").to_numpy(), spans.field("windows").to_numpy()
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
            kept, sizes, removed = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                words = text.encode().split() if text else []
                sizes.append(len(words))
                mine = slice(bounds[i], bounds[i + 1])
                if bounds[i] < bounds[i + 1]:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, begin[mine], 1)
                    np.add.at(depth, begin[mine] + count[mine] + width - 1, -1)
                    stay = np.cumsum(depth)[:-1] == 0
                    words = [word for word, here in zip(words, stay.tolist()) if here]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_words": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.array(kept, pa.string()),
            })


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every document without the words of any passage of `width` words or more that occurs again.

    Reads doc_id and text; other columns are ignored. Returns one row per input row: doc_id, n_words,
    n_removed and kept_text, the remaining words joined by one space. All copies of a passage go, the first
    one too, whether in one document or in several. A null or empty text has no words and stays empty; a
    text of fewer than `width` words is never cut; repeated rows count as copies of each other.
    """
    docs = keyed_texts(docs)
    found = repeated_windows(docs, width)
    spans = found.groupBy("doc_id", "row_key").agg(F.collect_list(F.struct("begin", "windows")).alias("spans"))
    marked = join_rows(docs, spans, "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(
        lambda rows: _kept_rows(rows, width), "doc_id long, n_words long, n_removed long, kept_text string"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once repeated passages of 35 words and more are gone, as a digest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
