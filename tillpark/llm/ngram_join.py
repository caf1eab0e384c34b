"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Two sets that are similar enough share one of their rarest n-grams: the prefix. So documents meet on prefix
n-grams only, and length, position and suffix bounds drop most pairs before texts are compared, once per pair.

Only which documents hang together is asked for, so a group of copies is not expanded into its pairs. Documents
with equal sets are one from the start. In a first round every set meets, for each of its prefix n-grams, the set
that has it furthest to the front: in a group of edited copies that is the one with the fewest edits. The second
round compares every pair that shares a prefix n-gram and does not hang together yet.

Rarity comes from counts over all documents, kept in a table of fixed size that n-grams share by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.llm.components import connected_components
from tillpark.llm.frames import join_rows, keyed_texts, read_table, stored, whole_rows
from tillpark.llm.words import chain, hash_words, mix, text_bytes, text_groups

N = 5
PERCENT = 80
_TABLE_BITS = 18
_RANGES = 16

_U = np.uint64
_SET = "doc_id long, row_key long, set_id long, size int, prefix array<long>, ranges array<int>"


def distinct_ngrams(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct word n-gram of each text. Fewer than n words are one n-gram, none have none."""
    words = hash_words(*text_bytes(column), lower=True)
    count = np.diff(words.first)
    row = np.repeat(np.arange(len(count)), count)
    begin = np.flatnonzero(np.arange(len(row)) + n <= words.first[1:][row])
    grams, rows = [chain(*(words.hashes[begin + i] for i in range(n)))], [row[begin]]
    for short in range(1, n):
        few = np.flatnonzero(count == short)
        grams.append(chain(*(words.hashes[words.first[few] + i] for i in range(short)), np.full(len(few), short, _U)))
        rows.append(few)
    gram, row = np.concatenate(grams), np.concatenate(rows)
    order = np.lexsort((gram, row))
    gram, row = gram[order], row[order]
    new = np.ones(len(gram), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (row[1:] != row[:-1])
    return row[new], gram[new]


def _slot(gram: np.ndarray) -> np.ndarray:
    return (gram >> _U(64 - _TABLE_BITS)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << _TABLE_BITS, np.int64)
    for whole in batches:
        for batch in text_groups(whole):
            total += np.bincount(_slot(distinct_ngrams(batch.column("text"), n)[1]), minlength=len(total))
    slot = np.flatnonzero(total)
    yield pa.record_batch({"slot": pa.array(slot), "n": pa.array(total[slot])})


def _sets(batches: Iterator[pa.RecordBatch], n: int, percent: int, frequency: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Size, identity, rarest n-grams and counts by hash range of every set that is not empty."""
    for whole in batches:
        for batch in text_groups(whole):
            row, gram = distinct_ngrams(batch.column("text"), n)
            if not len(row):
                continue
            size = np.bincount(row, minlength=batch.num_rows)
            first = np.cumsum(size) - size
            have = np.flatnonzero(size)
            identity = mix(np.add.reduceat(mix(gram + _U(1)), first[have]) + size[have].astype(_U))
            ranges = np.bincount(row * _RANGES + (gram & _U(_RANGES - 1)).astype(np.int64), minlength=batch.num_rows * _RANGES)
            order = np.lexsort((gram, frequency[_slot(gram)], row))
            place = np.arange(len(row)) - first[row]
            prefix = size - -(-percent * size // 100) + 1
            kept = order[place < prefix[row]]
            take = pa.array(have)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()).take(take),
                "row_key": batch.column("row_key").take(take),
                "set_id": pa.array(identity.view(np.int64)),
                "size": pa.array(size[have].astype(np.int32)),
                "prefix": pa.ListArray.from_arrays(np.append(0, np.cumsum(prefix[have])).astype(np.int32), pa.array(gram[kept].view(np.int64))),
                "ranges": pa.ListArray.from_arrays(
                    np.arange(0, len(have) * _RANGES + 1, _RANGES).astype(np.int32), pa.array(ranges.reshape(-1, _RANGES)[have].ravel().astype(np.int32))
                ),
            })


def _similar(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole texts are similar enough."""
    apart = lambda row, gram: mix(gram + row.astype(_U) * _U(0x9E3779B97F4A7C15))
    for whole in batches:
        for batch in text_groups(whole, "text_a", 2 << 20):
            row_a, gram_a = distinct_ngrams(batch.column("text_a"), n)
            row_b, gram_b = distinct_ngrams(batch.column("text_b"), n)
            count = partial(np.bincount, minlength=batch.num_rows)
            shared = count(row_a[np.isin(apart(row_a, gram_a), apart(row_b, gram_b))])
            linked = 100 * shared >= percent * (count(row_a) + count(row_b) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(linked & (shared > 0)))


def _may_link(size_a: Column, size_b: Column, place_a: Column, place_b: Column, percent: int) -> Column:
    """Length and position bounds, if this n-gram is the first that both sets have."""
    needed = F.ceil(percent * (size_a + size_b) / (100.0 + percent) - 1e-9)
    return F.least(size_a - place_a, size_b - place_b) >= needed


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Apply the suffix bound to candidate pairs (a, b), then compare the whole texts of what is left."""
    a, b = (sets.select(F.col("set_id").alias(s), F.col("size").alias(f"size_{s}"), F.col("ranges").alias(f"ranges_{s}")) for s in "ab")
    common = F.aggregate(F.zip_with("ranges_a", "ranges_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    pairs = pairs.join(a, "a").join(b, "b").where(_may_link(F.col("size_a"), F.col("size_b"), F.lit(0), F.lit(0), percent))
    pairs = stored(pairs.where((100 + percent) * common >= percent * (F.col("size_a") + F.col("size_b"))).select("a", "b"), "candidate-pairs")
    wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "set_id")
    wanted = sets.join(wanted, "set_id").select("set_id", "one.*")
    texts = stored(join_rows(docs, wanted).dropDuplicates(["set_id"]).select("set_id", "text"), "candidate-texts")
    a, b = (texts.select(F.col("set_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(lambda rows: _similar(rows, n, percent), "a long, b long")


def similar_groups(docs: DataFrame, n: int = N, percent: int = PERCENT) -> DataFrame:
    """(doc_id, row_key, size, group): which documents hang together through links of similar n-gram sets.

    `docs` has doc_id, row_key and text. Two documents link when their sets of distinct n-grams (lower-cased words)
    have a Jaccard similarity of `percent` or more. group names the component; documents without words are absent.
    """
    counted = docs.select("text").mapInArrow(lambda rows: _frequencies(rows, n), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(1 << _TABLE_BITS, np.int64)
    frequency[counted["slot"]] = counted["n"]
    members = stored(docs.mapInArrow(lambda rows: _sets(rows, n, percent, frequency), _SET), "ngram-sets")
    sets = members.groupBy("set_id").agg(
        F.min(F.struct("doc_id", "row_key")).alias("one"), F.any_value("size").alias("size"), F.any_value("prefix").alias("prefix"), F.any_value("ranges").alias("ranges")
    )
    sets = stored(sets, "distinct-sets")
    entries = sets.select("set_id", "size", F.posexplode("prefix").alias("place", "gram"))
    front = entries.groupBy("gram").agg(F.count("*").alias("sets"), F.min(F.struct("place", "size", "set_id")).alias("front")).where("sets > 1")
    entries = stored(entries.join(front.select("gram", "front"), "gram"), "shared-prefixes")

    met = entries.where("set_id <> front.set_id").where(_may_link(F.col("size"), F.col("front.size"), F.col("place"), F.col("front.place"), percent))
    met = met.select(F.greatest("set_id", "front.set_id").alias("a"), F.least("set_id", "front.set_id").alias("b")).distinct()
    links = stored(_verified(met, sets, docs, n, percent), "links")
    first = connected_components(links)

    placed = entries.drop("front").join(first, F.col("set_id") == F.col("id"), "left").withColumn("component", F.coalesce("component", "set_id")).drop("id")
    apart = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("gram")
    placed = stored(placed.join(apart, "gram"), "open-prefixes")
    a, b = (placed.select("gram", *(F.col(c).alias(f"{c}_{s}") for c in ("set_id", "size", "place", "component"))) for s in "ab")
    open_pairs = a.join(b, "gram").where("component_a <> component_b and (size_a < size_b or size_a = size_b and set_id_a < set_id_b)")
    open_pairs = open_pairs.where(_may_link(F.col("size_a"), F.col("size_b"), F.col("place_a"), F.col("place_b"), percent))
    open_pairs = open_pairs.select(F.greatest("set_id_a", "set_id_b").alias("a"), F.least("set_id_a", "set_id_b").alias("b")).distinct()
    more = _verified(open_pairs.join(met, ["a", "b"], "left_anti"), sets, docs, n, percent)

    groups = connected_components(links.unionByName(more))
    return members.join(groups, F.col("set_id") == F.col("id"), "left").select("doc_id", "row_key", "size", F.coalesce("component", "set_id").alias("group"))


def keep_one_of_each(docs: DataFrame, n: int = N, percent: int = PERCENT) -> DataFrame:
    """The rows of `docs` without near duplicates: of each group the document with the least doc_id stays.

    All columns stay. Of rows equal in doc_id and text one stays. Documents without words are no duplicates of
    anything and all stay.
    """
    groups = similar_groups(keyed_texts(docs), n, percent)
    first = groups.groupBy("group").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    later = groups.join(first, "group").where(~F.struct("doc_id", "row_key").eqNullSafe(F.col("first"))).select("doc_id", "row_key").distinct()
    kept = join_rows(whole_rows(docs), later, "left_anti")
    worded = F.regexp_like(F.coalesce("row.text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]"))
    return kept.where(worded).dropDuplicates(["row_key", "doc_id"]).unionByName(kept.where(~worded)).select("row.*")


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are 90 % alike: doc_id, n_shingles and the least doc_id of its group."""
    docs = keyed_texts(read_table(spark, folder, "documents"))
    groups = stored(similar_groups(docs, 3, 90), "similar-groups")
    least = groups.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    found = groups.join(least, "group").select("doc_id", "row_key", F.col("size").cast("long").alias("n_shingles"), "component_id").distinct()
    return join_rows(docs.select("doc_id", "row_key"), found, "left").select(
        "doc_id", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
