"""Near-duplicate documents by MinHash.

A document is its set of word n-grams. One hash function deals a set's n-grams to bins and keeps the least of each
(one-permutation hashing); an empty bin takes over a full one, drawn by a hash of its own (optimal densification).
Bands of bins give bucket keys, and similar sets meet in at least one bucket: with 25 bands of 5 bins, two sets that
are 85 % alike miss each other once in two million pairs.

In a bucket, sets are not paired with each other but with a centre, so that a group of copies costs as many pairs as it
has members. First every set meets one centre, of those in its buckets the one that meets most sets; in a group of
edited copies that is the least edited one. Buckets whose sets do not hang together then get centres of their own: one,
then eight, then 64 at a time, until every pair in them either hangs together or has been compared.

Links count only after both whole sets have been compared. How alike a set can be to one that it does not hang together
with is bounded by the n-grams that any such set has. Edited copies of one text that are not alike enough are told apart
by parities: each n-gram of a set flips one bit of a row of bits, so two sets differ in at least as many n-grams as their
rows differ in bits. Neither bound drops a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.llm.components import connected_components
from tillpark.llm.frames import join_rows, keyed_texts, read_table, stored
from tillpark.llm.ngram_join import distinct_ngrams
from tillpark.llm.words import chain, mix, text_groups

N = 5
PERCENT = 85
BANDS = 25
BAND_BINS = 5
MOST_CENTRES = 64
#: Numbers of 64 bits that hold a set's parities. The fewer n-grams a set has for each bit, the closer the bound.
PARITIES = 32

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)
_NODE = ("set_id", "size", "most", "component")
_SET = "doc_id long, row_key long, set_id long, size int, buckets array<long>"


def bin_minima(row: np.ndarray, gram: np.ndarray, rows: int, bins: int) -> np.ndarray:
    """The densified one-permutation sketch of each row's hashes (sorted within the row): rows x bins; no row is empty."""
    cell = row * bins + (mix(gram + _STEP) % _U(bins)).astype(np.int64)
    least, full = np.zeros(rows * bins, _U), np.zeros(rows * bins, bool)
    least[cell[::-1]] = gram[::-1]  # of the hashes dealt to a bin the first, which is the least, is written last
    full[cell] = True
    empty = np.flatnonzero(~full)
    attempt = 0
    while len(empty):
        attempt += 1
        own = empty % bins
        drawn = (mix((own + attempt * bins).astype(_U) * _STEP) % _U(bins)).astype(np.int64)
        source = empty - own + drawn
        found = full[source]
        least[empty[found]] = least[source[found]]
        empty = empty[~found]
    return least.reshape(rows, bins)


def _sketches(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Identity, size and bucket keys of every set that is not empty."""
    for whole in batches:
        for batch in text_groups(whole):
            row, gram = distinct_ngrams(batch.column("text"), n)
            if not len(row):
                continue
            have, row, size = np.unique(row, return_inverse=True, return_counts=True)
            identity = mix(np.add.reduceat(mix(gram + _U(1)), np.cumsum(size) - size) + size.astype(_U))
            least = bin_minima(row, gram, len(have), BANDS * BAND_BINS).reshape(len(have), BANDS, BAND_BINS)
            keys = chain(np.broadcast_to(np.arange(BANDS, dtype=_U), least.shape[:2]), *(least[:, :, i] for i in range(BAND_BINS)))
            take = pa.array(have)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()).take(take),
                "row_key": batch.column("row_key").take(take),
                "set_id": pa.array(identity.view(np.int64)),
                "size": pa.array(size.astype(np.int32)),
                "buckets": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.ravel().view(np.int64))),
            })


def _compared(batches: Iterator[pa.RecordBatch], n: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Whether the whole sets of each pair of texts are similar enough."""
    for whole in batches:
        for batch in text_groups(whole, "text_a", 2 << 20):
            (row_a, gram_a), (row_b, gram_b) = (distinct_ngrams(batch.column(c), n) for c in ("text_a", "text_b"))
            in_pair = lambda row, gram: mix(gram + row.astype(_U) * _STEP)
            total = np.bincount(np.concatenate([row_a, row_b]), minlength=batch.num_rows)
            shared = np.bincount(row_a[np.isin(in_pair(row_a, gram_a), in_pair(row_b, gram_b))], minlength=batch.num_rows)
            alike = 100 * shared >= percent * (total - shared)
            yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "alike": pa.array(alike)})


def _own_ngrams(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_groups(whole):
            row, gram = distinct_ngrams(batch.column("text"), n)
            yield pa.record_batch({"set_id": batch.column("set_id").take(pa.array(row)), "gram": pa.array(gram.view(np.int64))})


def parities(row: np.ndarray, gram: np.ndarray, rows: int) -> np.ndarray:
    """Which bits are flipped an odd number of times when each n-gram of a row flips one: rows x PARITIES numbers."""
    bit = mix(gram + _STEP)
    out = np.zeros((rows, PARITIES), _U)
    np.bitwise_xor.at(out, (row, (bit >> _U(6)) % _U(PARITIES)), _U(1) << (bit & _U(63)))
    return out


def _set_parities(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in text_groups(whole):
            odd = parities(*distinct_ngrams(batch.column("text"), n), batch.num_rows)
            first = np.arange(0, odd.size + 1, PARITIES, dtype=np.int32)
            yield pa.record_batch({"set_id": batch.column("set_id"), "odd": pa.ListArray.from_arrays(first, pa.array(odd.ravel().view(np.int64)))})


def _most_shared(sets: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """(set_id, most): how many n-grams of each of the given sets stand in a set that does not hang together with it too."""
    grams = texts.join(sets, "set_id").select("set_id", "text").mapInArrow(lambda rows: _own_ngrams(rows, n), "set_id long, gram long")
    grams = stored(grams.join(sets.select("set_id", "component"), "set_id"), "open-ngrams")
    common = grams.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return grams.join(stored(common.select("gram"), "common-ngrams"), "gram").groupBy("set_id").agg(F.count("*").cast("int").alias("most"))


def _may_link(percent: int, other: Column) -> Column:
    """Whether the n-grams that a set and `other` share with anyone leave room for a link."""
    shared = F.least(F.col("most"), other["most"])
    return (F.col("component") != other["component"]) & (100 * shared >= percent * (F.col("size") + other["size"] - shared))


def _few_differences(percent: int, other: Column) -> Column:
    """Whether the parities of a set and `other` leave room for a link."""
    flipped = F.zip_with("odd", other["odd"], lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(flipped, F.lit(0), lambda total, x: total + x)
    return (100 + percent) * differ <= (100 - percent) * (F.col("size") + other["size"])


def _pair(other: str) -> list[Column]:
    return [F.greatest("set_id", f"{other}.set_id").alias("a"), F.least("set_id", f"{other}.set_id").alias("b")]


def _first_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """One pair per set: with the centre, among those of its buckets, that meets most sets."""
    centres = stored(entries.groupBy("bucket").agg(F.max(F.struct("met_by", *_NODE)).alias("centre")), "first-centres")
    met = entries.join(centres, "bucket").where(_may_link(percent, F.col("centre")))
    met = met.groupBy("set_id").agg(F.max("centre").alias("centre"))
    return met.select(*_pair("centre")).distinct()


def _met(entries: DataFrame, centres: DataFrame, odd: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a set and a centre of its bucket that may link and do not hang together yet."""
    partners = F.filter("centres", lambda centre: _may_link(percent, centre) & _few_differences(percent, centre))
    return entries.join(odd, "set_id").join(centres, "bucket").select("set_id", F.explode(partners).alias("centre")).select(*_pair("centre")).distinct()


def _centres(entries: DataFrame, odd: DataFrame, order: list) -> DataFrame:
    """Per bucket the sets that come last in each of the given orders, with parities; sets without any link come after the others.

    A large component in a bucket is then met by the few sets outside it, rather than each of its members by those.
    """
    found = [F.max(F.struct("alone", by.alias("by"), *_NODE)).alias(f"c{i}") for i, by in enumerate(order)]
    bare = [F.struct(*(F.col(f"c{i}.{c}").alias(c) for c in _NODE)) for i in range(len(order))]
    chosen = entries.groupBy("bucket").agg(*found).select("bucket", F.inline(F.array_distinct(F.array(*bare))))
    return stored(chosen.join(odd, "set_id").groupBy("bucket").agg(F.collect_list(F.struct(*_NODE, "odd")).alias("centres")), "centres")


def _open(entries: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Entries of the buckets whose sets do not all hang together, without sets that can link to none of their bucket."""
    apart = entries.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("size").alias("least"))
    apart = stored(apart.where("low <> high").select("bucket", "least"), "open-buckets")
    entries = stored(entries.drop("most").join(apart, "bucket"), "open-entries")
    most = stored(_most_shared(entries.select("set_id", "component").distinct(), texts, n), "shared-counts")
    left = entries.join(most, "set_id").where(100 * F.col("most") >= percent * (F.col("size") + F.greatest("least", "most") - F.col("most")))
    return stored(left.drop("least"), "linkable-entries")


def duplicate_groups(docs: DataFrame, n: int = N, percent: int = PERCENT) -> DataFrame:
    """(doc_id, row_key, size, group): documents that hang together through links of similar n-gram sets.

    `docs` has doc_id, row_key and text. Documents without words are absent. Sets count as equal by a 64-bit hash.
    """
    members = stored(docs.mapInArrow(lambda rows: _sketches(rows, n), _SET), "sketches")
    sets = members.groupBy("set_id").agg(
        F.min(F.struct("doc_id", "row_key")).alias("one"), F.any_value("size").alias("size"), F.any_value("buckets").alias("buckets")
    )
    sets = stored(sets, "sketched-sets")
    entries = sets.select("set_id", "size", F.col("set_id").alias("component"), F.explode("buckets").alias("bucket"))
    crowd = stored(entries.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1"), "shared-buckets")
    entries = stored(entries.join(crowd, "bucket"), "bucket-entries")
    met = stored(entries.groupBy("set_id").agg(F.sum("crowd").alias("met_by")), "met-sets")
    texts = sets.join(met, "set_id").select("set_id", "one.*")
    texts = stored(join_rows(docs, texts).dropDuplicates(["set_id"]).select("set_id", "text"), "met-texts")
    entries = _open(entries.drop("crowd").join(met, "set_id").withColumn("alone", F.lit(True)), texts, n, percent)

    a, b = (texts.select(F.col("set_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")
    compare = lambda pairs: stored(
        pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(lambda rows: _compared(rows, n, percent), "a long, b long, alike boolean"),
        "compared-pairs",
    )
    result = compared = compare(_first_pairs(entries, percent))
    turn, order, odd = 0, [F.col("met_by")], None
    while True:
        if not result.where("alike").isEmpty():
            groups = connected_components(compared.where("alike")).toDF("id", "now")
            entries = entries.drop("alone").join(groups, F.col("set_id") == F.col("id"), "left")
            entries = entries.withColumns({"component": F.coalesce("now", "component"), "alone": F.col("now").isNull()}).drop("id", "now")
        entries = _open(entries, texts, n, percent)
        if entries.isEmpty():
            break
        if odd is None:  # later turns have no other sets
            left = texts.join(entries.select("set_id").distinct(), "set_id").select("set_id", "text")
            odd = stored(left.mapInArrow(lambda rows: _set_parities(rows, n), "set_id long, odd array<long>"), "set-parities")
        centres = _centres(entries, odd, order)
        result = compare(_met(entries, centres, odd, percent).join(compared, ["a", "b"], "left_anti"))
        compared = compared.unionByName(result)
        used = centres.select("bucket", F.transform("centres", lambda c: c["set_id"]).alias("used"))
        entries = entries.join(used, "bucket").where(~F.array_contains("used", F.col("set_id"))).drop("used")
        turn += 1
        order = [F.xxhash64(F.lit(turn), F.lit(i), "set_id") for i in range(min(8 * len(order), MOST_CENTRES))]
    groups = connected_components(compared.where("alike"))
    grouped = members.join(groups, F.col("set_id") == F.col("id"), "left")
    return grouped.select("doc_id", "row_key", "size", F.coalesce("component", "set_id").alias("group"))


def near_duplicates(docs: DataFrame, n: int = N, percent: int = PERCENT) -> DataFrame:
    """For every row of `docs` (doc_id, text): doc_id, n_shingles, component_id and kept.

    n_shingles is the number of distinct word n-grams (A-Z lower-cased; a text of fewer words is one), component_id the
    least doc_id that links lead to, and kept says whether that is the document itself. Texts that are null or without
    words have no n-grams and no links. Repeated rows each return. Other columns are not read.
    """
    docs = keyed_texts(docs)
    groups = stored(duplicate_groups(docs, n, percent), "duplicate-groups")
    least = stored(groups.groupBy("group").agg(F.min("doc_id").alias("component_id")), "group-ids")
    found = groups.join(least, "group").select("doc_id", "row_key", F.col("size").cast("long").alias("n_shingles"), "component_id").distinct()
    found = join_rows(docs.select("doc_id", "row_key"), found, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", F.coalesce("n_shingles", F.lit(0).cast("long")).alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def minhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in `folder`, in groups of 85 % alike in word 5-grams."""
    return near_duplicates(read_table(spark, folder, "documents"))
