"""What each text filter of a cleaning chain removes, in every order of the filters.

The documents arrive as a stream. Four filters judge a text alone; the fifth drops every copy of a text but the one
with the smallest id, and which one that is may change with every file. So each text has a keyed state: the smallest
id so far and what is counted for it. A document first counts as a copy; the first of its text gets that mark taken
back, and gets it again when a smaller id arrives. Each micro-batch writes the changes to the counters, one row per
part and combination of failed filters. All orders are then worked out from the summed counters.

Equal texts are merged within each task before they meet, so a text that a third of all documents share costs its
state one row per task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tillpark.llm.frames import read_table
from tillpark.session import fresh_folder

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
BATCH_BYTES = 64 << 30

# Keyed Python state needs the RocksDB store; without preallocation each of its many small stores takes only what it holds.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_DOCUMENTS = "doc_id long, text string, lang string"
_MERGED = "digest binary, part string, mask int, good int, toxic int, least long, n_least long, n long"
_CHANGE = "part string, mask int, good int, toxic int, n long"
_CHANGED = Row("part", "mask", "good", "toxic", "n")


def text_faults(text: Column) -> Column:
    """Bit set of the filters a text fails on its own.

    1 (A): under 100 words. 2 (B): fewer than 80 different words in 100. 4 (C): more than 10 capital letters A-Z in
    100 characters. 8 (D): holds one of #$%&*|.
    """
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    few = lambda found: (F.size(found) < 100).cast("int")
    repeated = lambda found: (100 * F.size(F.array_distinct(found)) < 80 * F.size(found)).cast("int")
    of_words = F.transform(F.array(words), lambda found: few(found) + 2 * repeated(found))[0]  # splits the text once
    return of_words + (100 * capitals > 10 * F.length(text)).cast("int") * 4 + F.regexp_like(text, F.lit("[#$%&*|]")).cast("int") * 8


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text, part and label in each batch: its rows, its smallest id and how often that stands there."""
    names = ["digest", "part", "mask", "good", "toxic"]
    for batch in batches:
        ids = pa.Table.from_batches([batch]).group_by([*names, "doc_id"]).aggregate([([], "count_all")])
        least = ids.group_by(names).aggregate([("doc_id", "min"), ("count_all", "sum")])
        least = least.join(ids, [*names, "doc_id_min"], [*names, "doc_id"])
        least = least.select([*names, "doc_id_min", "count_all", "count_all_sum"]).rename_columns([*names, "least", "n_least", "n"])
        yield from least.combine_chunks().to_batches()


class _FirstOfText(StatefulProcessor):
    """Per text: the smallest id so far, and how many rows of each kind carry it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._first = handle.getValueState("first", "doc_id long, kinds array<struct<part: string, good: int, toxic: int, n: bigint>>")

    def handleInputRows(self, key, rows: Iterable[Row], timerValues) -> Iterator[Row]:  # noqa: N802
        rows = list(rows)
        mask, least = rows[0].mask, min(r.least for r in rows)
        known = self._first.get()
        change: Counter = Counter()
        for r in rows:
            change[r.part, mask | COPY, r.good, r.toxic] += r.n
        if known is None or least <= known[0]:
            first = Counter()
            for r in rows:
                if r.least == least:
                    first[r.part, r.good, r.toxic] += r.n_least
            for (part, good, toxic), n in first.items():
                change[part, mask | COPY, good, toxic] -= n
                change[part, mask, good, toxic] += n
            for part, good, toxic, n in known[1] if known is not None else ():
                if least == known[0]:
                    first[part, good, toxic] += n
                else:
                    change[part, mask | COPY, good, toxic] += n
                    change[part, mask, good, toxic] -= n
            self._first.update((least, [(*kind, n) for kind, n in first.items()]))
        for kind, n in change.items():
            if n:
                yield _CHANGED(*kind, n)

    def close(self) -> None:
        pass


def _labels(labels: DataFrame) -> DataFrame:
    marked = lambda c: F.max((F.coalesce(F.col(c), F.lit(0)) == 1).cast("int")).alias(c)
    return labels.groupBy(F.col("doc_id").alias("label_id")).agg(marked("quality"), marked("toxic"))


def count_faults(documents: DataFrame, labels: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Run the stream of `documents` (doc_id, text, lang) through all files present and return the counters.

    Counters have part, mask (of failed filters), good, toxic and n. A stopped run goes on where it was when started
    again with the same folders: each micro-batch writes its changes to a folder of its own number.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    judged = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_faults(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")
    )
    judged = judged.join(_labels(labels), F.col("doc_id") == F.col("label_id"), "left")
    judged = judged.select("doc_id", "digest", "part", "mask", F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    changes = judged.mapInArrow(_merged, _MERGED).groupBy("digest").transformWithState(_FirstOfText(), _CHANGE, "append", "none")

    def publish(batch: DataFrame, number: int) -> None:
        summed = batch.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n"))
        summed.write.mode("overwrite").parquet(f"{output}/batch={number}")

    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = changes.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    changed = spark.read.schema(f"{_CHANGE}, batch int").parquet(output)
    return changed.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).where("n <> 0")


def filter_orders(counters: DataFrame) -> DataFrame:
    """Effect of every filter in each of the 120 orders, per part: one row per part, order and step, zeros included."""
    orders = F.explode(F.array(*(F.lit("".join(order)) for order in permutations(FILTERS))))
    steps = counters.select("*", orders.alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    bits = {name: 1 << at for at, name in enumerate(FILTERS)}
    fails = lambda name: F.col("mask").bitwiseAND(F.element_at(F.create_map(*(F.lit(x) for pair in bits.items() for x in pair)), name)) != 0
    earlier = F.exists(F.sequence(F.lit(1), F.lit(len(FILTERS))), lambda at: (at < F.col("step")) & fails(F.substring("filter_order", at, F.lit(1))))
    own = F.element_at(F.create_map(*(F.lit(x) for pair in bits.items() for x in pair)), letter)
    steps = steps.select("*", letter.alias("letter"), fails(letter).alias("fails"), earlier.alias("gone"), own.alias("own"))
    removed = F.col("fails") & ~F.col("gone")
    total = lambda test, name: F.sum(F.when(test, F.col("n")).otherwise(0)).alias(name)
    counted = steps.groupBy("part", "filter_order", "step", "letter").agg(
        total(~F.col("fails") & ~F.col("gone"), "kept"),
        total(removed, "removed"),
        total(F.col("fails") & F.col("gone"), "redundant"),
        total(F.col("mask") == F.col("own"), "unique_fails"),
        total(removed & (F.col("good") == 1), "good_lost"),
        total(removed & (F.col("toxic") == 1), "toxic_lost"),
    )
    over_orders = counted.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return counted.join(over_orders, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files at `path` as a stream of documents, in micro-batches of so many bytes or files."""
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": batch_bytes}
    pattern = f"{path[:-1]}[{path[-1]}]"  # streams take a single file only where a pattern names it
    return spark.readStream.schema(_DOCUMENTS).options(**limit).parquet(pattern)


def filter_interactions(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Audit of the five filters over the documents in `folder`, labelled by its labels, per language.

    A null text is empty and a null language an empty string; a document with several labels has each mark that one of
    them gives it. Rows that repeat an id and its text are no copies of each other. No documents: empty result.
    """
    run = fresh_folder(spark, "filter-audit")
    documents = document_stream(spark, f"{folder.rstrip('/')}/documents.parquet", files_per_batch=files_per_batch)
    return filter_orders(count_faults(documents, read_table(spark, folder, "labels"), f"{run}/changes", f"{run}/progress"))
