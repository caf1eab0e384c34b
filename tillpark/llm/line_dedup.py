"""Removal of runs of lines that other documents, or other places of the same one, also hold.

A run is two or more neighbouring lines with text; blank lines between them do not part them and go with them.
Two passes look for runs:

1. A hash rolls over the lines, two at a time, and cuts the text where it meets a condition. The cuts depend on the
   lines alone, so they shift with a passage. Chunks of several lines that come again anywhere are found whole.
2. Where a repeated passage begins or ends inside a chunk, its pairs of neighbouring lines are compared. Chunks found
   to be copies in the first pass need no such comparison inside.

Chunks and pairs are compared across the whole corpus, by hash first and then by their bytes. The lines of every copy
but the first (by doc_id, then by place) go, unless they belong to the first copy of another repeated pair: every
pair of lines still stands somewhere. A line that is repeated without either of its neighbours stays.

Everything runs as Spark SQL expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpark.llm.frames import join_rows, keyed_texts, read_table, stored

#: Lines a chunk has on average.
CHUNK_LINES = 4


def text_lines(text: Column) -> Column:
    """The lines of a text; joined by line breaks they give the text again. A null text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_chunks(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, hash, inner, across): content-defined chunks of every text that has two lines or more.

    inner has the pairs of neighbours inside the chunk, as begin, end (lines count from 0) and hash; across is the
    pair of its last line and the next chunk's first. A chunk of one line has no hash.
    """
    hashed = F.transform(text_lines(F.col("text")), lambda line, at: F.when(line.rlike(r"\S"), F.struct(at.alias("at"), F.xxhash64(line).alias("hash"))))
    lines = docs.select("doc_id", "row_key", F.filter(hashed, lambda line: line.isNotNull()).alias("lines"))
    size = F.size("lines")
    pairs = F.zip_with(
        F.slice("lines", F.lit(1), F.greatest(size - 1, F.lit(0))), F.slice("lines", F.lit(2), size),
        lambda a, b: F.struct(a["at"].alias("begin"), b["at"].alias("end"), F.xxhash64(a["hash"], b["hash"]).alias("hash")),
    )
    pairs = lines.select("doc_id", "row_key", pairs.alias("pairs")).where(F.size("pairs") > 0)
    cuts = F.filter(F.transform("pairs", lambda pair, i: F.when(pair["hash"] % CHUNK_LINES == 0, i)), lambda i: i.isNotNull())
    pairs = pairs.select("*", cuts.alias("cuts"))
    begins = F.concat(F.array(F.lit(0)), F.transform("cuts", lambda i: i + 1))
    chunks = F.zip_with(begins, F.concat("cuts", F.array(F.size("pairs"))), lambda begin, end: F.struct(
        F.slice("pairs", begin + 1, end - begin).alias("inner"), F.get("pairs", end).alias("across")
    ))
    hash_ = F.when(F.size("inner") > 0, F.xxhash64(F.transform("inner", lambda pair: pair["hash"])))
    return pairs.select("doc_id", "row_key", F.inline(chunks)).select("doc_id", "row_key", hash_.alias("hash"), "inner", "across")


def _candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, begin, end, hash, chunk, copied): chunks that come again, and pairs outside their later copies.

    copied marks pairs of a chunk's first copy: its later copies have them too, though they are not listed there.
    """
    chunks = stored(line_chunks(docs), "line-chunks")
    several = chunks.where("hash is not null").select("doc_id", "row_key", "hash", "inner")
    place = F.struct("doc_id", "row_key", F.col("inner")[0]["begin"].alias("begin"))
    again = several.groupBy("hash").agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    told = several.join(stored(again.select("hash", "first"), "repeated-chunks"), "hash", "left")

    def run(begin: Column, end: Column, hash_: Column, chunk: bool, copied: Column) -> Column:
        return F.struct(begin.alias("begin"), end.alias("end"), hash_.alias("hash"), F.lit(chunk).alias("chunk"), copied.alias("copied"))

    comes_again = F.col("first").isNotNull()
    whole = F.array(run(F.col("inner")[0]["begin"], F.element_at("inner", -1)["end"], F.col("hash"), True, F.lit(False)))
    pairs = F.transform("inner", lambda pair: run(pair["begin"], pair["end"], pair["hash"], False, comes_again))
    runs = F.when(~comes_again, pairs).when(place.eqNullSafe(F.col("first")), F.concat(whole, pairs)).otherwise(whole)
    across = chunks.where("across is not null").select("doc_id", "row_key", "across.*", F.lit(False).alias("chunk"), F.lit(False).alias("copied"))
    return told.select("doc_id", "row_key", F.inline(runs)).unionByName(across)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, gone): the lines to remove from each document that has any. `docs` has doc_id, row_key and text."""
    runs = stored(_candidates(docs), "line-runs")
    again = runs.groupBy("hash").agg(F.count("*").alias("copies"), F.max("copied").alias("copied")).where("copies > 1 or copied")
    places = runs.drop("copied").join(stored(again.select("hash"), "repeated-hashes"), "hash")
    places = places.groupBy("doc_id", "row_key").agg(F.collect_set(F.struct("begin", "end", "hash", "chunk")).alias("places"))
    found = join_rows(docs, places).select("doc_id", "row_key", "places", text_lines(F.col("text")).alias("lines"))
    said = lambda p: F.array_join(F.filter(F.slice("lines", p["begin"] + 1, p["end"] - p["begin"] + 1), lambda line: line.rlike(r"\S")), "\n")
    found = found.select("doc_id", "row_key", F.inline(F.transform("places", lambda p: F.struct(
        *(p[c].alias(c) for c in ("begin", "end", "hash", "chunk")), said(p).alias("said")
    ))))
    found = stored(found, "repeated-runs")
    place = F.struct("doc_id", "row_key", "begin", "end")
    firsts = stored(found.groupBy("hash", "chunk", "said").agg(F.min(place).alias("first")), "first-runs")
    later = found.join(firsts, ["hash", "chunk", "said"]).where(~place.eqNullSafe(F.col("first")))
    lines = later.select("doc_id", "row_key", "begin", "end", F.lit(False).alias("stays")).unionByName(
        firsts.where("not chunk").select("first.*", F.lit(True).alias("stays"))
    ).select("doc_id", "row_key", "stays", F.explode(F.sequence("begin", "end")).alias("line"))
    gone = F.array_except(F.collect_set(F.when(~F.col("stays"), F.col("line"))), F.collect_set(F.when(F.col("stays"), F.col("line"))))
    return lines.groupBy("doc_id", "row_key").agg(gone.alias("gone")).where(F.size("gone") > 0)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every row of `docs` with its text freed of repeated runs of lines, and n_removed, the lines that went.

    All columns stay; text is the shortened one. Rows equal in doc_id and text are one document and are treated
    alike. A null or empty text has nothing to remove and stays as it is. An empty table gives an empty table.
    """
    gone = repeated_lines(keyed_texts(docs))
    lines = text_lines(F.col("text"))
    everywhere = F.sequence(F.lit(0), F.size(lines) - 1)
    stays = F.array_sort(F.concat(
        F.transform(F.array_except(everywhere, "gone"), lambda i: F.struct(i.alias("line"), F.lit(True).alias("stays"))),
        F.transform("gone", lambda i: F.struct(i.alias("line"), F.lit(False).alias("stays"))),
    ))
    left = F.array_join(F.filter(F.zip_with(lines, stays, lambda line, at: F.when(at["stays"], line)), lambda x: x.isNotNull()), "\n")
    others = F.struct(*(F.col(c) for c in docs.columns if c != "text"))
    whole = docs.select(others.alias("row"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(left)
    return join_rows(whole, gone, "left").select(
        *(text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated runs of lines: doc_id, lines removed, and the text left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_removed", "text")
