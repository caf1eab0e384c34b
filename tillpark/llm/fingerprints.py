"""Document fingerprints that add up: a homomorphic multiset hash over paragraphs.

Every paragraph (line) hashes to a wide vector, and a document's fingerprint is the sum of its paragraphs'
vectors, each lane modulo a power of two. The order of paragraphs does not matter, equal documents have equal
fingerprints, and inserting or deleting a paragraph adds or subtracts its vector: no other text is needed.

The vector has three parts:

* two 62-bit sums of paragraph hashes, which decide equality;
* the number of pieces: the paragraph cut every 16 characters;
* 64 lanes of 31 bits, packed two to a number, which no text is long enough to fill: in how many pieces' hashes a given bit is set. Two documents
  that share pieces have lanes that deviate from half the count in the same direction, which measures likeness.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpark.llm.frames import read_table

PIECE_CHARS = 16
_SUM = (1 << 62) - 1
_LANES = 0x7FFFFFFF7FFFFFFF
_ONES = 0x0000000100000001
_PACKED = 32


def _summed(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (total + h.bitwiseAND(F.lit(_SUM))).bitwiseAND(F.lit(_SUM)))


def fingerprint(text: Column) -> Column:
    """array<bigint>: two equality sums, the piece count, then the packed lanes. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.split(text, "\n", -1)
    pieces = F.transform(F.regexp_extract_all(text, F.lit(f"[^\n]{{1,{PIECE_CHARS}}}"), F.lit(0)), lambda p: F.xxhash64(p))
    zero = F.struct(*(F.lit(0).cast("long").alias(f"l{i}") for i in range(_PACKED + 1)))

    def add(total: Column, h: Column) -> Column:
        lanes = (
            (total[f"l{i}"] + F.shiftrightunsigned(h, i).bitwiseAND(F.lit(_ONES))).bitwiseAND(F.lit(_LANES)).alias(f"l{i}")
            for i in range(_PACKED)
        )
        return F.struct(*lanes, (total[f"l{_PACKED}"] + 1).alias(f"l{_PACKED}"))

    def packed(total: Column) -> Column:
        return F.array(total[f"l{_PACKED}"], *(total[f"l{i}"] for i in range(_PACKED)))

    return F.concat(
        F.array(
            _summed(F.transform(paragraphs, lambda p: F.xxhash64(p))),
            _summed(F.transform(paragraphs, lambda p: F.xxhash64(F.lit(1), p))),
        ),
        F.aggregate(pieces, zero, add, packed),
    )


def _deviations(print_: Column) -> Column:
    """The 64 lanes as signed distances from half the piece count, times two."""
    count = print_[2]
    lanes = F.transform(
        F.slice(print_, 4, _PACKED),
        lambda x: F.array(*(F.shiftright(x, s).bitwiseAND(F.lit(0x7FFFFFFF)) for s in (0, 32))),
    )
    return F.transform(F.flatten(lanes), lambda c: (2 * c - count).cast("double"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of pieces two documents have in common, 0 to 1, from their fingerprints alone; equal ones give 1."""

    def compared(both: Column) -> Column:
        x, y = _deviations(both["a"]), _deviations(both["b"])
        larger = F.greatest(_dot(x, x), _dot(y, y))
        near = F.least(F.lit(1.0), F.greatest(F.lit(0.0), _dot(x, y) / larger))
        return F.when(both["a"] == both["b"], 1.0).when(larger == 0, 0.0).otherwise(near)

    # As an element of an array each fingerprint is computed once, not wherever the comparison mentions it.
    return F.transform(F.array(F.struct(a.alias("a"), b.alias("b"))), compared)[0]


def printed(print_: Column) -> Column:
    """A fingerprint as fixed-width lowercase hex."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def with_next(docs: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Pair each row with the one after it in descending doc_id order (the last with the first) as struct `next`.

    Rows are dealt into ranges of doc_id that hold about equally many; a range also gets the row below its
    lowest, so one exchange is enough. Rows without a doc_id come last; rows that share one follow `columns`.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [1.0]
    stats = docs.select(F.percentile_approx("doc_id", shares).alias("cuts"), F.max("doc_id").alias("top")).first()
    cuts = sorted(set(stats.cuts or ()))
    bounds = F.array(*(F.lit(c).cast("long") for c in cuts)) if cuts else F.array().cast("array<bigint>")
    own = F.size(F.filter(bounds, lambda cut: cut < F.col("doc_id")))

    def place(range_: Column, given: bool, wraps: bool) -> Column:
        return F.struct(range_.cast("int").alias("range"), F.lit(given).alias("given"), F.lit(wraps).alias("wraps"))

    places = F.array(
        place(own, False, False),
        F.when(F.array_contains(bounds, F.col("doc_id")), place(own + 1, True, False)),
        F.when(F.col("doc_id").eqNullSafe(F.lit(stats.top).cast("long")), place(F.lit(0), True, True)),
    )
    order = Window.partitionBy("place.range").orderBy(
        "place.wraps", F.col("doc_id").desc_nulls_last(), *(F.col(c).desc() for c in columns)
    )
    dealt = docs.withColumn("place", F.explode(F.filter(places, lambda p: p.isNotNull())))
    return dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).where("not place.given").drop("place")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, whose last third comes from the next document."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("print", fingerprint(F.col("text"))), ["text", "print"])
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring(F.col("next.text"), F.lit(1), cut))
    pairs = pairs.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "print", F.col("next.print").alias("next_print"))
    pairs = pairs.withColumn("edited_print", fingerprint(F.col("edited")))
    return pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        printed(F.col("print")).alias("fingerprint"),
        printed(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
