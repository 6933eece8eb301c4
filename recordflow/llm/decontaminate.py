"""Finds benchmark items inside documents of any length, as DataFrame expressions.

An item counts as leaked into a document that contains at least 80% of its distinct
five-word shingles. An item may be tiny next to the document, so similarity says nothing;
what is searched is containment. Items are partitioned by size, and each is represented by
its smallest shingle hashes: one more than the number of shingles that a document may lack.
A document that contains enough of an item then has at least one of them, so no leak is
missed. Candidates are confirmed on the full shingle sets.

An item with fewer than five words is one shingle, looked up among document shingles of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import let, likely_in, packed, row_key, scratch, stage, table, words
from recordflow.operators.records import evaluate_once

CONTAINED_PERCENT = 80
#: Words of a shingle.
LENGTH = 5
#: Size of the table that tells which shingles to look up, the same for any number of items.
PLACES = 1 << 16


def shingles(text: Column, lengths: list[int]) -> Column:
    """Distinct hashes of a text's shingles of each of these ``lengths`` in words, in lower case."""

    def hashed(w: Column) -> Column:
        def of_length(n: int) -> Column:
            starts = F.slice(w, 1, F.greatest(F.size(w) - n + 1, F.lit(0)))
            return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, n)]))

        return F.concat(*map(of_length, lengths))

    return F.array_distinct(let(words(F.lower(text)), hashed))


def item_shingles(text: Column) -> Column:
    """Distinct hashes of an item's five-word shingles, or of all its words if they are fewer."""
    n = F.size(words(F.lower(text)))
    short = [F.when(n == k, shingles(text, [k])) for k in range(1, LENGTH)]
    return F.coalesce(*short, shingles(text, [LENGTH]))


def sketch_items(items: DataFrame) -> DataFrame:
    """``item_id``, its number of words ``length`` up to five, its shingles ``wanted``, and ``h``, a row for each hash that represents the item."""
    length = F.least(F.size(words(F.lower("text"))), F.lit(LENGTH)).alias("length")
    sized = items.select("item_id", length, item_shingles(F.col("text")).alias("wanted")).filter("size(wanted) > 0")
    enough = F.floor(F.size("wanted") * (100 - CONTAINED_PERCENT) / 100).cast("int") + 1
    size_class = F.floor(F.log2(F.size("wanted"))).cast("int").alias("size_class")
    return sized.select("item_id", "length", "wanted", size_class, F.explode(F.slice(F.sort_array("wanted"), 1, enough)).alias("h"))


def marked_places(sketches: DataFrame) -> DataFrame:
    """One row with ``marks``: for each of ``PLACES`` remainders, whether a sketch has a hash with it."""
    taken = sketches.select(F.pmod("h", F.lit(PLACES)).alias("id")).distinct().withColumn("taken", F.lit(True))
    places = sketches.sparkSession.range(PLACES).join(taken, "id", "left").select("id", F.col("taken").isNotNull().alias("taken"))
    return places.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "taken"))), lambda x: x.taken).alias("marks"))


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``contained``, the share of the item's shingles, for every leak.

    Spark broadcasts the sketches where their stored size allows, and shuffles otherwise.
    """
    with scratch(docs.sparkSession) as hold:
        sketches = hold(sketch_items(items), "sketches")
        lengths = sorted({LENGTH, *(r.length for r in sketches.select("length").distinct().collect())})
        # Only shingles whose hash falls on a marked place can be in a sketch; the others aren't looked up.
        marks = F.broadcast(hold(marked_places(sketches), "marks"))
        marked = docs.select("doc_id", "text").join(marks, F.lit(True), "left")
        sought = F.filter(shingles(F.col("text"), lengths), lambda h: F.get("marks", F.pmod(h, F.lit(PLACES)).cast("int")))
        once = evaluate_once(marked, {"n": F.size(words(F.col("text"))), "sought": sought}, keep=["doc_id"])
        looked_up = once.select("doc_id", "n", F.explode("sought").alias("h"))
        hits = looked_up.join(sketches.select("h", "item_id", "size_class"), "h").filter("n >= 0.8 * power(2, size_class)")
        hits = hold(hits.select("doc_id", "item_id").distinct(), "hits")

        named = hold(hits.select("doc_id").distinct(), "named")
        texts = likely_in(docs.select("doc_id", "text"), F.col("doc_id"), named).join(named, "doc_id")
        held = texts.select("doc_id", shingles(F.col("text"), lengths).alias("held"))
        wanted = sketches.select("item_id", "wanted").dropDuplicates(["item_id", "wanted"])
        both = F.size(F.array_intersect("wanted", "held"))
        found = hits.join(held, "doc_id").join(wanted, "item_id")
        found = found.select("doc_id", "item_id", both.alias("both"), F.size("wanted").alias("n"))
        leaks = found.filter(100 * F.col("both") >= CONTAINED_PERCENT * F.col("n"))
        return stage(leaks.groupBy("doc_id", "item_id").agg(F.max(F.col("both") / F.col("n")).alias("contained")), "leaks")


def leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in which no benchmark item is found."""
    rows = packed(docs).withColumn("row", row_key())
    # Named by row, so that another text under the same id stays.
    found = find_items(rows.select(F.col("row").alias("doc_id"), "text"), table(spark, tables_dir, "benchmark"))
    leaks = stage(found.select(F.col("doc_id").alias("row")).distinct(), "rows")
    return rows.join(leaks, "row", "left_anti").select("doc.*")
