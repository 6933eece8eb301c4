"""Quality rules: word and line counts, and a likelihood ratio against the raw corpus.

Each document is scored by hashed n-grams. Two multinomials over the n-gram buckets are
estimated, one from trusted documents and one from the whole corpus, and a document's
score is the mean log-likelihood ratio of its n-grams. Text made of material that trusted
documents hardly use scores far below zero whatever its length, ordinary text scores near
zero, and one fixed threshold decides for every document.

Everything runs as DataFrame expressions. The corpus is read twice: once to count n-grams
(summed per task before the shuffle, so a frequent n-gram costs one row per task) and once
to score. The model is ``BUCKETS`` numbers at any corpus size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import let, packed, stage, table, words
from recordflow.operators.records import evaluate_once

BUCKETS = 1 << 14
#: Mean log-likelihood ratio per n-gram below which a document is rejected.
MIN_SCORE = -0.25
#: Trusted documents are sampled down to this many; their ids are broadcast (8 bytes each).
MAX_TRUSTED = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

TOKENS = r"\w+|[^\w\s]+"
SYMBOLS = "#*$%&|<>"


def ngram_buckets(text: Column) -> Column:
    """Buckets of a text's token unigrams and bigrams; tokens are runs of letters or of punctuation."""

    def hashed(tokens: Column) -> Column:
        single = F.transform(tokens, lambda t: F.pmod(F.xxhash64(t), F.lit(BUCKETS)).cast("int"))
        pair = F.transform(
            tokens, lambda t, i: F.pmod(F.xxhash64(t, F.get(tokens, i + 1)), F.lit(BUCKETS)).cast("int")
        )
        return F.concat(single, pair)

    return let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKENS), F.lit(0)), hashed)


def trusted_sample(labels: DataFrame, limit: int = MAX_TRUSTED) -> DataFrame:
    """At most ``limit`` ids of documents labelled good, chosen by hash so that reruns agree."""
    good = labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def fit_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with ``ratios``: per bucket, log P(bucket | trusted) - log P(bucket | corpus).

    ``docs`` are all documents of the corpus, ``trusted`` holds at most ``MAX_TRUSTED`` ids.
    """
    ids = F.broadcast(trusted.select(F.col("doc_id").alias("trusted_id")))
    marked = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("trusted_id"), "left")
    grams = marked.select(
        F.col("trusted_id").isNotNull().cast("long").alias("good"), F.explode(ngram_buckets(F.col("text"))).alias("bucket")
    )
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n_all"), F.sum("good").alias("n_good"))
    buckets = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    full = buckets.join(counts, "bucket", "left").na.fill(0)
    packed = full.agg(F.array_sort(F.collect_list(F.struct("bucket", "n_all", "n_good"))).alias("c"))
    total = packed.select(
        "c",
        F.aggregate("c", F.lit(0).cast("long"), lambda a, x: a + x.n_all).alias("all_sum"),
        F.aggregate("c", F.lit(0).cast("long"), lambda a, x: a + x.n_good).alias("good_sum"),
    )
    ratio = F.transform(
        "c",
        lambda x: F.when(F.col("good_sum") == 0, F.lit(0.0)).otherwise(
            F.log((x.n_good + 1) / (F.col("good_sum") + BUCKETS)) - F.log((x.n_all + 1) / (F.col("all_sum") + BUCKETS))
        ),
    )
    return total.select(ratio.cast("array<float>").alias("ratios"))


def repeated_words(w: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the array.

    Each window becomes one number, its hash shifted left with its place in the low bits,
    so that sorting plain numbers brings equal windows together.
    """
    n = F.size(w)
    bits = F.when(n < 1 << 24, 24).otherwise(31)
    hashes = F.transform(
        F.slice(w, 1, F.greatest(n - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
    )

    def repeats(h: Column) -> Column:
        def place(key: Column) -> Column:
            return key.bitwiseAND(F.when(n < 1 << 24, (1 << 24) - 1).otherwise((1 << 31) - 1)).cast("int")

        def same(a: Column, b: Column) -> Column:
            close = F.call_function("shiftright", a, bits) == F.call_function("shiftright", b, bits)
            return close & (F.get(h, place(a)) == F.get(h, place(b)))

        def again(keys: Column) -> Column:
            twice = F.filter(keys, lambda x, i: same(x, F.get(keys, i + 1)) | same(x, F.get(keys, i - 1)))
            return F.sort_array(F.transform(twice, place))

        return let(F.sort_array(F.transform(h, lambda x, i: F.call_function("shiftleft", x, bits).bitwiseOR(i))), again)

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda a, x: a + x)

    return let(let(hashes, repeats), covered)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.rlike(x, F.lit(r"[^\x20\x09-\x0D]")))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def score_quality(docs: DataFrame, ratios: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` with ``quality``, a struct of the counts, the score and the verdict ``kept``.

    A null or empty text has no words and fails the word count; a document without
    n-grams scores 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # The model is a single row; joining it on no key hands every task one copy.
    model = F.broadcast(ratios.select(F.col("ratios").alias("_ratios")))
    once = evaluate_once(docs, {"_words": words(text), "_grams": ngram_buckets(text)}, keep=docs.columns)
    total = F.aggregate("_grams", F.lit(0.0), lambda a, b: a + F.get("_ratios", b))
    score = F.when(F.size("_grams") == 0, 0.0).otherwise(total / F.size("_grams"))
    once = once.join(model, F.lit(True), "left").select(*docs.columns, "_words", score.alias("_ratio"))
    counted = evaluate_once(
        once,
        {
            "_n_words": F.size("_words").cast("long"),
            "_word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "_n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "_n_dup_lines": repeated_lines(text),
            "_n_repeat_words": repeated_words(F.col("_words")),
            "_score": F.col("_ratio"),
        },
        keep=docs.columns,
    )
    n_words = F.col("_n_words")
    failed = (n_words < MIN_WORDS) | (100 * F.col("_n_repeat_words") > MAX_REPEATED_PERCENT * n_words)
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
    verdict = [failed.alias("base_failed"), (~failed & (F.col("_score") >= min_score)).alias("kept")]
    return counted.select(*docs.columns, F.struct(*[F.col(f"_{f}").alias(f) for f in fields], *verdict).alias("quality"))


def judge(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Score ``docs`` against the trusted documents that ``labels`` names."""
    trusted = stage(trusted_sample(table(spark, tables_dir, "labels")), "trusted")
    return score_quality(docs, stage(fit_ratios(docs, trusted), "ratios"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    return judge(spark, table(spark, tables_dir, "documents").select("doc_id", "text"), tables_dir).select("doc_id", "quality.*")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge(spark, packed(docs), tables_dir).filter("quality.kept").select("doc.*")
