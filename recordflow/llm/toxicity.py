"""Toxicity by ordinal regression: one set of word weights, ordered thresholds, expected severity.

A cumulative-link model says that a document is graded above k with probability
sigmoid(w.x - t_k). All thresholds share the weights w of the terms in the document, so
every grade helps to learn them. Terms are words and the first letters of words, which catch
inflected forms. The model is fitted on a bounded sample of each class, weighted so that toxic
documents have the share ``TOXIC_SHARE`` whatever the sizes of the samples, and then scores whole
texts of the full table in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import stage, table

#: Labelled documents of each class that the model is fitted on, at most.
MAX_LABELLED = 4_000
#: Weight of the toxic documents among all that the model is fitted on: both classes count the same.
TOXIC_SHARE = 0.5
MAX_TERMS = 3_000
STEM = 4
GRADES = 3


def terms(text: str | None) -> set[str]:
    """Distinct words of a text in lower case without surrounding punctuation, and their stems, marked with ``~``."""
    found = {w.strip(".,;:!?\"'()[]*#|&%$<>-") for w in set((text or "").lower().split())}
    return found | {"~" + w[:STEM] for w in found if len(w) > STEM}


def labelled_terms(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``toxic`` and one ``term`` per row, for a bounded sample chosen by hash."""
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    sample = [known.filter(F.col("toxic") == t).orderBy(*by_hash).limit(MAX_LABELLED) for t in (0, 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, toxic, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "toxic", "text"))):
                yield pa.RecordBatch.from_pydict({"doc_id": [doc_id], "toxic": [toxic], "terms": [sorted(terms(text))]})

    chosen = docs.select("doc_id", "text").join(F.broadcast(stage(sample[0].union(sample[1]), "sample")), "doc_id")
    found = chosen.select("doc_id", F.col("toxic").cast("long"), "text").mapInArrow(run, "doc_id long, toxic long, terms array<string>")
    return found.select("doc_id", "toxic", F.explode("terms").alias("term"))


def grade(rows: DataFrame) -> DataFrame:
    """Grades 0 to ``GRADES - 1`` from labels that only say toxic or not: ``doc_id``, ``grade``, ``terms``.

    Clean documents have grade 0. Toxic ones are ranked by how many telling terms they hold,
    those found at least 20 times as often in toxic as in clean documents, and cut into equal parts.
    Clean documents are counted with the weight that leaves toxic ones the share ``TOXIC_SHARE``.
    """
    held = dict(rows.groupBy("toxic").agg(F.countDistinct("doc_id")).collect())
    weight = held[1] * (1 - TOXIC_SHARE) / (held[0] * TOXIC_SHARE) if len(held) == 2 else 1.0
    counts = rows.groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("clean"))
    counts = counts.withColumn("good", F.col("clean") * weight)
    # How telling a term is, either way: the G statistic's dominant part.
    telling = F.abs(F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5))) * F.sqrt(F.col("bad") + F.col("good"))
    chosen = counts.filter("bad + clean >= 5").orderBy(telling.desc(), "term").limit(MAX_TERMS)
    chosen = stage(chosen.withColumn("telling", F.expr("bad >= 20 * (good + 0.1)").cast("int")), "terms")
    held = rows.join(F.broadcast(chosen), "term", "left").groupBy("doc_id", "toxic")
    held = held.agg(F.sort_array(F.collect_list(F.when(F.col("bad").isNotNull(), F.col("term")))).alias("terms"), F.sum("telling").alias("marks"))
    part = F.expr(f"ntile({GRADES - 1}) OVER (PARTITION BY toxic ORDER BY coalesce(marks, 0), doc_id)")
    return held.select("doc_id", F.when(F.col("toxic") == 0, 0).otherwise(part).alias("grade"), "terms")


class SeverityModel:
    """Weights by term and ordered thresholds, fitted by gradient descent with momentum on sparse rows."""

    def __init__(self, rows: list[tuple[int, list[str]]], grades: int = GRADES, steps: int = 400, penalty: float = 1e-3):
        names = sorted({t for _, ts in rows for t in ts})
        number = {t: i for i, t in enumerate(names)}
        row = np.repeat(np.arange(len(rows)), [len(ts) for _, ts in rows]).astype(np.int64)
        col = np.array([number[t] for _, ts in rows for t in ts], np.int64)
        above = np.array([[g > k for k in range(grades - 1)] for g, _ in rows], float).reshape(-1, grades - 1)
        toxic = np.array([g > 0 for g, _ in rows], bool)
        share = np.full(len(rows), 1 / max(len(rows), 1))
        if 0 < toxic.sum() < len(rows):
            share = np.where(toxic, TOXIC_SHARE / toxic.sum(), (1 - TOXIC_SHARE) / (~toxic).sum())
        w, first, gaps = np.zeros(len(names)), 1.0, np.zeros(grades - 2)
        pace = {"w": 0.0, "first": 0.0, "gaps": 0.0}
        size = {"w": 1e-8, "first": 1e-8, "gaps": 1e-8}
        for _ in range(steps if rows else 0):
            score = np.bincount(row, w[col], len(rows))
            cuts = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
            error = (self._sigmoid(score[:, None] - cuts) - above) * share[:, None]
            pull = -error.sum(axis=0)
            slope = {
                "w": np.bincount(col, error.sum(axis=1)[row], len(names)) + penalty * w,
                "first": pull.sum(),
                "gaps": np.exp(gaps) * np.cumsum(pull[::-1])[::-1][1:],
            }
            for k, g in slope.items():
                pace[k], size[k] = 0.9 * pace[k] + 0.1 * g, 0.99 * size[k] + 0.01 * g * g
            move = {k: 0.05 * pace[k] / (np.sqrt(size[k]) + 1e-6) for k in slope}
            w, first, gaps = w - move["w"], first - move["first"], gaps - move["gaps"]
        self.weights = dict(zip(names, w.tolist()))
        self.cuts = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])

    @staticmethod
    def _sigmoid(x: np.ndarray) -> np.ndarray:
        return 0.5 * (1 + np.tanh(0.5 * x))

    def above(self, text: str | None) -> np.ndarray:
        """Probability that the text's grade exceeds each threshold, never rising from one to the next."""
        score = sum(map(self.weights.__getitem__, sorted(self.weights.keys() & terms(text))))
        return self._sigmoid(score - self.cuts)


def fit_severity(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    rows = grade(stage(labelled_terms(docs, labels), "labelled"))
    return SeverityModel([(r.grade, r.terms) for r in rows.orderBy("doc_id").collect()])


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, expected ``severity``, the most likely ``grade``, and ``toxic``: whether a grade above 0 is likelier than not.

    A null or empty text gets what the thresholds alone say.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.array([model.above(t.as_py()) for t in batch.column("text")]).reshape(-1, len(model.cuts))
            each = -np.diff(above, axis=1, prepend=1, append=0)
            columns = [batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(each.argmax(axis=1).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(above[:, 0] >= 0.5)], ["doc_id", "severity", "grade", "toxic"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, severity double, grade int, toxic boolean")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document."""
    docs = table(spark, tables_dir, "documents")
    return score_severity(docs, fit_severity(docs, table(spark, tables_dir, "labels")))
