"""Ranked search: the documents that best match each item's words, found by range maxima.

Each task takes the documents it is dealt in blocks. A block has a posting list per term,
sorted by document, with the impact that the term has on each document's score. A sparse
table over all lists answers at once which document in any interval has a term's greatest
impact. The sum of these maxima over an item's terms bounds every score in the interval.

The search takes the intervals with the highest bounds first, scores the document with the
greatest single impact in each, and splits the interval there. It ends when no bound reaches
the scores already found, so most documents are never scored. What a task found in one block
is the mark to beat in its next.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.common import stage, table

#: Documents searched together, and intervals split at once when the search is in full flow.
BLOCK, WAVE = 4096, 512
#: Bytes of item texts that are searched for in one go and shipped to every task; more take several goes.
ITEM_BYTES = 64 << 20
#: Turns every byte into a lower-case one, or a space where no term can have it.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters and digits and of any other characters beyond ASCII, with A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


def index_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and which of the ``numbers`` it has how often; documents without terms have no row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, terms, times = [], [], [], []
            for i, text in enumerate(batch.column("text")):
                found = terms_of(text.as_py())
                if found:
                    held = Counter(map(numbers.get, found))
                    held.pop(None, None)
                    kept.append(i)
                    sizes.append(len(found))
                    terms.append(list(held))
                    times.append(list(held.values()))
            ids = batch.column("doc_id").take(pa.array(kept, pa.int64()))
            columns = [ids, pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


class Block:
    """Posting lists of some documents, with range maxima. Documents go by their place in the block."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int):
        order = np.lexsort((docs, terms))
        docs, terms, self.impacts = docs[order], terms[order], impacts[order]
        self.size, self.terms = size, np.unique(terms)
        self.starts = np.searchsorted(terms, self.terms)
        # How many documents before each place have the term.
        self.before = np.zeros((len(self.terms), size + 1), np.int32)
        self.before[np.searchsorted(self.terms, terms), docs + 1] = 1
        np.cumsum(self.before, axis=1, out=self.before)
        # An impact and its document are one number, so that a maximum tells both.
        levels = [self.impacts * size + docs]
        for k in range(int(self.before[:, -1].max(initial=1)).bit_length() - 1):
            last = levels[-1]
            levels.append(last.copy())
            np.maximum(last[: -(1 << k)], last[1 << k :], out=levels[-1][: -(1 << k)])
        self.maxima = np.stack(levels)
        self.log = np.array([0, *(n.bit_length() - 1 for n in range(1, size + 1))])

    def lists(self, terms: np.ndarray) -> np.ndarray:
        """The posting lists of those ``terms`` that the block has."""
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        return at[self.terms[at] == terms] if len(self.terms) else at[:0]

    def peaks(self, lists: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval from ``lo`` to before ``hi``: the bound of its scores, and the document of the greatest impact."""
        a, b = self.before[lists[:, None], lo], self.before[lists[:, None], hi]
        level, base = self.log[b - a], self.starts[lists][:, None]
        last = base + np.maximum(b - (1 << level), 0)
        first = np.minimum(base + a, len(self.impacts) - 1)
        best = np.where(b > a, np.maximum(self.maxima[level, first], self.maxima[level, last]), 0)
        return (best // self.size).sum(axis=0), best.max(axis=0) % self.size

    def scores(self, lists: np.ndarray, docs: np.ndarray) -> np.ndarray:
        at, after = self.before[lists[:, None], docs], self.before[lists[:, None], docs + 1]
        place = np.minimum(self.starts[lists][:, None] + at, len(self.impacts) - 1)
        return np.where(after > at, self.impacts[place], 0).sum(axis=0)

    def search(self, terms: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], most: int) -> list[tuple[int, int]]:
        """``best`` (negative score, id) with the documents of this block that belong among the ``most`` first."""
        lists = self.lists(terms)
        if not len(lists):
            return best
        lo, hi, wave = np.array([0]), np.array([self.size]), 8
        bound, peak = self.peaks(lists, lo, hi)
        while True:
            # A score as high as the last one found may still win by its id.
            mark = -best[-1][0] if len(best) == most else 1
            alive = bound >= mark
            lo, hi, bound, peak = lo[alive], hi[alive], bound[alive], peak[alive]
            if not len(lo):
                return best
            order = np.argpartition(-bound, wave) if len(bound) > wave else np.arange(len(bound))
            now, rest = order[:wave], order[wave:]
            split = peak[now]
            scores = self.scores(lists, split)
            good = scores >= mark
            best = sorted([*best, *zip((-scores[good]).tolist(), ids[split[good]].tolist())])[:most]
            left, right = np.concatenate([lo[now], split + 1]), np.concatenate([split, hi[now]])
            filled = left < right
            left, right = left[filled], right[filled]
            below, top = self.peaks(lists, left, right)
            lo, hi = np.concatenate([lo[rest], left]), np.concatenate([hi[rest], right])
            bound, peak = np.concatenate([bound[rest], below]), np.concatenate([peak[rest], top])
            wave = min(2 * wave, WAVE)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            held.append(batch.slice(at, BLOCK))
            rows += len(held[-1])
            if rows >= BLOCK:
                whole = pa.Table.from_batches(held)
                yield whole.slice(0, BLOCK)
                held, rows = whole.slice(BLOCK).to_batches(), rows - BLOCK
    if rows:
        yield pa.Table.from_batches(held)


def search_index(index: DataFrame, queries: Sequence[np.ndarray], weights: np.ndarray, count: int, length: int, most: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score``: the ``most`` best documents of every task for each query, a list of terms.

    ``count`` documents have ``length`` terms in all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in queries]
        for rows in _blocks(batches):
            ids, n = rows["doc_id"].to_numpy(), rows["n"].to_numpy()
            terms, times = rows["terms"].combine_chunks(), rows["times"].combine_chunks()
            docs = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
            terms, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            size = 10 + 90 * n * count // length
            impacts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * size[docs]))
            if len(terms):
                block = Block(docs, terms, impacts, len(ids))
                best = [block.search(q, ids, b, most) for q, b in zip(queries, best)]
        found = [(q, doc, -score) for q, b in enumerate(best) for score, doc in b]
        columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return index.mapInArrow(run, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score``: the ``most`` best documents for each row of ``items``.

    Both tables have ``text`` and their id; other columns are ignored. Scores are above 0,
    and equal ones go by ascending ``doc_id``. A null text has no terms; an item without
    terms, or without a match, has no row. Repeated items get the same rows each, and
    repeated documents are ranked one after another. Documents without an id are left out
    of the ranking, but count in its statistics.
    """
    spark, found = docs.sparkSession, None
    items = items.select("item_id", "text")
    goes = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    for go in range(goes):
        wanted = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(goes)) == go).collect()
        lists = [set(terms_of(r.text)) for r in wanted]
        numbers = {t: i for i, t in enumerate(sorted(set().union(*lists)))}
        index = stage(index_documents(docs, numbers), "index")
        count, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
        held = np.zeros(len(numbers), np.int64)
        for r in index.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
            held[r.t] = r["count"]
        weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * h + 1))) for h in held.tolist()], np.int64)
        queries = [np.array(sorted(numbers[t] for t in terms), np.int64) for terms in lists]
        best = search_index(index.filter("doc_id IS NOT NULL"), queries, weights, count, length, most)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(wanted)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).join(names, "query")
        part = ranked.select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.union(part)
    return found


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
