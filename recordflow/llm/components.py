"""Connected components of a link table, as Spark jobs.

Alternates two steps that move every link towards the smallest node it can reach: the
large-star step links the larger neighbours of a node to its smallest one, the small-star
step does the same with the smaller neighbours. Links end up pointing straight at the
smallest node of their component after a number of rounds that grows with the logarithm of
its size. Each round is written to the shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import scratch, stage


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").filter("v != m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.union(least)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected to, for every node in ``links`` (``a``, ``b``).

    Nodes may be of any ordered type; links to itself and repeated links don't matter.
    """
    with scratch(links.sparkSession) as hold:
        current = hold(links.filter("a != b").select("a", "b").distinct(), "links")
        seen = None
        while True:
            # Whole numbers add up to the same sum in any order.
            state = current.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 32))).first()
            if state == seen or not state[0]:
                break
            seen = state
            current = hold(_small_star(_large_star(current).distinct()).distinct(), "links")
        own = current.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
        return stage(current.select(F.col("a").alias("node"), F.col("b").alias("label")).union(own), "components")
