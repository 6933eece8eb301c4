"""Turns the raw documents into training examples, one stage after another.

Each stage is a function of (spark, documents, tables folder). The first four return the
documents they keep, in the columns of ``documents``; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.llm.bpe import tokenize
from recordflow.llm.common import stage, table
from recordflow.llm.decontaminate import drop_leaks
from recordflow.llm.line_dedup import drop_repeated_lines
from recordflow.llm.near_duplicates import keep_one_per_group
from recordflow.llm.quality_rules import keep_good

STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_per_group),
    ("benchmark decontamination", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
