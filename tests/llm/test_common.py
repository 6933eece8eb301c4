from __future__ import annotations

import os

from pyspark.sql import functions as F

from recordflow.llm import decontaminate, line_dedup, near_duplicates
from recordflow.llm.common import likely_in, split_by
from recordflow.warehouse import shared_root


def test_intermediate_results_are_deleted(spark, tmp_path):
    spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    line = "This made-up line is long enough to be compared with the other lines of the corpus"
    docs = spark.createDataFrame([(i, f"{line} {i}\none two three four five six") for i in range(20)], "doc_id long, text string")
    top = os.path.join(shared_root(spark).removeprefix("file:"), "recordflow")
    steps = (line_dedup.drop_repeated_lines, "repeated"), (near_duplicates.keep_one_per_group, "groups"), (decontaminate.drop_leaks, "rows")
    for apply, result in steps:
        before = set(os.listdir(top)) if os.path.isdir(top) else set()
        apply(spark, docs, str(tmp_path)).collect()
        left = {name for new in set(os.listdir(top)) - before for name in os.listdir(f"{top}/{new}")}
        assert result in left and left <= {result, "components", "leaks", "others"}


def test_a_bitmap_keeps_every_wanted_row_and_few_others(spark):
    wanted = spark.range(0, 100_000, 50)
    rows = spark.range(100_000).withColumn("map", F.lit("x"))
    left = {r.id for r in likely_in(rows.select("id"), F.col("id"), wanted).collect()}
    assert left >= set(range(0, 100_000, 50)) and len(left) < 12_000
    assert likely_in(rows.select("id"), F.col("id"), wanted.limit(0)).count() == 0


def test_rows_are_split_without_losing_any(spark):
    numbers, wanted = spark.range(1000), spark.range(0, 1000, 50)
    likely, others = ({r.id for r in part.collect()} for part in split_by(numbers, F.col("id"), wanted))
    assert likely | others == set(range(1000)) and not likely & others
    assert likely >= set(range(0, 1000, 50)) and len(others) > 700
    assert [part.count() for part in split_by(numbers, F.col("id"), wanted.limit(0))] == [0, 1000]
