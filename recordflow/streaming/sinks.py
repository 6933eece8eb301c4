"""Streaming sinks: checkpointed appends to catalog tables.

The file sink commits each micro-batch to a log inside the table folder, and readers of
the table see only committed batches; together with the source offsets in the
checkpoint, every input row lands exactly once across restarts. That holds only while a
table and its checkpoint stay together, so a populated table met with an empty
checkpoint is refused: the sink would skip batch ids it has already seen and silently
lose rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.sources.tables import source_table_scan, table_exists


class CheckpointMismatch(RuntimeError):
    """A populated table was met with a checkpoint that has no record of feeding it."""


def _has_entries(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and len(fs.listStatus(hpath)) > 0


def checkpoint_has_commits(spark: SparkSession, checkpoint: str) -> bool:
    """True once a stream has committed at least one micro-batch to ``checkpoint``."""
    return _has_entries(spark, f"{checkpoint.rstrip('/')}/commits")


def guard_checkpoint(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Refuse to feed a populated ``table`` from a ``checkpoint`` without commits."""
    if not table_exists(spark, table) or checkpoint_has_commits(spark, checkpoint):
        return
    if not source_table_scan(spark, table).isEmpty():
        raise CheckpointMismatch(
            f"table {table} already holds rows but checkpoint {checkpoint} has no commits; "
            "restore the checkpoint that fed it or write to a new table"
        )


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def stream_append_table(
    df: DataFrame,
    table: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch of ``df`` to ``table``, creating it on the first write.

    ``trigger`` takes the keyword of ``DataStreamWriter.trigger``; the default,
    ``{"availableNow": True}``, drains what is there and stops, and
    ``{"processingTime": "0 seconds"}`` runs forever. ``fmt`` is the table format, such
    as ``parquet`` or ``delta``.
    """
    spark = df.sparkSession
    guard_checkpoint(spark, table, checkpoint)
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).toTable(table)


def stream_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` for every micro-batch, with offsets and state in ``checkpoint``."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, trigger).start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for queries started with a draining trigger; a failed query raises its error."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err
