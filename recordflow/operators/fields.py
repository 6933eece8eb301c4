"""The fields that topics carry, and whether the ingest keeps them.

The schemas of the ingest are fixed, so a field that a producer adds, renames or moves is
lost without a sign. This report names every field found, with its types.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.schemas import CHART_SCHEMA, USER_SCHEMA

CHART_TOPIC = "daily"


def field_paths(schema: T.StructType, before: str = "") -> list[str]:
    """The paths of all fields of ``schema``, those inside structs included."""
    found = []
    for f in schema.fields:
        found.append(before + f.name)
        if isinstance(f.dataType, T.StructType):
            found += field_paths(f.dataType, f"{before}{f.name}.")
    return found


def message_shapes(messages: DataFrame) -> DataFrame:
    """``topic``, position and ``timestamp`` of every message, and its ``shape``: the path and type of each value.

    The shape is NULL where the message isn't one JSON object. The function sent to the
    tasks uses nothing of this package.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import json

        kinds = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}

        def refuse(constant: str):
            raise ValueError(f"{constant} is no JSON")

        def shape(value: bytes | None) -> str | None:
            try:
                record = json.loads((value or b"").decode("utf-8", "replace"), parse_int=float, parse_constant=refuse)
            except (ValueError, RecursionError):
                return None
            if not isinstance(record, dict):
                return None
            found, left = {(k, kinds[type(v)]) for k, v in record.items()}, list(record.items())
            while left:
                path, value = left.pop()
                inner = []
                if isinstance(value, dict):
                    inner = [(f"{path}.{k}", v) for k, v in value.items()]
                elif isinstance(value, list):
                    inner = [(f"{path}[]", v) for v in value]
                found.update((p, kinds[type(v)]) for p, v in inner)
                left += inner
            return json.dumps(sorted(found))

        for batch in batches:
            shapes = pa.array([shape(v) for v in batch.column("value").to_pylist()], pa.string())
            names = ["topic", "partition", "offset", "timestamp"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), shapes], [*names, "shape"])

    chosen = messages.select("topic", "partition", "offset", "timestamp", "value")
    return chosen.mapInArrow(run, "topic string, partition int, offset long, timestamp timestamp, shape string")


def topic_fields(messages: DataFrame) -> DataFrame:
    """One row per topic, field path and JSON type: messages with such a value, when first and last, and if the ingest keeps it.

    Names are joined by '.', and '[]' after an array's path stands for its elements. Copies
    of a topic position count once. Messages are many but their shapes few, so shapes are
    counted first and only then taken apart.
    """
    once = message_shapes(messages).dropDuplicates(["topic", "partition", "offset"]).filter("shape IS NOT NULL")
    seen = [F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")]
    shapes = once.groupBy("topic", "shape").agg(F.count("*").alias("messages"), *seen)
    field = F.explode(F.from_json("shape", "array<array<string>>")).alias("field")
    fields = shapes.select("topic", "messages", "first_seen", "last_seen", field)
    counted = fields.groupBy("topic", F.col("field")[0].alias("path"), F.col("field")[1].alias("json_type")).agg(
        F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
    chart, user = (F.col("path").isin(field_paths(s)) for s in (CHART_SCHEMA, USER_SCHEMA))
    return counted.withColumn("kept", F.when(F.col("topic") == CHART_TOPIC, chart).otherwise(user))
