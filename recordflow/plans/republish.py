"""Publishing collected records again that never reached the topic.

A collection round doesn't fail when a publish does, so records can be missing from the
topic although they were collected. They are found by comparing the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from recordflow.operators.messages import as_message, decode_value
from recordflow.operators.records import parse_user_json
from recordflow.plans.collect import collect_records
from recordflow.schemas import USER_SCHEMA
from recordflow.sources.topics import Topic, topic_publish

_UID = T.StructType([USER_SCHEMA["uid"]])


def lost_records(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Records of ``responses`` whose ``uid`` no message has; those without ``uid`` can't be traced and are left out."""
    carried = ("response_id", "record_index", "value")
    collected = parse_user_json(collect_records(responses), text="value", schema=_UID, keep=carried).filter("uid IS NOT NULL")
    # Each uid once, so a user with very many messages weighs no more than others.
    sent = parse_user_json(decode_value(messages), schema=_UID).filter("uid IS NOT NULL").distinct()
    return collected.join(sent, "uid", "left_anti").select("response_id", "record_index", "uid", "value")


def republish_lost(responses: DataFrame, messages: DataFrame, topic: Topic, store: str) -> DataFrame:
    """Publish every lost record to ``topic`` as one keyless message; returns these records.

    ``messages`` is what the topic holds. The records are kept in the new folder ``store``
    (Parquet) and published from there, so a retried task can't find others than the
    first one did. Once they are in the topic, another run finds none.
    """
    lost_records(responses, messages).write.mode("errorifexists").parquet(store)
    lost = responses.sparkSession.read.parquet(store)
    topic_publish(as_message(lost, "value"), topic)
    return lost
