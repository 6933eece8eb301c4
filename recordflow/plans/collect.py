"""One collection round: responses of the record service to one topic message per record."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from recordflow.operators.messages import as_message
from recordflow.operators.responses import explode_records
from recordflow.sources.http import http_json_fetch
from recordflow.sources.topics import Topic, topic_publish


def collect_records(responses: DataFrame) -> DataFrame:
    """The records a round publishes: ``response_id``, ``record_index`` and the record as JSON ``value``.

    Failed fetches, error statuses and empty or unparsable bodies give no records and
    are not errors. An array gives one record per element, a non-empty object itself.
    """
    return explode_records(responses).withColumnRenamed("record", "value")


def collect_and_publish(responses: DataFrame, topic: Topic, store: str) -> DataFrame:
    """Publish every record of ``responses`` to ``topic`` as one keyless message; returns the records.

    The records are kept in the new folder ``store`` (Parquet) and both published and
    returned from there, so every body is parsed once.
    """
    collect_records(responses).write.mode("errorifexists").parquet(store)
    records = responses.sparkSession.read.parquet(store)
    topic_publish(as_message(records, "value"), topic)
    return records


def fetch_responses(
    requests: DataFrame, store: str, url: str = "request_url", headers: Mapping[str, str] | None = None
) -> DataFrame:
    """Fetch every request once, keep the responses in the new folder ``store`` (Parquet) and return them from there.

    The responses are stored before anything reads them, so a retried task downstream
    reads the stored copy instead of fetching again. ``store`` must not exist yet: one
    folder per round keeps a round from picking up the responses of another.
    """
    http_json_fetch(requests, url=url, headers=headers).write.mode("errorifexists").parquet(store)
    return requests.sparkSession.read.parquet(store)


def collect_round(
    requests: DataFrame,
    topic: Topic,
    store: str,
    url: str = "request_url",
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """One scheduled round: fetch every request, keep responses and records in the new folder ``store``, publish the records.

    Returns the published records. Fetch failures and empty bodies publish nothing and
    do not fail the round.
    """
    responses = fetch_responses(requests, f"{store.rstrip('/')}/responses", url=url, headers=headers)
    return collect_and_publish(responses, topic, f"{store.rstrip('/')}/records")
