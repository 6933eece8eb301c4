"""When the record collector got nothing: a failed fetch raises no error, so outages show only in what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.time import round_of, round_start
from recordflow.operators.responses import carries_data

#: Seconds between two collection rounds.
ROUND = 600


def collection_outages(fetches: DataFrame) -> DataFrame:
    """One row per endpoint and longest series of rounds in which it delivered no records.

    An endpoint is the URL up to its first ``?``. Its rounds run without gaps from its first
    fetch to the latest fetch of the table, so rounds without any fetch are lost too. A retry
    that delivers saves its round. ``outage_end`` is the start of the next round that
    delivers, NULL if there is none yet; ``last_error`` the error of the latest fetch that has one.

    Outages are the gaps between delivering rounds; rounds without a fetch never become rows.
    """
    number = round_of("fetched_at", ROUND)
    error = F.when(F.col("error").isNotNull(), F.struct("fetched_at", "fetch_id", "error"))
    seen = fetches.select(F.substring_index("request_url", "?", 1).alias("endpoint"), number.alias("round"), carries_data().alias("data"), error.alias("error"))
    rounds = seen.groupBy("endpoint", "round").agg(
        F.max("data").alias("delivered"), F.count("*").alias("fetches"), F.max("error").alias("error")
    )
    # Every lost round belongs to the delivering one before it, those before the first to a round before all.
    by_round = Window.partitionBy("endpoint").orderBy("round")
    anchor = F.coalesce(F.last(F.when(F.col("delivered"), F.col("round")), True).over(by_round), F.first("round").over(by_round) - 1)
    lost = ~F.col("delivered")
    spans = rounds.withColumn("anchor", anchor).groupBy("endpoint", "anchor").agg(
        F.sum(F.when(lost, F.col("fetches")).otherwise(0)).alias("fetches"), F.max(F.when(lost, F.col("error"))).alias("error")
    )
    after = F.lead("anchor").over(Window.partitionBy("endpoint").orderBy("anchor"))
    # The keyless join is with one row, the last round of the table.
    spans = spans.withColumn("next", after).join(F.broadcast(rounds.agg(F.max("round").alias("final"))))
    first = F.col("anchor") + 1
    return spans.select(
        "endpoint",
        round_start(first, ROUND).alias("outage_start"),
        round_start(F.col("next"), ROUND).alias("outage_end"),
        (F.coalesce(F.col("next"), F.col("final") + 1) - first).alias("rounds_lost"),
        "fetches",
        F.col("error.error").alias("last_error"),
    ).filter("rounds_lost > 0")
