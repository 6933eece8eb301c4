"""Reports over the chart entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.time import utc_date
from recordflow.operators.profiles import ORDER, latest
from recordflow.operators.quality import EDGE_SPACE
from recordflow.operators.records import CHART_KEY, evaluate_once, parse_record, sql_field, sql_objects, whole_record
from recordflow.schemas import CHART_COUNTRIES, CHART_SCHEMA


def artist_chart_summary(messages: DataFrame) -> DataFrame:
    """Per artist key: chart entries, best position, total points and distinct titles.

    The key is compared after trimming white space and lower-casing, since some producers
    upper-case it or add a leading space; entries without a key form the NULL group. A position
    repeated in the topic counts once. Partial aggregates are merged per artist, and
    distinct titles are counted on (artist, title) keys, so an artist with a large share
    of the entries is no hot spot.
    """
    fields = T.StructType([CHART_SCHEMA[n] for n in ("Pos", "Pts", "Artist and Title")])
    text = F.col("value").cast("string")
    parsed = evaluate_once(
        messages,
        {
            "artist": F.lower(F.regexp_replace(F.col("key").cast("string"), EDGE_SPACE, "")),
            "parsed": parse_record(text, fields),
        },
        keep=("partition", "offset", "value"),
    )
    entries = parsed.select("partition", "offset", "artist", whole_record(F.col("parsed"), text, fields).alias("entry"))
    # Copies of a position are identical rows: a distinct dedupes them with a hash aggregate.
    once = entries.distinct()
    return once.groupBy("artist").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("entry.Pos").alias("best_position"),
        F.sum(F.col("entry.Pts").cast("long")).alias("total_points"),
        F.count_distinct(F.col("entry.`Artist and Title`")).alias("titles"),
    )


def chart_country_reach(messages: DataFrame, top: int = 10) -> DataFrame:
    """Per country code: entries with a position there, best position, entries in the top ``top``, mean (4 decimals).

    The 23 per-country columns are unpivoted into (country_code, position) rows, one per
    entry and country where a position is given; a topic position repeated in the topic
    counts once. Partial aggregates merge per code, so the unpivot's rows never gather
    in one task.
    """
    fields = T.StructType([CHART_SCHEMA[c] for c in CHART_COUNTRIES])
    text = F.col("value").cast("string")
    parsed = evaluate_once(messages, {"parsed": parse_record(text, fields)}, keep=("partition", "offset", "value"))
    entries = parsed.select("partition", "offset", whole_record(F.col("parsed"), text, fields).alias("entry")).distinct()
    wide = entries.select(*[F.col(f"entry.{c}").alias(c) for c in CHART_COUNTRIES])
    long = wide.unpivot([], list(CHART_COUNTRIES), "country_code", "position").filter(F.col("position").isNotNull())
    return long.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("position").alias("best_position"),
        F.count(F.when(F.col("position") <= top, 1)).alias("top_entries"),
        F.round(F.avg("position"), 4).alias("mean_position"),
    )


def chart_entries(messages: DataFrame, *names: str) -> DataFrame:
    """The fields ``names`` of the chart entries that have a title (``title``), with ``ORDER`` and their UTC ``day``."""
    fields = T.StructType([CHART_SCHEMA[n] for n in ("Artist and Title", *names)])
    text = F.col("value").cast("string")
    parsed = evaluate_once(messages, {"parsed": parse_record(text, fields)}, keep=(*ORDER, "value"))
    entries = evaluate_once(parsed, {"entry": whole_record(F.col("parsed"), text, fields)}, keep=ORDER)
    title = F.col("entry.`Artist and Title`")
    kept = entries.filter(title.isNotNull())
    return kept.select(*ORDER, utc_date("timestamp").alias("day"), title.alias("title"), *[F.col(f"entry.`{n}`") for n in names])


def daily_charts(messages: DataFrame) -> DataFrame:
    """Each day's chart by position, with every title's history worked out from the charts themselves.

    Of a day's messages for a position the latest counts. A title's place on a day is its
    best position there. ``previous_pos`` is its place on the previous day with a chart,
    ``peak`` its best place so far, and ``days_on_chart`` the number of days with it so far.

    Places are first reduced to one row per title and day, so a title that fills a chart
    is no hot spot.
    """
    entries = chart_entries(messages, "Pos", "Pts").filter(F.col("Pos").isNotNull())
    chart = latest(entries, ["day", "Pos"]).select("day", F.col("Pos").alias("pos"), "title", F.col("Pts").alias("pts"))
    # One row per day: a window over all of them is small.
    numbered = chart.select("day").distinct().select("day", F.row_number().over(Window.orderBy("day")).alias("number"))
    places = chart.groupBy("title", "day").agg(F.min("pos").alias("place")).join(numbered, "day")
    so_far = Window.partitionBy("title").orderBy("number")
    history = places.select(
        "title",
        "day",
        F.min("place").over(so_far.rangeBetween(-1, -1)).alias("previous_pos"),
        F.min("place").over(so_far).alias("peak"),
        F.count("*").over(so_far).alias("days_on_chart"),
    )
    rows = chart.join(history, ["title", "day"])
    return rows.select("day", "pos", F.col("title").alias("artist_and_title"), "pts", "previous_pos", "peak", "days_on_chart")


def chart_country_leads(messages: DataFrame) -> DataFrame:
    """For every ordered pair of countries: the titles charted in both, those that ``leader`` had first, and by how many days.

    A title enters a country on the first UTC day with a position there.
    """
    entries = chart_entries(messages, *CHART_COUNTRIES).drop("partition", "offset", "timestamp")
    days = entries.groupBy("title").agg(*[F.min(F.when(F.col(c).isNotNull(), F.col("day"))).alias(c) for c in CHART_COUNTRIES])
    pairs = [
        F.struct(F.lit(a).alias("leader"), F.lit(b).alias("follower"), F.datediff(b, a).alias("days"))
        for a in CHART_COUNTRIES
        for b in CHART_COUNTRIES
        if a != b
    ]
    both, led = F.col("days").isNotNull(), F.col("days") > 0
    return (
        days.select(F.inline(F.array(*pairs)))
        .groupBy("leader", "follower")
        .agg(
            F.count(F.when(both, 1)).alias("shared_titles"),
            F.count(F.when(led, 1)).alias("led_titles"),
            F.avg(F.when(led, F.col("days"))).alias("mean_days"),
        )
    )


ARTIST_CHART_SUMMARY_SQL = rf"""
WITH {sql_objects("chart_messages", CHART_KEY + [('"partition"', '"partition"'), ('"offset"', '"offset"')])},
entries AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset",
         lower(regexp_replace(key, '^[\s\p{{Zs}}]+|[\s\p{{Zs}}]+$', '', 'g')) AS artist,
         {sql_field("o", ["Pos"], T.IntegerType())} AS pos,
         {sql_field("o", ["Pts"], T.IntegerType())} AS pts,
         {sql_field("o", ["Artist and Title"], T.StringType(), scalar_only=True)} AS title
  FROM objects
)
SELECT artist, count(*) AS entries, min(pos) AS best_position, CAST(sum(pts) AS BIGINT) AS total_points,
       count(DISTINCT title) AS titles
FROM entries GROUP BY artist
"""

CHART_COUNTRY_REACH_SQL = f"""
WITH {sql_objects("chart_messages", [('"partition"', '"partition"'), ('"offset"', '"offset"')])},
entries AS (
  SELECT DISTINCT ON ("partition", "offset")
         {", ".join(f'{sql_field("o", [c], T.IntegerType())} AS "{c}"' for c in CHART_COUNTRIES)}
  FROM objects
),
long AS (
  UNPIVOT entries ON {", ".join(f'"{c}"' for c in CHART_COUNTRIES)} INTO NAME country_code VALUE position
)
SELECT country_code, count(*) AS entries, min(position) AS best_position,
       count(*) FILTER (WHERE position <= 10) AS top_entries, round(avg(position), 4) AS mean_position
FROM long WHERE position IS NOT NULL GROUP BY country_code
"""
