"""Captured HTTP responses: which carry data, and the records inside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.json import holds_one, read_one, tag_values, the_one
from recordflow.operators.records import evaluate_once

_TEXTS = T.ArrayType(T.StringType())
JSON_SPACE = " \t\r\n"


def _is_object(body: Column) -> Column:
    return F.ltrim(body, F.lit(JSON_SPACE)).startswith("{")


def _with_quotes(text: Column, tag: Column) -> Column:
    """JSON text of an element from its plain text and its tagged one, which tells strings from the rest."""
    quoted = F.to_json(F.array(text))
    return F.when(tag.isNull(), F.lit("null")).when(tag.startswith("s"), F.substr(quoted, F.lit(2), F.length(quoted) - 2)).otherwise(text)


def _elements(body: Column, read: Column) -> Column:
    """The elements of a body as JSON texts, from ``read``, its parse as an array of texts.

    That parse gives objects, arrays, numbers and booleans as JSON, but strings without
    their quotes. Bodies that may hold a bare string or null are read again with kinds.
    """
    texts = the_one(read)
    unclear = body.contains('"{') | F.exists(texts, lambda x: F.coalesce(~x.startswith("{"), F.lit(True)))
    tags = the_one(read_one(tag_values(body), _TEXTS))
    return F.when(holds_one(read, body), F.when(unclear, F.zip_with(texts, tags, _with_quotes)).otherwise(texts))


def _succeeded() -> Column:
    return F.col("error").isNull() & F.col("status").between(200, 299)


def carries_data() -> Column:
    """The fetch succeeded and its body is a non-empty JSON array or object, never NULL.

    Failed fetches, error statuses, ``[]``, ``{}``, ``null``, scalars and bodies that are not
    exactly one JSON value carry none.
    """
    body = F.col("body")
    read = read_one(body, T.StringType())
    nested = F.ltrim(body, F.lit(JSON_SPACE)).rlike(r"^[\[{]")
    return F.coalesce(_succeeded() & nested & ~the_one(read).isin("[]", "{}") & holds_one(read, body), F.lit(False))


def drop_empty_responses(responses: DataFrame) -> DataFrame:
    """Keep the responses that carry data."""
    return responses.filter(carries_data())


def explode_records(responses: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One row per record of the responses that carry data, as JSON text; the others give none.

    A record is an element of an array, whatever it holds, or a non-empty object itself.
    ``record_index`` is its 0-based position in the array, 0 for an object. The element
    schema is not needed, and a body is parsed once unless it may hold bare strings.
    """
    body, array = F.col("body"), F.col("__array")
    wanted = F.when(_succeeded(), F.when(_is_object(body), F.concat(F.lit("["), body, F.lit("]"))).otherwise(body))
    wrapped = responses.select(*keep, wanted.alias("__array"), _is_object(body).alias("__single"))
    read = evaluate_once(wrapped, {"__read": read_one(array, _TEXTS)}, keep=[*keep, "__array", "__single"])
    records = _elements(array, F.col("__read"))
    records = F.when(~(F.col("__single") & (F.get(records, 0) == "{}")), records)
    out = read.select(*keep, F.posexplode(records).alias("record_index", "record"))
    return out.withColumn("record_index", F.col("record_index").cast("int"))


# Reference SQL (DuckDB): the responses that carry data. Invalid bodies become NULL JSON first.
DROP_EMPTY_RESPONSES_SQL = """
WITH parsed AS (
  SELECT response_id, request_url, status, body, error,
         CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM api_responses
)
SELECT response_id, request_url, status, body
FROM parsed
WHERE error IS NULL AND status BETWEEN 200 AND 299
  AND ((json_type(j) = 'ARRAY' AND json_array_length(j) > 0)
       OR (json_type(j) = 'OBJECT' AND len(json_keys(j)) > 0))
"""

# Each record of those responses as a JSON value, with its position.
RESPONSE_RECORDS_SQL = f"""
WITH kept AS ({DROP_EMPTY_RESPONSES_SQL}),
typed AS (SELECT response_id, CAST(body AS JSON) AS j FROM kept)
SELECT response_id, 0 AS record_index, j AS record FROM typed WHERE json_type(j) = 'OBJECT'
UNION ALL
SELECT response_id, CAST(generate_subscripts(json_extract(j, '$[*]'), 1) - 1 AS INTEGER) AS record_index,
       unnest(json_extract(j, '$[*]')) AS record
FROM typed WHERE json_type(j) = 'ARRAY'
"""
