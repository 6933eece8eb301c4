"""Schemas of the records that travel through the flow.

Every field is nullable: ``from_json`` makes parsed fields nullable anyway, and
the raw tables must hold whatever a message carried.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Country codes that a chart entry may carry, in the order the chart parser lays them out.
CHART_COUNTRIES = (
    "US UK AU AT BE CA DK FI FR DE GR IE IT JP LU MX NL NZ NO PT ES SE CH"
).split()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


COORDINATE = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])

_ADDRESS_FIELDS = _strings("city", "street_name", "street_address", "zip_code", "state", "country")

# The user record as the raw table stores it. The ingest reads ``address.coordinate``
# although the record service writes ``address.coordinates``, so location lands NULL;
# ``subscription`` is not part of the stored record.
USER_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType())]
    + _strings(
        "uid", "password", "first_name", "last_name", "username", "email",
        "avatar", "gender", "phone_number", "social_insurance_number",
    )
    + [
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("employment", T.StructType(_strings("title"))),
        T.StructField("address", T.StructType(_ADDRESS_FIELDS + [T.StructField("coordinate", COORDINATE)])),
        T.StructField("credit_card", T.StructType(_strings("cc_number"))),
    ]
)

SUBSCRIPTION = T.StructType(_strings("plan", "status", "payment_method", "term"))

# The user record as the record service generates it: ``address.coordinates`` and
# ``subscription`` are kept, and the field order follows the generated record.
USER_SCHEMA_FULL = T.StructType(
    [T.StructField("id", T.IntegerType())]
    + _strings(
        "uid", "password", "first_name", "last_name", "username", "email",
        "avatar", "gender", "phone_number", "social_insurance_number",
    )
    + [
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("employment", T.StructType(_strings("title"))),
        T.StructField("credit_card", T.StructType(_strings("cc_number"))),
        T.StructField("address", T.StructType(_ADDRESS_FIELDS + [T.StructField("coordinates", COORDINATE)])),
        T.StructField("subscription", SUBSCRIPTION),
    ]
)

# Marks text fields that take a string or a number only; others keep an object, array or boolean as its text.
SCALAR_ONLY = "scalar_only"

# One chart entry, keyed by its JSON field names (which hold spaces and '+').
CHART_SCHEMA = T.StructType(
    [
        T.StructField("Pos", T.IntegerType()),
        T.StructField("Pos+", T.StringType(), metadata={SCALAR_ONLY: True}),
        T.StructField("Artist and Title", T.StringType(), metadata={SCALAR_ONLY: True}),
        T.StructField("Days", T.IntegerType()),
        T.StructField("Peak", T.IntegerType()),
        T.StructField("Pts", T.IntegerType()),
        T.StructField("Pts+", T.LongType()),
        T.StructField("TPts", T.LongType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in CHART_COUNTRIES]
)

# Column names that a table can store for the chart fields whose JSON names it cannot.
CHART_COLUMN_NAMES = {"Pos+": "Pos_plus", "Pts+": "Pts_plus", "Artist and Title": "Artist_and_Title"}

# A topic message as a topic reader sees it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A captured HTTP response of the record service.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("requested_count", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def wire_schema(schema: T.StructType) -> T.StructType:
    """The schema handed to the JSON parser: dates are read as text and checked afterwards."""
    return T.StructType(
        [
            T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.DateType) else f.dataType)
            for f in schema.fields
        ]
    )
