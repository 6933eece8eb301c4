"""Synthetic user records in the shape the record service returns.

Every field is a seeded draw keyed by (seed, row, field), so a seed and a row count
give the same rows under any partitioning, and generation is one projection over
``spark.range`` with no Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.random import (
    Row,
    random_birth_date,
    random_choice,
    random_digits,
    random_double,
    random_hex,
    random_int,
    random_long,
    random_uuid4,
)
from recordflow.functions.text import derive_email, derive_username, title_case

# Small word lists of our own for the text fields.
FIRST_NAMES = [
    "Ana", "Minh", "Zoë", "Kwame", "Saoirse", "José", "Ngọc", "Åsa", "Darius", "Leilani",
    "Tariq", "Anouk", "Pita", "Ines", "Yusuf", "Elif", "Vesna", "Joaquín", "Mei", "Oskar",
]
LAST_NAMES = [
    "Okafor", "Petrov", "Nakamura", "García", "Sørensen", "O'Neill", "Van der Berg", "Iyer",
    "Brennan", "Lindqvist", "Castellano", "Kruger", "Fairweather", "Nguyen", "McRow", "Østergaard",
]
JOB_TITLES = [
    "editor, film/video", "children's nurse", "it co-ordinator", "civil engineer, contracting",
    "data scientist", "teacher, secondary school", "marine biologist", "barista",
    "quantity surveyor", "research officer, trade union", "web designer", "pharmacist, hospital",
]
CITIES = ["Porto Alegre", "Lyon", "Osaka", "Kraków", "Nairobi", "Halifax", "Tromsø", "Cusco", "Da Nang", "Perth"]
STREET_NAMES = ["Maple", "Rua das Flores", "Harbour", "Birch", "Calle Mayor", "Station", "Kingfisher", "Elm"]
STREET_SUFFIXES = ["Street", "Avenue", "Road", "Lane", "Way", "Court"]
STATES = ["California", "Ontario", "Bavaria", "Queensland", "Minas Gerais", "Hokkaido", "Jalisco", "Texas"]
COUNTRIES = ["Brazil", "Canada", "Japan", "Germany", "Kenya", "Peru", "Norway", "Viet Nam", "Australia", "France"]
GENDERS = ["Male", "Female", "Non-binary"]
PLANS = ["Bronze", "Silver", "Gold"]
STATUSES = ["Active", "Inactive"]
PAYMENT_METHODS = ["Paypal", "Credit Card", "Direct Debit"]
TERMS = ["Monthly", "Annual"]
PASSWORD_CHARS = "abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789!@#$%^&*()_+'\"\\"


def _password(seed: int, row: Row, length: int = 12) -> Column:
    chars = F.array(*[F.lit(ch) for ch in PASSWORD_CHARS])
    draw, size = random_long(seed, row, "password"), F.lit(len(PASSWORD_CHARS))
    picks = F.transform(F.sequence(F.lit(1), F.lit(length)), lambda i: F.get(chars, F.pmod(F.xxhash64(draw, i), size).cast("int")))
    return F.array_join(picks, "")


def user_columns(seed: int, r: Row) -> list[Column]:
    """The fields of a synthetic user, drawn from ``seed`` and what names the row."""
    first = random_choice(seed, r, "first_name", FIRST_NAMES)
    last = random_choice(seed, r, "last_name", LAST_NAMES)
    username = derive_username(first, last)
    street_name = random_choice(seed, r, "street_name", STREET_NAMES)
    address = F.struct(
        random_choice(seed, r, "city", CITIES).alias("city"),
        street_name.alias("street_name"),
        F.format_string(
            "%d %s %s", random_int(seed, r, "street_number", 1, 9999), street_name,
            random_choice(seed, r, "street_suffix", STREET_SUFFIXES),
        ).alias("street_address"),
        random_digits(seed, r, "zip_code", 5).alias("zip_code"),
        random_choice(seed, r, "state", STATES).alias("state"),
        random_choice(seed, r, "country", COUNTRIES).alias("country"),
        F.struct(
            random_double(seed, r, "lat", 20.0, 50.0).alias("lat"),
            random_double(seed, r, "lng", -130.0, -70.0).alias("lng"),
        ).alias("coordinates"),
    )
    return [
        random_int(seed, r, "id", 1000, 9999).alias("id"),
        random_uuid4(seed, r, "uid").alias("uid"),
        _password(seed, r).alias("password"),
        first.alias("first_name"),
        last.alias("last_name"),
        username.alias("username"),
        derive_email(username).alias("email"),
        F.concat(
            F.lit("https://img.example.org/avatar/"), random_hex(seed, r, "avatar", 8), F.lit(".png?size=300x300")
        ).alias("avatar"),
        random_choice(seed, r, "gender", GENDERS).alias("gender"),
        F.format_string(
            "+1-%03d-%03d-%04d",
            random_int(seed, r, "phone_area", 200, 999),
            random_int(seed, r, "phone_exchange", 200, 999),
            random_int(seed, r, "phone_line", 0, 9999),
        ).alias("phone_number"),
        random_digits(seed, r, "social_insurance_number", 9).alias("social_insurance_number"),
        random_birth_date(seed, r, "date_of_birth").alias("date_of_birth"),
        F.struct(title_case(random_choice(seed, r, "title", JOB_TITLES)).alias("title")).alias("employment"),
        F.struct(random_digits(seed, r, "cc_number", 16).alias("cc_number")).alias("credit_card"),
        address.alias("address"),
        F.struct(
            random_choice(seed, r, "plan", PLANS).alias("plan"),
            random_choice(seed, r, "status", STATUSES).alias("status"),
            random_choice(seed, r, "payment_method", PAYMENT_METHODS).alias("payment_method"),
            random_choice(seed, r, "term", TERMS).alias("term"),
        ).alias("subscription"),
    ]


def synth_users(spark: SparkSession, n: int = 1000, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` synthetic nested users from ``seed``; a single record is ``n = 1``. There is no upper cap."""
    rows = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    return rows.select(*user_columns(seed, F.col("id")))


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt over as many tasks as a shuffle has; a stated number keeps few small rows that stand for many apart."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def answer_requests(requests: DataFrame, seed: int, block: int = 10_000) -> DataFrame:
    """The users that each request gets: ``response_id``, ``record_index`` from 0, and the fields of a synthetic user.

    A request asks for ``requested_count`` records, for one if that is NULL and for none if
    it is below 1. Requests are cut into blocks of records that are dealt over the cluster,
    so one request for billions is no hot task. ``response_id`` must name a request.
    """
    asked = F.coalesce("requested_count", F.lit(1))
    starts = F.explode(F.sequence(F.lit(0), asked - 1, F.lit(block))).alias("start")
    blocks = _dealt(requests.filter(asked > 0).select("response_id", asked.alias("asked"), starts), "response_id", "start")
    inside = F.explode(F.sequence("start", F.least(F.col("start") + F.lit(block), F.col("asked")) - 1)).alias("record_index")
    rows = blocks.select("response_id", inside)
    return rows.select("response_id", "record_index", *user_columns(seed, (F.col("response_id"), F.col("record_index"))))


def random_columns(users: DataFrame, seed: int, draws: int = 100) -> DataFrame:
    """``draws`` sets of random values for every distinct ``uid`` that isn't NULL: ``uid``, ``draw`` from 0, and the values.

    Integer in [1000, 9999], uniform double in [20, 50], a choice of three genders, nine
    uniform digits, UUID version 4 text and a birth date within 115 years before today. A
    user's values depend on ``seed`` and ``uid`` alone.
    """
    distinct = _dealt(users.select("uid").filter(F.col("uid").isNotNull()).distinct(), "uid")
    rows = distinct.select("uid", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("draw"))
    r = (F.col("uid"), F.col("draw"))
    return rows.select(
        "uid",
        "draw",
        random_int(seed, r, "int_value", 1000, 9999).alias("int_value"),
        random_double(seed, r, "real_value", 20.0, 50.0).alias("real_value"),
        random_choice(seed, r, "choice_value", GENDERS).alias("choice_value"),
        random_digits(seed, r, "digits", 9).alias("digits"),
        random_uuid4(seed, r, "uuid_value").alias("uuid_value"),
        random_birth_date(seed, r, "birth_date").alias("birth_date"),
    )


__all__ = ["answer_requests", "random_columns", "synth_users", "user_columns"]
