"""Column functions: text rules of the generator and chart ingest, JSON helpers, seeded draws."""

from recordflow.functions.json import (
    is_json_object,
    to_json_keep_nulls,
)
from recordflow.functions.random import (
    random_birth_date,
    random_choice,
    random_digits,
    random_double,
    random_hex,
    random_int,
    random_long,
    random_unit,
    random_uuid4,
)
from recordflow.functions.text import derive_email, derive_username, extract_leading_digits, title_case

__all__ = [
    "derive_email",
    "derive_username",
    "extract_leading_digits",
    "is_json_object",
    "random_birth_date",
    "random_choice",
    "random_digits",
    "random_double",
    "random_hex",
    "random_int",
    "random_long",
    "random_unit",
    "random_uuid4",
    "title_case",
    "to_json_keep_nulls",
]
