"""Seeded random columns that depend only on (seed, row, field).

``rand(seed)`` depends on how rows fall into partitions. These columns hash the seed,
the row id and a field tag with ``xxhash64`` instead, so a row gets the same values
however the work is split, and every expression stays inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What names a row: its number, or several columns of any type.
Row = Column | tuple[Column, ...]

_TWO_POW_53 = float(1 << 53)


def random_long(seed: int, row: Row, field: str) -> Column:
    """A 64-bit hash of (field, seed, row): the raw draw the other columns are built from.

    The field comes first, so that rows which happen to agree in one field differ in the others.
    """
    return F.xxhash64(F.lit(field), F.lit(seed).cast("long"), *(row if isinstance(row, tuple) else (row.cast("long"),)))


def random_unit(seed: int, row: Row, field: str) -> Column:
    """Uniform double in [0, 1) from the top 53 bits of the draw."""
    return F.shiftrightunsigned(random_long(seed, row, field), 11).cast("double") / F.lit(_TWO_POW_53)


def random_int(seed: int, row: Row, field: str, low: int, high: int) -> Column:
    """Uniform integer in [low, high], both ends included."""
    return (F.pmod(random_long(seed, row, field), F.lit(high - low + 1)) + F.lit(low)).cast("int")


def random_double(seed: int, row: Row, field: str, low: float, high: float) -> Column:
    """Uniform double between low and high."""
    return F.lit(low) + random_unit(seed, row, field) * F.lit(high - low)


def random_choice(seed: int, row: Row, field: str, options: Sequence[str]) -> Column:
    """One of ``options``, each equally likely."""
    idx = F.pmod(random_long(seed, row, field), F.lit(len(options))) + F.lit(1)
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx.cast("int"))


def random_digits(seed: int, row: Row, field: str, length: int) -> Column:
    """A string of ``length`` ASCII digits, each uniform, leading zeros kept (length up to 18)."""
    value = F.pmod(random_long(seed, row, field), F.lit(10**length))
    return F.lpad(value.cast("string"), length, "0")


def random_hex(seed: int, row: Row, field: str, length: int) -> Column:
    """``length`` lower-case hex digits (length up to 16)."""
    return F.lpad(F.lower(F.hex(random_long(seed, row, field))), 16, "0").substr(1, length)


def random_uuid4(seed: int, row: Row, field: str) -> Column:
    """UUID version 4 text built from two 64-bit draws: 122 random bits, version nibble 4, variant 10."""
    hi = F.lpad(F.lower(F.hex(random_long(seed, row, field + ":hi"))), 16, "0")
    lo = F.lpad(F.lower(F.hex(random_long(seed, row, field + ":lo"))), 16, "0")
    variant = F.element_at(
        F.array(*[F.lit(x) for x in "89ab"]),
        (F.pmod(random_long(seed, row, field + ":v"), F.lit(4)) + F.lit(1)).cast("int"),
    )
    return F.concat_ws(
        "-",
        hi.substr(1, 8),
        hi.substr(9, 4),
        F.concat(F.lit("4"), hi.substr(14, 3)),
        F.concat(variant, lo.substr(2, 3)),
        lo.substr(5, 12),
    )


def random_birth_date(seed: int, row: Row, field: str, max_years: int = 115) -> Column:
    """A date before today and at most ``max_years`` years back, uniform over the days between."""
    today = F.current_date()
    span = F.datediff(today, F.add_months(today, -12 * max_years))
    back = F.pmod(random_long(seed, row, field), span) + F.lit(1)
    return F.date_sub(today, back.cast("int"))
