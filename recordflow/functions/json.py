"""JSON helpers as Column expressions: encoding records, and reading text strictly.

Spark's JSON reader stops after the first complete value and ignores what follows. To hold
a text to exactly one value, it is read as the only element of an array in an object made
for it, with a last field behind it: text after the value, a second value or a missing
bracket then breaks the outer object or leaves its last field unread.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field of a strict read that holds the text in which something failed to convert.
FLAG = "__flagged"

# Strict JSON only: double quotes, and real numbers where a number is expected.
STRICT = {"columnNameOfCorruptRecord": FLAG, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_json_keep_nulls(c: Column | str) -> Column:
    """JSON text of a struct with NULL fields written as ``null`` instead of left out."""
    return F.to_json(_col(c), {"ignoreNullFields": "false"})


def read_one(text: Column | str, dtype: T.DataType) -> Column:
    """``text`` read as one value of ``dtype``: a struct for ``the_one`` and ``holds_one``, with the ``FLAG`` field.

    ``FLAG`` is set where a field of the value did not fit its type; such a field is NULL
    and its siblings are kept.
    """
    outer = T.StructType().add("only", T.ArrayType(dtype)).add("end", T.IntegerType()).add(FLAG, T.StringType())
    return F.from_json(F.concat(F.lit('{"only":['), _col(text), F.lit('],"end":1}')), outer, STRICT)


def the_one(read: Column) -> Column:
    """The value of a ``read_one``; NULL for JSON ``null`` and wherever ``holds_one`` is false."""
    return F.get(read["only"], 0)


def holds_one(read: Column, text: Column | str) -> Column:
    """Whether the text of a ``read_one`` was exactly one JSON value, never NULL.

    A text with a closing bracket could have ended the array made for it and gone on with
    fields of its own. It is scanned again inside an object, which it can't end in the same way.
    """
    t = _col(text)
    fits = ~t.contains("]") | F.json_object_keys(F.concat(F.lit('{"only":'), t, F.lit("}"))).isNotNull()
    return F.coalesce((read["end"] == 1) & (F.size(read["only"]) == 1) & fits, F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """True when ``text`` is one complete JSON object; False for anything else, NULL included."""
    read = read_one(text, T.StructType())
    return holds_one(read, text) & the_one(read).isNotNull()


_STRING = r'"(?:[^"\\]++|\\.)*+"'


def quote_fractions(text: Column | str) -> Column:
    """JSON text with every number that has a fraction or exponent turned into a string, written as it was."""
    number = r"-?[0-9]++(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)"
    return F.regexp_replace(_col(text), rf'\G((?:[^"0-9-]++|{_STRING}|-?[0-9]++(?![.eE]))*+)({number})', '$1"$2"')


def tag_values(text: Column | str) -> Column:
    """JSON text in which every value but ``null`` is a string that tells its kind.

    Strings, names included, start with ``s``; numbers and booleans become strings that
    start with ``n`` and go on as they were written. A reader of strings then sees the
    kind and the exact text of each value.
    """
    strings = F.regexp_replace(_col(text), r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')
    return F.regexp_replace(
        strings, rf'\G((?:[^"0-9tf-]++|{_STRING})*+)(-?[0-9][0-9.eE+-]*+|true|false)', '$1"n$2"'
    )
