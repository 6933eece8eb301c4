"""A plain-Python model of the parsing and validation rules, used as a brute-force oracle.

It restates the rules field by field with the standard ``json`` module, independently
of Spark, and runs on the small tables the tests collect.
"""

from __future__ import annotations

import datetime
import json
import re

from recordflow.schemas import CHART_COUNTRIES

_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
INT32 = (-(2**31), 2**31 - 1)
INT64 = (-(2**63), 2**63 - 1)

ABSENT = object()


class Written(float):
    """A number with a fraction or exponent that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def _no_constant(name):
    raise ValueError(f"{name} is not JSON")


def load_object(text):
    """The JSON object in ``text``, or None when it is not one complete object."""
    if text is None or text == "":
        return None
    try:
        obj = json.loads(text, parse_float=Written, parse_constant=_no_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_int(x, bounds=INT32):
    if isinstance(x, int) and not isinstance(x, bool) and bounds[0] <= x <= bounds[1]:
        return x
    return None


def java_double(d):
    """A double as the JVM writes it: plain between 1e-3 and 1e7, else d.dddE±n."""
    if d == 0:
        return "0.0" if str(d)[0] != "-" else "-0.0"
    a = abs(d)
    if 1e-3 <= a < 1e7:
        text = repr(d)
        return text if "." in text or "e" in text else text + ".0"
    digits, exp = f"{a:.17e}".split("e")
    shortest = repr(a)
    mantissa = shortest.split("e")[0] if "e" in shortest else None
    if mantissa is None:
        from decimal import Decimal

        sign, ds, e = Decimal(shortest).normalize().as_tuple()
        ds = "".join(map(str, ds))
        mantissa = ds[0] + "." + (ds[1:] or "0")
        exp = len(ds) - 1 + e
    else:
        exp = int(shortest.split("e")[1])
        mantissa = mantissa if "." in mantissa else mantissa + ".0"
    return ("-" if d < 0 else "") + f"{mantissa}E{int(exp)}"


def reader_text(x):
    """JSON text of a value as the JSON reader writes it back: compact, raw UTF-8, JVM doubles."""
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, int):
        return str(x)
    if isinstance(x, float):
        return java_double(x)
    if isinstance(x, str):
        return json.dumps(x, ensure_ascii=False)
    if isinstance(x, list):
        return "[" + ",".join(reader_text(v) for v in x) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + reader_text(v) for k, v in x.items()) + "}"


def as_str(x):
    """A string field: a JSON string or number as written; objects, arrays and booleans as their text."""
    if isinstance(x, str):
        return x
    if isinstance(x, Written):
        return x.text
    return reader_text(x)


def as_scalar(x):
    """A text field that takes a string or a number only."""
    return None if isinstance(x, (bool, dict, list)) else as_str(x)


def as_double(x):
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return float(x)
    return None


def as_date(x):
    if isinstance(x, str) and _DATE.fullmatch(x):
        try:
            return datetime.date.fromisoformat(x)
        except ValueError:
            return None
    return None


def as_obj(x):
    return x if isinstance(x, dict) else None


STR = "s"
SCALAR = "scalar"
I32 = "i"
I64 = "l"
DBL = "d"
DATE = "date"

USER_FIELDS = [
    ("id", I32), ("uid", STR), ("password", STR), ("first_name", STR), ("last_name", STR),
    ("username", STR), ("email", STR), ("avatar", STR), ("gender", STR), ("phone_number", STR),
    ("social_insurance_number", STR), ("date_of_birth", DATE),
    ("employment", [("title", STR)]),
    ("address", [("city", STR), ("street_name", STR), ("street_address", STR), ("zip_code", STR),
                 ("state", STR), ("country", STR), ("coordinate", [("lat", DBL), ("lng", DBL)])]),
    ("credit_card", [("cc_number", STR)]),
]

USER_FIELDS_FULL = USER_FIELDS[:13] + [
    ("credit_card", [("cc_number", STR)]),
    ("address", [("city", STR), ("street_name", STR), ("street_address", STR), ("zip_code", STR),
                 ("state", STR), ("country", STR), ("coordinates", [("lat", DBL), ("lng", DBL)])]),
    ("subscription", [("plan", STR), ("status", STR), ("payment_method", STR), ("term", STR)]),
]

CHART_FIELDS = [
    ("Pos", I32), ("Pos+", SCALAR), ("Artist and Title", SCALAR), ("Days", I32), ("Peak", I32), ("Pts", I32),
    ("Pts+", I64), ("TPts", I64),
] + [(c, I32) for c in CHART_COUNTRIES]

_CONVERT = {STR: as_str, SCALAR: as_scalar, I32: as_int, I64: lambda x: as_int(x, INT64), DBL: as_double, DATE: as_date}


def convert(obj, fields):
    """Tuple of converted values of ``fields`` from dict ``obj``; None when obj is not a dict."""
    if obj is None:
        return None
    out = []
    for name, kind in fields:
        x = obj.get(name)
        if isinstance(kind, list):
            out.append(convert(as_obj(x), kind))
        else:
            out.append(None if x is None else _CONVERT[kind](x))
    return tuple(out)


def flat_nulls(fields):
    return tuple(None for _ in fields)


def parse_user(text, full=False):
    fields = USER_FIELDS_FULL if full else USER_FIELDS
    row = convert(load_object(text), fields)
    return row if row is not None else flat_nulls(fields)


def peak_text(x):
    """Peak's JSON text: a string as written, a number as its text."""
    if x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    return as_str(x)


def leading_digits(s):
    if s is None:
        return None
    m = re.match(r"[0-9]+", s)
    return m.group(0) if m else ""


def parse_chart(key, text, peak_as_text=False):
    obj = load_object(text)
    if obj is None:
        return (key,) + flat_nulls(CHART_FIELDS)
    row = list(convert(obj, CHART_FIELDS))
    if peak_as_text:
        row[4] = peak_text(obj.get("Peak"))
    return (key,) + tuple(row)


def _kind_fits(x, kind):
    if isinstance(kind, list):
        return isinstance(x, dict)
    if kind == STR:
        return isinstance(x, (str, int, float))
    return _CONVERT[kind](x) is not None


def bad_field(obj, fields, skip=()):
    for name, kind in fields:
        if name in skip or name not in obj or obj[name] is None:
            continue
        x = obj[name]
        if not _kind_fits(x, kind):
            return True
        if isinstance(kind, list) and bad_field(x, kind):
            return True
    return False


def quarantine_reason(text, fields, skip=()):
    if text is None or text == "":
        return "empty"
    obj = load_object(text)
    if obj is None:
        return "not_object"
    if bad_field(obj, fields, skip):
        return "bad_field"
    return None


def records_of(body, status, error):
    """Records a captured response yields, as (index, parsed element)."""
    if error is not None or status is None or not (200 <= status <= 299) or body is None:
        return []
    try:
        obj = json.loads(body)
    except ValueError:
        return []
    if isinstance(obj, list):
        return list(enumerate(obj))
    if isinstance(obj, dict) and obj:
        return [(0, obj)]
    return []


def to_plain(x):
    """A Spark Row, list or value as nested tuples, comparable with model rows."""
    if isinstance(x, dict):
        return tuple(to_plain(v) for v in x.values())
    if hasattr(x, "asDict") or isinstance(x, tuple):
        return tuple(to_plain(v) for v in x)
    if isinstance(x, list):
        return tuple(to_plain(v) for v in x)
    if isinstance(x, (bytes, bytearray)):
        return bytes(x)
    return x


def canon(rows):
    """Rows as a sorted list, for multiset comparison with NULLs in any place."""
    return sorted((to_plain(r) for r in rows), key=repr)
