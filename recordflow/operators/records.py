"""Parsing message text into user records and chart entries.

Parsing is permissive: it never drops a row and never raises. Field names match
exactly, a field that does not fit its type becomes NULL while its siblings survive,
and text that is not one JSON object gives a record whose every field is NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.json import FLAG, holds_one, is_json_object, quote_fractions, read_one, tag_values, the_one
from recordflow.operators.messages import decode_key_value, decode_value, expand_struct
from recordflow.schemas import CHART_COLUMN_NAMES, CHART_SCHEMA, SCALAR_ONLY, USER_SCHEMA, USER_SCHEMA_FULL, wire_schema

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column) -> Column:
    """A date written exactly ``yyyy-MM-dd`` that exists in the calendar, else NULL.

    The JSON reader's own date handling also takes '1990-2-3', '1990' or a day count,
    so dates are parsed as text and checked here.
    """
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_record(text: Column | str, schema: T.StructType) -> Column:
    """The JSON parse of ``text`` under ``schema``, for ``whole_record`` and ``misfits``; dates are still text."""
    return read_one(text, wire_schema(schema))


def is_scalar_only(field: T.StructField) -> bool:
    """Whether a text field takes nothing but a string or a number."""
    return bool(field.metadata.get(SCALAR_ONLY))


# Stands between the text fields of a record where they are looked through in one go.
_BETWEEN = "\x01"
# What the reader makes of a number with a fraction or exponent in a text field.
_REWRITTEN = rf"{_BETWEEN}-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?(?:{_BETWEEN}|$)"
_NESTED = rf"{_BETWEEN}[\[{{]"


def _texts(record: Column, schema: T.StructType, skip: frozenset = frozenset(), tag: str = "") -> list[Column]:
    """The text fields of a record at any depth, but for the top-level ones in ``skip``."""
    found = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            found += _texts(record[tag + f.name], f.dataType, tag=tag)
        elif isinstance(f.dataType, T.StringType) and f.name not in skip:
            found.append(record[tag + f.name])
    return found


def _joined(texts: list[Column]) -> Column:
    return F.concat_ws(_BETWEEN, F.lit(""), *texts)


def _finished(record: Column, schema: T.StructType, text: Column | str, doubles: Column | None = None) -> Column:
    """A parsed record with its dates checked and its number-or-text fields held to that.

    With ``doubles``, a parse of the same text without quotes around its fractional numbers,
    such numbers and the text of nested values come from there.
    """
    fields = []
    for f in schema.fields:
        value, source = record[f.name], None if doubles is None else doubles[f.name]
        if isinstance(f.dataType, T.DateType):
            value = strict_date(value)
        elif isinstance(f.dataType, T.DoubleType) and source is not None:
            value = source
        elif isinstance(f.dataType, T.StringType) and source is not None and not is_scalar_only(f):
            value = F.when(source.rlike(r"^[\[{]"), source).otherwise(value)
        elif isinstance(f.dataType, T.StructType) and source is not None:
            value = F.when(value.isNotNull(), _finished(value, f.dataType, text, source))
        elif is_scalar_only(f):
            kind = _with_kinds(text, T.StructType([f]), lambda r: r[f"s{f.name}"].rlike("^(?:s|n[-0-9])"))
            value = F.when(~value.rlike(r"^(?:[\[{]|true$|false$)") | kind, value)
        fields.append(value.alias(f.name))
    return F.struct(*fields)


def _tagged_schema(schema: T.StructType) -> T.StructType:
    """The schema under which ``tag_values`` text is read: every value is a string, names start with ``s``."""
    fields = [(f.name, _tagged_schema(f.dataType) if isinstance(f.dataType, T.StructType) else T.StringType()) for f in schema.fields]
    return T.StructType([T.StructField(f"s{name}", dtype) for name, dtype in fields])


def _with_kinds(text: Column | str, schema: T.StructType, body: Callable[[Column], Column]) -> Column:
    """``body`` of the record of tagged values, which is read once."""
    return F.transform(F.array(the_one(read_one(tag_values(text), _tagged_schema(schema)))), body)[0]


def whole_record(parsed: Column, text: Column | str, schema: T.StructType) -> Column:
    """The record of a parsed text, with checked dates; NULL when the text is not one complete JSON object.

    The reader rewrites numbers with a fraction in text fields (1e2 becomes 100.0). The few
    texts with a field that looks so are read again with such numbers in quotes.
    """
    first = the_one(parsed)
    again = F.array(the_one(read_one(quote_fractions(text), wire_schema(schema))))
    again = F.transform(again, lambda r: _finished(r, schema, text, first))[0]
    rewritten = _joined(_texts(first, schema)).rlike(_REWRITTEN)
    return F.when(holds_one(parsed, text) & first.isNotNull(), F.when(rewritten, again).otherwise(_finished(first, schema, text)))


def misfits(parsed: Column, text: Column | str, schema: T.StructType, skip: Iterable[str] = ()) -> Column:
    """Whether a field of a parsed object is present and not null but doesn't fit its type.

    Top-level fields in ``skip`` never count; ``parsed`` must have read them as text. Text
    fields that may hold an object or array, which the reader turned into text, are read
    again with their kinds.
    """
    skip, first = frozenset(skip), the_one(parsed)
    found = [parsed[FLAG].isNotNull()]
    for f in schema.fields:
        if isinstance(f.dataType, T.DateType) and f.name not in skip:
            found.append(first[f.name].isNotNull() & strict_date(first[f.name]).isNull())
    loose = [f for f in schema.fields if not is_scalar_only(f)]
    nested = _with_kinds(text, schema, lambda r: _joined(_texts(r, T.StructType(loose), skip, "s")).rlike(_NESTED))
    found.append(_joined(_texts(first, schema, skip)).rlike(_NESTED) & nested)
    scalar = [f.name for f in schema.fields if is_scalar_only(f) and f.name not in skip]
    if scalar:
        unfit = _with_kinds(text, schema, lambda r: _joined([r[f"s{n}"] for n in scalar]).rlike(rf"{_BETWEEN}(?:[\[{{]|n[tf])"))
        found.append(_joined([first[n] for n in scalar]).rlike(rf"{_BETWEEN}(?:[\[{{]|true|false)") & unfit)
    return F.coalesce(reduce(or_, found), F.lit(False))


def evaluate_once(df: DataFrame, columns: dict[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` plus ``columns``, each computed once per row whatever filters follow.

    The optimizer pushes a filter below the projection that computes the columns it
    reads, replacing each reference with the column's expression; a filter that reads
    ten fields of a parsed record would parse the text ten times. Columns computed by
    a generator (``inline`` of a one-row array, as a lateral view) stay one evaluation,
    since no filter moves below a generator's output.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*[F.col(k) for k in keep], F.inline(F.array(row)))


def parse_json_records(
    df: DataFrame, schema: T.StructType, text: str = "json_value", out: str = "data", keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the JSON text column ``text`` into a struct column ``out`` under ``schema``.

    The parse and the checks run in two projections so that the JSON text is read once
    per row; a text that is not one complete object gives a NULL record.
    """
    raw, carried = "__parsed", "__text"
    parsed = df.select(*[F.col(k) for k in keep], F.col(text).alias(carried), parse_record(text, schema).alias(raw))
    return parsed.select(*[F.col(k) for k in keep], whole_record(F.col(raw), F.col(carried), schema).alias(out))


def parse_user_json(
    df: DataFrame,
    text: str = "json_value",
    schema: T.StructType = USER_SCHEMA,
    keep: Sequence[str] = (),
    corrupt_col: str | None = None,
) -> DataFrame:
    """User records from decoded message text, as flat top-level columns of ``schema``.

    ``id`` takes a JSON integer in 32-bit range; ``date_of_birth`` a real calendar date
    written ``yyyy-MM-dd``; string fields a JSON string, or a number's or boolean's text, and
    keep an object or array as compact JSON text; struct fields must be JSON objects.
    Anything else in a field gives NULL there only. Of a repeated field the last value that fits counts.
    With ``corrupt_col``, a last column of that name holds the text of every message
    that is not one JSON object (NULL, empty and cut-off values included), whose row is
    otherwise all NULL.
    """
    if corrupt_col:
        marked = df.withColumn(corrupt_col, F.when(~is_json_object(F.col(text)), F.coalesce(F.col(text), F.lit(""))))
        keep = [*keep, corrupt_col]
        parsed = expand_struct(parse_json_records(marked, schema, text=text, keep=keep), "data", keep)
        return parsed.select(*[c for c in parsed.columns if c != corrupt_col], corrupt_col)
    return expand_struct(parse_json_records(df, schema, text=text, keep=keep), "data", keep)


def parse_user_json_full(df: DataFrame, text: str = "json_value", keep: Sequence[str] = ()) -> DataFrame:
    """User records as the record service writes them, keeping ``address.coordinates`` and ``subscription``."""
    return parse_user_json(df, text=text, schema=USER_SCHEMA_FULL, keep=keep)


def users_from_messages(messages: DataFrame, schema: T.StructType = USER_SCHEMA) -> DataFrame:
    """Decode and parse user topic messages into raw-table rows; key and metadata are dropped."""
    return parse_user_json(decode_value(messages), schema=schema)


def chart_schema(peak_as_text: bool = False) -> T.StructType:
    """The chart entry schema; with ``peak_as_text`` Peak is read as its JSON text instead of an integer."""
    if not peak_as_text:
        return CHART_SCHEMA
    return T.StructType(
        [T.StructField(f.name, T.StringType()) if f.name == "Peak" else f for f in CHART_SCHEMA.fields]
    )


def parse_chart_json(df: DataFrame, text: str = "json_value", peak_as_text: bool = False) -> DataFrame:
    """Chart entries from decoded chart messages: ``key`` then the 31 chart fields.

    Counts and positions take JSON integers (so '"7"' or '"3(x4)"' give NULL); the
    fields named 'Pos+', 'Pts+' and 'Artist and Title' come out as Pos_plus, Pts_plus and
    Artist_and_Title. With ``peak_as_text``, Peak keeps its JSON text: a string as
    written, a number as its digits.
    """
    parsed = parse_json_records(df, chart_schema(peak_as_text), text=text, keep=("key",))
    return expand_struct(parsed, "data", keep=("key",)).withColumnsRenamed(CHART_COLUMN_NAMES)


# Reference SQL (DuckDB) ------------------------------------------------------
# The same parsing rules written as SQL over the message tables, built from the
# schemas field by field; the tests compare the Spark parse with it.

_INT_RANGE = {T.IntegerType: (-(2**31), 2**31 - 1), T.LongType: (-(2**63), 2**63 - 1)}
_NUMBER = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"


def json_path(names: Sequence[str]) -> str:
    return "'$" + "".join(f'."{n}"' for n in names) + "'"


def sql_field(obj: str, names: Sequence[str], dtype: T.DataType, scalar_only: bool = False) -> str:
    """DuckDB expression for the field at ``names`` of JSON object ``obj``, by the parser's rules."""
    p = json_path(names)
    kind = f"json_type({obj}, {p})"
    text = f"json_extract_string({obj}, {p})"
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        lo, hi = _INT_RANGE[type(dtype)]
        target = "INTEGER" if isinstance(dtype, T.IntegerType) else "BIGINT"
        return (
            f"CASE WHEN {kind} IN ('UBIGINT', 'BIGINT') AND TRY_CAST({text} AS HUGEINT) BETWEEN {lo} AND {hi} "
            f"THEN CAST({text} AS {target}) END"
        )
    if isinstance(dtype, T.StringType):
        kept = f"{kind} IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')" if scalar_only else f"{kind} <> 'NULL'"
        return f"CASE WHEN {kept} THEN {text} END"
    if isinstance(dtype, T.DoubleType):
        return f"CASE WHEN {kind} IN {_NUMBER} THEN CAST({text} AS DOUBLE) END"
    if isinstance(dtype, T.DateType):
        return (
            f"CASE WHEN {kind} = 'VARCHAR' AND regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({text} AS DATE) END"
        )
    if isinstance(dtype, T.StructType):
        inner = ", ".join(f'"{f.name}" := {sql_field(obj, [*names, f.name], f.dataType)}' for f in dtype.fields)
        return f"CASE WHEN {kind} = 'OBJECT' THEN struct_pack({inner}) END"
    raise TypeError(f"no SQL rule for {dtype}")


def sql_objects(table: str, carried: Sequence[tuple[str, str]] = ()) -> str:
    """CTE text giving ``o``, each message value as a JSON object or NULL, with ``carried`` (expression, name) columns.

    Text that is not valid JSON becomes NULL before any JSON function sees it.
    """
    outer = "".join(f"{expr} AS {name}, " for expr, name in carried)
    names = "".join(f"{name}, " for _, name in carried)
    return (
        f"decoded AS (SELECT {outer}CASE WHEN json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS j "
        f"FROM {table}), "
        f"objects AS (SELECT {names}CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM decoded)"
    )


def sql_top_field(field: T.StructField) -> str:
    return sql_field("o", [field.name], field.dataType, is_scalar_only(field))


def sql_record_columns(schema: T.StructType, names: dict | None = None) -> str:
    names = names or {}
    return ", ".join(f'{sql_top_field(f)} AS "{names.get(f.name, f.name)}"' for f in schema.fields)


CHART_KEY = [("decode(key)", "key")]

PARSE_USER_JSON_SQL = f"WITH {sql_objects('user_messages')} SELECT {sql_record_columns(USER_SCHEMA)} FROM objects"

PARSE_USER_JSON_FULL_SQL = f"WITH {sql_objects('user_messages')} SELECT {sql_record_columns(USER_SCHEMA_FULL)} FROM objects"

PARSE_CHART_JSON_SQL = (
    f"WITH {sql_objects('chart_messages', CHART_KEY)} "
    f"SELECT key, {sql_record_columns(CHART_SCHEMA, CHART_COLUMN_NAMES)} FROM objects"
)

_PEAK_TEXT = (
    "CASE WHEN json_type(o, '$.\"Peak\"') IS NULL OR json_type(o, '$.\"Peak\"') = 'NULL' THEN NULL "
    "WHEN json_type(o, '$.\"Peak\"') IN ('OBJECT', 'ARRAY') THEN CAST(json_extract(o, '$.\"Peak\"') AS VARCHAR) "
    "ELSE json_extract_string(o, '$.\"Peak\"') END"
)

PARSE_CHART_PEAK_TEXT_SQL = (
    f"WITH {sql_objects('chart_messages', CHART_KEY)}, "
    f"peaks AS (SELECT key, {sql_field('o', ['Pos'], T.IntegerType())} AS Pos, {_PEAK_TEXT} AS peak_text FROM objects) "
    "SELECT key, Pos, regexp_extract(peak_text, '^[0-9]+') AS peak FROM peaks"
)

EXTRACT_LEADING_DIGITS_SQL = (
    f"WITH {sql_objects('chart_messages', CHART_KEY)}, "
    f"peaks AS (SELECT key, {sql_field('o', ['Pos'], T.IntegerType())} AS Pos, "
    f"{sql_field('o', ['Peak'], T.IntegerType())} AS Peak FROM objects) "
    "SELECT key, Pos, regexp_extract(CAST(Peak AS VARCHAR), '^[0-9]+') AS peak FROM peaks"
)


def chart_table_sql(peak_as_text: bool = False) -> str:
    """Rows of the raw chart table: parsed entries, title renamed, Peak cut to its leading digits."""
    names = dict(CHART_COLUMN_NAMES, **{"Artist and Title": "artist_and_title"})
    cols = []
    for f in CHART_SCHEMA.fields:
        if f.name == "Peak":
            peak = _PEAK_TEXT if peak_as_text else f"CAST({sql_field('o', ['Peak'], f.dataType)} AS VARCHAR)"
            cols.append(f"regexp_extract({peak}, '^[0-9]+') AS \"Peak\"")
        else:
            cols.append(f'{sql_top_field(f)} AS "{names.get(f.name, f.name)}"')
    return f"WITH {sql_objects('chart_messages', CHART_KEY)} SELECT key, {', '.join(cols)} FROM objects"


RAW_CHART_SQL = chart_table_sql(False)
RAW_CHART_PEAK_TEXT_SQL = chart_table_sql(True)
RENAMED_CHART_SQL = PARSE_CHART_JSON_SQL.replace('AS "Artist_and_Title"', 'AS "artist_and_title"')
