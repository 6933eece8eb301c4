"""Validating messages on ingest: which ones would lose data when parsed, and why.

A message is bad with reason

* ``empty`` when its value is NULL or empty,
* ``not_object`` when the value is not one complete JSON object,
* ``bad_field`` when a field of the schema, matched by exact name, is present and not
  null but does not fit the type the parser gives it.

The parse that lands the good messages also tells the bad ones, so a message is read once
unless a field of it is in doubt.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.json import holds_one, the_one
from recordflow.operators.records import (
    evaluate_once,
    is_scalar_only,
    json_path,
    misfits,
    parse_record,
    sql_field,
    sql_objects,
    whole_record,
)
from recordflow.schemas import CHART_SCHEMA, USER_SCHEMA

REASONS = ("empty", "not_object", "bad_field")


def classify_messages(
    df: DataFrame,
    schema: T.StructType = USER_SCHEMA,
    text: str = "json_value",
    skip: Iterable[str] = (),
    keep: Iterable[str] = (),
) -> DataFrame:
    """Add ``data`` (the typed record) and ``reason`` (NULL for a good message) to decoded messages.

    ``skip`` names top-level fields whose mixed forms are expected and never make a
    message bad. Columns in ``keep`` are carried through with ``text``.
    """
    keep, skip, t = list(keep), list(skip), F.col(text)
    mixed = T.StructType([f for f in schema.fields if f.name in skip])
    # Mixed fields are read as text here, so that none of their forms counts as a failure, and apart for the data.
    loose = T.StructType([T.StructField(f.name, T.StringType()) if f.name in skip else f for f in schema.fields])
    parses = {"__parsed": parse_record(t, loose)} | ({"__mixed": parse_record(t, mixed)} if skip else {})
    staged = evaluate_once(df, parses, keep=[*keep, text])
    parsed = F.col("__parsed")
    record = whole_record(parsed, t, loose)
    if skip:
        apart = whole_record(F.col("__mixed"), t, mixed)
        fields = [(apart if f.name in skip else record)[f.name].alias(f.name) for f in schema.fields]
        record = F.when(holds_one(parsed, t), F.struct(*fields))
    reason = (
        F.when(t.isNull() | (F.length(t) == 0), F.lit("empty"))
        .when(~holds_one(parsed, t) | the_one(parsed).isNull(), F.lit("not_object"))
        .when(misfits(parsed, t, loose, skip), F.lit("bad_field"))
    )
    return staged.select(*[F.col(k) for k in keep], t, record.alias("data"), reason.alias("reason"))


# Reference SQL (DuckDB) of the same rules -------------------------------------


def _sql_bad(obj: str, schema: T.StructType, prefix: tuple[str, ...], skip: frozenset) -> str:
    checks = []
    for f in schema.fields:
        names = prefix + (f.name,)
        if names in skip:
            continue
        kind = f"json_type({obj}, {json_path(names)})"
        present = f"coalesce({kind}, 'NULL') <> 'NULL'"
        if isinstance(f.dataType, T.StructType):
            inner = _sql_bad(obj, f.dataType, names, skip)
            checks.append(f"({present} AND ({kind} <> 'OBJECT' OR ({inner})))")
        elif isinstance(f.dataType, T.StringType):
            unfit = "'OBJECT', 'ARRAY', 'BOOLEAN'" if is_scalar_only(f) else "'OBJECT', 'ARRAY'"
            checks.append(f"({present} AND {kind} IN ({unfit}))")
        else:
            checks.append(f"({present} AND ({sql_field(obj, list(names), f.dataType)}) IS NULL)")
    return " OR ".join(checks) if checks else "FALSE"


def quarantine_sql(table: str, schema: T.StructType, skip: Iterable[str] = (), key: bool = False) -> str:
    """DuckDB query of the bad messages of ``table``: one row per (partition, offset) with its reason."""
    carried = [('"partition"', '"partition"'), ('"offset"', '"offset"'), ("decode(value)", "json_value")]
    if key:
        carried.append(("decode(key)", "key"))
    skip_paths = frozenset((s,) for s in skip)
    key_col = ", key" if key else ""
    return (
        f"WITH {sql_objects(table, carried)}, "
        "reasons AS (SELECT \"partition\", \"offset\", json_value" + key_col + ", CASE "
        "WHEN json_value IS NULL OR json_value = '' THEN 'empty' "
        "WHEN o IS NULL THEN 'not_object' "
        f"WHEN {_sql_bad('o', schema, (), skip_paths)} THEN 'bad_field' END AS reason FROM objects) "
        "SELECT DISTINCT ON (\"partition\", \"offset\") \"partition\", \"offset\", reason" + key_col + ", json_value "
        "FROM reasons WHERE reason IS NOT NULL"
    )


QUARANTINE_USER_MESSAGES_SQL = quarantine_sql("user_messages", USER_SCHEMA)

QUARANTINE_CHART_MESSAGES_SQL = quarantine_sql("chart_messages", CHART_SCHEMA, skip=("Peak",), key=True)
