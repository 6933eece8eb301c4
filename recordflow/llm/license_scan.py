"""Finds license notices by ordered signature rules, as DataFrame expressions.

The rules are regular expressions with a keyword each. A rule is tried only on texts that
hold its keyword, and only texts that mention licensing at all get that far. Where found
places overlap, a place inside another one that comes from a rule at least as specific is
suppressed, so "GNU Lesser General Public License v2.1" is not also reported as the GPL.

Texts are compared as words: lower-case runs of ASCII letters, digits and other characters
outside ASCII, joined by single blanks.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.common import let, table
from recordflow.operators.records import evaluate_once

#: Phrases that always count, with their labels.
BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: License families: keyword, label, ways to write the name, and versions with a dot or none.
FAMILIES = [
    ("gnu", "gpl", ["gnu gpl", "gnu general public licen[sc]e"], ["1.0", "2.0", "3.0"]),
    ("gnu", "lgpl", ["gnu lgpl", "gnu (?:lesser|library) general public licen[sc]e"], ["2.0", "2.1", "3.0"]),
    ("gnu", "agpl", ["gnu agpl", "gnu affero general public licen[sc]e"], ["3.0"]),
    ("gnu", "gfdl", ["gnu fdl", "gnu free documentation licen[sc]e"], ["1.1", "1.2", "1.3"]),
    ("apache", "apache", ["apache licen[sc]e", "apache software licen[sc]e"], ["1.0", "1.1", "2.0"]),
    ("mozilla", "mpl", ["mozilla public licen[sc]e"], ["1.0", "1.1", "2.0"]),
    ("eclipse", "epl", ["eclipse public licen[sc]e"], ["1.0", "2.0"]),
    ("european", "eupl", ["european union public licen[sc]e"], ["1.0", "1.1", "1.2"]),
    ("boost", "bsl", ["boost software licen[sc]e"], ["1.0"]),
    ("artistic", "artistic", ["artistic licen[sc]e"], ["1.0", "2.0"]),
    ("academic", "afl", ["academic free licen[sc]e"], ["2.0", "2.1", "3.0"]),
    ("open", "osl", ["open software licen[sc]e"], ["2.0", "2.1", "3.0"]),
    ("common", "cddl", ["common development and distribution licen[sc]e"], ["1.0", "1.1"]),
    ("php", "php", ["php licen[sc]e"], ["3.0", "3.01"]),
    ("zope", "zpl", ["zope public licen[sc]e"], ["2.0", "2.1"]),
    ("sil", "ofl", ["sil open font licen[sc]e"], ["1.0", "1.1"]),
    ("open", "odbl", ["open database licen[sc]e", "open data commons open database licen[sc]e"], ["1.0"]),
]
#: Short names, which also stand in SPDX identifiers, by label: keyword and pattern. Some mean a license only
#: with a version, and "PHP 3.0" only as an identifier.
SHORT = {"gpl": (" gpl", "gpl"), "lgpl": (" lgpl", "lgpl"), "agpl": (" agpl", "agpl"), "gfdl": (" gfdl", "gfdl")}
SHORT |= {"cddl": (" cddl", "cddl"), "eupl": (" eupl", "eupl"), "odbl": (" odbl", "odbl")}
SHORT_WITH_VERSION = {x: (f" {x}", x) for x in ("apache", "mpl", "epl", "bsl", "artistic", "afl", "osl", "zpl", "ofl")}
SHORT_WITH_VERSION["php"] = ("spdx", "spdx license identifier php")
#: Creative Commons terms as written in short and in full.
CC_TERMS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(?:ative)?s",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
#: Licenses known by one name or sentence: keyword, label, pattern.
SINGLE = [
    ("mit", "mit", "(?:the )?mit licen[sc]e"),
    ("permission", "mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("permission", "isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("isc", "isc", "isc licen[sc]e"),
    ("bsd", "bsd", "bsd licen[sc]e"),
    ("bsd", "bsd-2-clause", "(?:bsd 2 clause|simplified bsd) licen[sc]e"),
    ("bsd", "bsd-3-clause", "(?:bsd 3 clause|(?:new|modified) bsd) licen[sc]e"),
    ("redistribution", "bsd", "redistribution and use in source and binary forms with or without modification"),
    ("zlib", "zlib", "zlib licen[sc]e"),
    ("unlicense", "unlicense", "the unlicense"),
    ("public", "public-domain", "(?:released into|dedicated to|in) the public domain"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("rights", "all-rights-reserved", "all rights reserved"),
    ("bsd", "bsd-2-clause", "bsd 2 clause"),
    ("bsd", "bsd-3-clause", "bsd 3 clause"),
    *[("spdx", label, f"spdx license identifier {label}") for label in ("mit", "isc", "zlib", "unlicense")],
    ("spdx", "spdx", "spdx license identifier \\S+"),
]

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Marks around a match; neither is part of a word.
OPEN, CLOSE = "\x01", "\x02"
#: A text without any of these holds no rule's words.
GATE = r"licen[sc]e|cc[^a-z0-9]|cc0|copyright|permission|redistribution|public[^a-z0-9]+domain|rights|gnu|spdx|creative"
GATE += r"|gpl|gfdl|cddl|eupl|odbl|bsd|(?:apache|[me]pl|bsl|artistic|afl|osl|zpl|ofl)[\x00-\x2F\x3A-\x60\x7B-\x7F]*(?:v|version)?[\x00-\x2F\x3A-\x60\x7B-\x7F]*[0-9]"


def rules() -> list[tuple[int, str, str, str, float]]:
    """All rules as (priority, keyword, label, pattern, confidence), the most specific first."""
    found = []
    for keyword, label, names, versions in FAMILIES:
        short = [x[label] for x in (SHORT, SHORT_WITH_VERSION) if label in x]
        for (keyword, name), version in product([*((keyword, name) for name in names), *short], versions):
            number = version.removesuffix(".0").replace(".", " ")
            written = f"{name}(?: ?v| version|,)* ?{number}(?: 0)?(?! [0-9])"
            found.append((keyword, f"{label}-{version}-or-later", f"{written} or (?:at your option )?(?:any )?(?:later|newer)(?: version)?", 1.0))
            found.append((keyword, f"{label}-{version}-only", f"{written} only", 1.0))
            found.append((keyword, f"{label}-{version}", written, 0.95))
    for (short, full), version in product(CC_TERMS.items(), CC_VERSIONS):
        label, number = f"cc-{short.replace(' ', '-')}-{version}", version.replace(".", " ")
        found.append(("cc", label, f"cc {short} {number}", 0.95))
        found.append(("creative", label, f"creative commons {full} {number}(?: international| unported| generic)?(?: public)?(?: licen[sc]e)?", 1.0))
    found += [("cc", f"cc-{short.replace(' ', '-')}", f"cc {short}", 0.7) for short in reversed(CC_TERMS)]
    found += [(keyword, label, name, 0.8) for keyword, label, names, _ in FAMILIES for name in names]
    found += [(keyword, label, name, 0.7) for label, (keyword, name) in SHORT.items()]
    found += [(keyword, label, pattern, 0.8) for keyword, label, pattern in SINGLE]
    return [(i, keyword, label, f"(?<= )(?:{pattern})(?= )", sure) for i, (keyword, label, pattern, sure) in enumerate(found)]


def _places(words: Column, pattern: Column) -> Column:
    """``first`` word of every match of ``pattern``, and the one after its ``last``, from 0.

    Matches are marked in the text and then found among its words, in one pass over each.
    """

    def located(marked: Column) -> Column:
        def numbers(found: Callable[[Column], Column]) -> Column:
            return F.filter(F.transform(marked, lambda w, i: F.when(found(w), i.cast("long"))), lambda i: i.isNotNull())

        starts, ends = numbers(lambda w: F.startswith(w, F.lit(OPEN))), numbers(lambda w: F.endswith(w, F.lit(CLOSE)))
        return F.zip_with(starts, ends, lambda a, b: F.struct((a - 1).alias("first"), b.alias("last")))

    none = F.array().cast("array<struct<first:bigint,last:bigint>>")
    some = lambda text: F.when(F.contains(text, F.lit(OPEN)), let(F.split(text, " "), located)).otherwise(none)
    return let(F.regexp_replace(words, pattern, F.lit(f"{OPEN}$0{CLOSE}")), some)


def _unsuppressed(notices: Column) -> Column:
    """The notices that lie in no other one of a more specific rule.

    Only neighbours by first word can overlap: so many on each side as never start within
    the length of the longest notice.
    """

    def compared(all_: Column) -> Column:
        longest = F.array_max(F.transform(all_, lambda d: d["last"] - d["first"]))

        def far_apart(n: int) -> Column:
            at = F.when(F.size(all_) > n, F.sequence(F.lit(0), F.size(all_) - n - 1))
            near = F.exists(at, lambda i: F.get(all_, i + n)["first"] - F.get(all_, i)["first"] <= longest)
            return F.when(~F.coalesce(near, F.lit(False)), n)

        def by_neighbours(reach: Column) -> Column:
            def inside(d: Column, e: Column) -> Column:
                return (e["priority"] < d["priority"]) & (e["first"] <= d["first"]) & (e["last"] >= d["last"])

            # Looked up one by one, since a slice would copy the whole array first.
            around = lambda i: F.sequence(F.greatest(i - reach, F.lit(0)), F.least(i + reach, F.size(all_) - 1))
            return F.filter(all_, lambda d, i: ~F.exists(around(i), lambda j: inside(d, F.get(all_, j))))

        return let(F.coalesce(*map(far_apart, (16, 64, 256, 1024)), F.size(all_)), by_neighbours)

    return let(F.array_sort(notices), compared)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``licenses``: word count, places of the base phrases, and the ``found`` notices.

    A notice has its rule's label and confidence, and the words from ``first`` to before
    ``last``. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n_words = F.size(F.array_remove(F.split(F.regexp_replace(text, "[A-Z]+", "x"), BETWEEN), "")).cast("long")
    plain = F.when(F.lower(text).rlike(GATE), F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, BETWEEN, " ")), F.lit(" ")))
    once = evaluate_once(docs, {"_n": n_words, "_plain": plain}, keep=docs.columns)

    table_ = ", ".join(f"({i}, '{k}', '{label}', r'{p}', {sure}D)" for i, k, label, p, sure in rules())
    struct = "array<struct<priority int, keyword string, label string, pattern string, sure double>>"
    known = F.expr(f"cast(array{table_.join('()')} AS {struct.replace(' int', ':int').replace(' string', ':string').replace(' double', ':double')})")

    def by_rule(r: Column) -> Column:
        return F.transform(_places(F.col("_plain"), r.pattern), lambda p: F.struct(p["first"], p["last"], r.priority, r.label, r.sure))

    applicable = F.filter(known, lambda r: F.contains(F.col("_plain"), r.keyword))
    notices = _unsuppressed(F.flatten(F.transform(applicable, by_rule)))
    notices = F.transform(notices, lambda d: F.struct(d["label"], d["sure"], d["first"], d["last"]))

    def phrase_places(phrase: str, label: str) -> Column:
        places = _places(F.col("_plain"), F.lit(f"(?<= ){phrase}(?= )"))
        return F.transform(places, lambda p: F.struct(F.lit(label).alias("label"), p["first"]))

    parts = [phrase_places(phrase, label) for phrase, label in BASE.items()]
    none = F.array().cast("array<struct<label:string,sure:double,first:bigint,last:bigint>>")
    base = F.when(F.col("_plain").isNotNull(), F.concat(*parts)).otherwise(F.array().cast("array<struct<label:string,first:bigint>>"))
    found = F.when(F.col("_plain").isNotNull(), notices).otherwise(none)
    seen = evaluate_once(once, {"_base": base, "_found": found}, keep=[*docs.columns, "_n"])
    return seen.select(*docs.columns, F.struct(F.col("_n").alias("n_words"), F.col("_base").alias("base"), F.col("_found").alias("found")).alias("licenses"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names, and how sure the surest rule is."""
    seen = scan_licenses(table(spark, tables_dir, "documents").select("doc_id", "text"))
    base, found = F.col("licenses.base"), F.col("licenses.found")
    labels = lambda a: F.array_join(F.array_sort(F.array_distinct(a)), ",")
    return seen.select(
        "doc_id",
        "licenses.n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["first"]).alias("first_word"),
        F.array_max(base["first"]).alias("last_word"),
        labels(base["label"]).alias("base_labels"),
        labels(F.concat(base["label"], found["label"])).alias("labels"),
        F.greatest(F.coalesce(F.array_max(found["sure"]), F.lit(0.0)), F.when(F.size(base) > 0, 0.7).otherwise(0.0)).alias("score"),
    )
