"""Text functions of the record generator and the chart ingest, as JVM-side Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A boundary in front of every letter that follows a character that is not a letter.
_WORD_START = r"(?<=[^\p{L}])(?=\p{L})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_leading_digits(c: Column | str) -> Column:
    """The run of ASCII digits at the start of ``c``'s text.

    Integers are turned into their decimal text first, so 12 gives '12' and -4 gives ''.
    Text without leading digits gives '' and NULL stays NULL.
    """
    return F.regexp_extract(_col(c).cast("string"), r"^([0-9]+)", 1)


def title_case(c: Column | str) -> Column:
    """Capitalize every letter that starts the text or follows a non-letter; lower-case the rest.

    This is the rule of Python's ``str.title``, which differs from ``initcap`` on the
    whole text: it gives 'Film/Video' and "Children'S". The text is split in front of
    each such letter, so every piece is one word for ``initcap``, which gives its first
    letter the title-case form ('ß' becomes 'Ss', 'ǆ' becomes 'ǅ') and lower-cases the
    rest; the pieces are joined again. Applying it twice gives the same text.
    """
    return F.array_join(F.transform(F.split(_col(c), _WORD_START), F.initcap), "")


def derive_username(first_name: Column | str, last_name: Column | str) -> Column:
    """First name as written, a dot, and the last name in lower case; NULL if either is NULL."""
    return F.concat(_col(first_name), F.lit("."), F.lower(_col(last_name)))


def derive_email(username: Column | str) -> Column:
    """The user name at the generator's mail domain."""
    return F.concat(_col(username), F.lit("@email.com"))
