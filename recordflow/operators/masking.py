"""Stand-ins for personal data, so that the raw user table can be shared and still joined by ``uid``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.random import random_choice, random_digits
from recordflow.functions.text import derive_email, derive_username

# Syllables of invented names, so that a stand-in is hardly ever a real name.
_FIRST = (["Bri", "Cal", "Dro", "Fen", "Gla", "Hul", "Jor", "Kes", "Lom", "Mav", "Nir", "Pel"], ["dan", "fira", "gom", "lith", "mora", "nex", "pira", "rus", "sel", "tova", "vek", "zin"])
_LAST = (["Ar", "Bel", "Cor", "Dun", "Ester", "Fal", "Gor", "Hest", "Il", "Kar", "Lund", "Mor"], ["bramwick", "cotter", "dersby", "fennow", "gaskel", "holt", "jarvey", "lendt", "mondry", "pstone", "quist", "thorval"])


def _name(seed: int, user: Column, field: str, syllables: tuple[list[str], list[str]]) -> Column:
    return F.concat(*[random_choice(seed, user, f"{field}:{i}", s) for i, s in enumerate(syllables)])


def masked_users(users: DataFrame, seed: int) -> DataFrame:
    """``users`` with stand-ins for passwords, names, user names, e-mails, phone, insurance and card numbers.

    Stand-ins depend on ``seed`` and ``uid`` alone, so a user has the same ones everywhere;
    rows without ``uid`` share theirs. NULLs stay NULL, other columns stay as they are. Who
    doesn't know the seed can't get back from a stand-in to the ``uid``.

    Secrets take forms that no real one has: 64 hexadecimal digits as a password, phone
    numbers with country code 0, insurance numbers of the area 000, which is never
    issued, and cards of 20 digits.
    """
    secret = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.concat(F.lit("u"), "uid"), F.lit("none"))), 256)
    # The draws go by 60 bits of that digest.
    user = F.conv(F.substring(secret, 1, 15), 16, 10).cast("long")
    first, last = _name(seed, user, "first_name", _FIRST), _name(seed, user, "last_name", _LAST)
    username = derive_username(first, last)
    stand_ins = {
        "password": F.sha2(F.concat(secret, F.lit(":password")), 256),
        "first_name": first,
        "last_name": last,
        "username": username,
        "email": derive_email(username),
        "phone_number": F.concat(F.lit("+0-"), random_digits(seed, user, "phone_number", 10)),
        "social_insurance_number": F.concat(F.lit("000"), random_digits(seed, user, "social_insurance_number", 6)),
    }
    masked = {c: F.when(F.col(c).isNotNull(), value) for c, value in stand_ins.items()}
    card = F.when(F.col("credit_card.cc_number").isNotNull(), F.concat(F.lit("00"), random_digits(seed, user, "cc_number", 18)))
    masked["credit_card"] = F.when(F.col("credit_card").isNotNull(), F.col("credit_card").withField("cc_number", card))
    return users.select(*[masked[c].alias(c) if c in masked else F.col(c) for c in users.columns])
