"""Parsers from delivered CSV text to log types.

Delivered files are hand-made in many plants, so every parser is total: text
that does not fit the type gives NULL and never fails the job, under ANSI mode
or not. Numbers must be plain ASCII decimals or scientific notation; Java's
extra spellings (``1d``, ``Infinity``, hex) are refused on purpose.
"""

from __future__ import annotations

import datetime as _dt
import re
import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific number in ASCII digits.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# year-month-day with one- or two-digit month and day, optionally a time after one space.
DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"
# An argument date: strict ISO year-month-day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Accepted spellings of the maintenance flag, compared in lower case.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

WHITE_SPACE = " \t\n\x0b\f\r"

# The shifts of a production day, as the clean log spells them.
SHIFTS = ["Matin", "Apr\u00e8s-midi", "Nuit"]

# Accents that follow their letter as characters of their own.
COMBINING_ACCENTS = r"[\u0300-\u034E\u0350-\u036F]"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blank(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks), not only spaces."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: str | Column) -> Column:
    """True for NULL, empty or all-white-space text."""
    c = _col(c)
    return c.isNull() | (strip_blank(c) == F.lit(""))


def parse_int_text(c: str | Column) -> Column:
    """Integer from text: a decimal or scientific number truncated toward zero.

    NULL for anything else and for values outside the 32-bit range.
    """
    t = strip_blank(c)
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    truncated = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    return F.when((d >= F.lit(float(INT_MIN))) & (d < F.lit(float(INT_MAX) + 1.0)), truncated.try_cast("int"))


def parse_double_text(c: str | Column) -> Column:
    """Double from text: a decimal or scientific number, or NaN in any case; else NULL."""
    t = strip_blank(c)
    return (
        F.when(F.lower(t) == F.lit("nan"), F.lit(float("nan")))
        .when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    )


def parse_date_text(c: str | Column) -> Column:
    """Date from ``yyyy-M-d`` text, optionally followed by a time; impossible days give NULL."""
    t = strip_blank(c)
    return F.when(t.rlike(DATE_PATTERN), F.substring_index(t, " ", 1).try_cast("date"))


def parse_bool_text(c: str | Column) -> Column:
    """Boolean from true/false, t/f, yes/no, y/n or 1/0 in any case; else NULL."""
    t = F.lower(strip_blank(c))
    return F.when(t.isin(TRUE_WORDS), F.lit(True)).when(t.isin(FALSE_WORDS), F.lit(False))


def parse_iso_date_arg(c: str | Column) -> Column:
    """Date from strict ``YYYY-MM-DD`` text naming a real day; else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def to_date_bound(value) -> _dt.date | None:
    """Validate a search bound on the driver before any job starts.

    ``None`` and the empty string mean "no bound". A ``datetime.date`` is used
    as is; text must be strict ISO ``YYYY-MM-DD`` naming a real day. Anything
    else raises ValueError.
    """
    if value is None or value == "":
        return None
    if isinstance(value, _dt.datetime):
        raise ValueError(f"date bound must be a day, not a timestamp: {value!r}")
    if isinstance(value, _dt.date):
        return value
    if isinstance(value, str):
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            try:
                return _dt.date.fromisoformat(value)
            except ValueError:
                pass
    raise ValueError(f"date bound is not an ISO date (YYYY-MM-DD): {value!r}")


def unify_machine(c: str | Column) -> Column:
    """Machine id without surrounding white space and with a-z upper-cased; NULL if nothing is left."""
    t = F.translate(strip_blank(c), string.ascii_lowercase, string.ascii_uppercase)
    return F.when(t != F.lit(""), t)


def _accented_letters() -> tuple[str, str]:
    """Every character that is an ASCII letter with accents, and those letters in the same order."""
    split = {chr(k): unicodedata.normalize("NFD", chr(k)) for k in range(0x80, 0x2200)}
    found = {c: d[0] for c, d in split.items() if d[0] in string.ascii_letters and len(d) > 1}
    return "".join(found), "".join(found.values())


ACCENTED, PLAIN = _accented_letters()


def without_accents(c: str | Column) -> Column:
    """Text whose accented Latin letters are plain ones, however the accents are written; all else stays."""
    return F.regexp_replace(F.translate(_col(c), ACCENTED, PLAIN), COMBINING_ACCENTS, "")


def unify_shift(c: str | Column) -> Column:
    """The shift that the text names when case, accents and surrounding white space are ignored; else NULL."""
    # Only A-Z are lower-cased: other characters may have an ASCII letter as their lower case.
    t = F.translate(without_accents(strip_blank(c)), string.ascii_uppercase, string.ascii_lowercase)
    plain = {name: unicodedata.normalize("NFD", name).encode("ascii", "ignore").decode().lower() for name in SHIFTS}
    return F.coalesce(*(F.when(t == F.lit(text), F.lit(name)) for name, text in plain.items()))
