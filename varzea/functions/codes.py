"""Cleaning of codes, numbers, dates and month keys landed as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from varzea.profile import MONTH_ABBREVIATIONS

# White space removed around landed values: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\v"

DIGITS = "0123456789"
# Characters of a plain decimal number: digits, sign, point and exponent.
NUMBER_CHARS = DIGITS + "+-.eE"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Value without leading and trailing white space (tabs included)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed value, with the empty string turned into null."""
    t = trimmed(c)
    return F.when(t != "", t)


def facility_id(c: Column | str, width: int = 7) -> Column:
    """Trimmed facility id, left-padded with zeros when shorter than ``width``.

    Longer ids are kept whole (``lpad`` alone would cut them).
    """
    t = trimmed(c)
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def code_upper(c: Column | str) -> Column:
    """Trimmed, upper-cased code; null stays null."""
    return F.upper(trimmed(c))


def parent_code(c: Column | str, length: int = 2) -> Column:
    """Leading part of a hierarchical code (state code of a municipality)."""
    return F.substring(_col(c), 1, length)


def only_chars(c: Column, chars: str) -> Column:
    """Whether every character of ``c`` is in ``chars`` (a character map, no regex)."""
    return F.translate(c, chars, "") == ""


def to_number(c: Column | str, default: float = 0.0) -> Column:
    """Trimmed text read as a double; blank, null or unreadable gives ``default``.

    Only plain decimal notation is read ('12.0', '-1', '1e2'); words such as
    'NaN' or 'Infinity' and type suffixes ('1d') count as unreadable.
    """
    t = trimmed(c)
    return F.coalesce(F.when(only_chars(t, NUMBER_CHARS), t.try_cast("double")), F.lit(default))


def compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; anything else (padded, 7 digits, impossible
    day) gives null."""
    v = _col(c)
    return F.when((F.length(v) == 8) & only_chars(v, DIGITS), F.try_to_date(v, "yyyyMMdd"))


def month_key(date: Column | str) -> Column:
    """``YYYY-MM`` key of a date."""
    return F.date_format(_col(date), "yyyy-MM")


def month_key_from_compact(c: Column | str) -> Column:
    """``YYYY-MM`` from the first six characters of trimmed ``YYYYMM...`` text,
    null unless they are six digits with a month from 01 to 12."""
    t = F.substring(trimmed(c), 1, 6)
    month = F.substring(t, 5, 2)
    ok = (F.length(t) == 6) & only_chars(t, DIGITS) & (month >= "01") & (month <= "12")
    return F.when(ok, F.concat(F.substring(t, 1, 4), F.lit("-"), month))


def month_of_key(key: Column | str) -> Column:
    """Month number (1-12) of a ``YYYY-MM`` key; null if unreadable."""
    return F.substring(_col(key), 6, 2).try_cast("int")


def month_index(key: Column | str) -> Column:
    """Months since year 0 of a ``YYYY-MM`` key, so consecutive months differ by 1."""
    k = _col(key)
    return F.substring(k, 1, 4).try_cast("int") * 12 + F.substring(k, 6, 2).try_cast("int") - 1


def month_from_index(idx: Column | str) -> Column:
    """``YYYY-MM`` key of a month index (inverse of :func:`month_index`)."""
    i = _col(idx)
    return F.format_string("%04d-%02d", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))


def month_start(key: Column | str) -> Column:
    """First day of a ``YYYY-MM`` key as a date."""
    return F.try_to_date(F.concat(_col(key), F.lit("-01")), "yyyy-MM-dd")


def period_label(key: Column | str, names: tuple[str, ...] = MONTH_ABBREVIATIONS) -> Column:
    """``2025-02`` → ``Fev / 2025``; null unless the key is ``YYYY-MM`` with a
    month from 01 to 12."""
    k = _col(key)
    ok = k.rlike("^[0-9]{4}-(0[1-9]|1[0-2])$")
    month = F.substring(k, 6, 2).try_cast("int")
    name = F.element_at(F.array(*[F.lit(n) for n in names]), month)
    return F.when(ok, F.concat(name, F.lit(" / "), F.substring(k, 1, 4)))
