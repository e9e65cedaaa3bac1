"""Phone number expressions: normalisation and extraction from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dirweave.config import PHONE_PATTERN
from dirweave.functions.text import _col, is_blank, strip_ws


def phone_digits(c: str | Column) -> Column:
    """Digits of the value; eleven digits starting with 1 lose the country code."""
    d = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)


def format_phone(c: str | Column) -> Column:
    """``(AAA) BBB-CCCC`` when the value holds ten digits (or 1 + ten), else null."""
    d = phone_digits(c)
    return F.when(F.length(d) == 10, F.concat(
        F.lit("("), F.substring(d, 1, 3), F.lit(") "), F.substring(d, 4, 3), F.lit("-"),
        F.substring(d, 7, 4)))


def normalize_phone(c: str | Column, keep_invalid: bool = False) -> Column:
    """Formatted phone; blanks give null, other values null or their trimmed text."""
    blank = is_blank(c, nan_aware=True)
    formatted = format_phone(c)
    if keep_invalid:
        formatted = F.coalesce(formatted, strip_ws(c))
    return F.when(~blank, formatted)


def text_phones(text: str | Column, bounded: bool = False) -> Column:
    """Distinct formatted phones found in ``text``, in order of first appearance.

    The unbounded form takes every leftmost match, so a 16-digit number yields
    a phone from its first ten digits. The bounded form only accepts matches
    that touch no other digit.
    """
    pattern = PHONE_PATTERN
    if bounded:
        pattern = r"(?<!\d)(?:" + PHONE_PATTERN + r")(?!\d)"
    matches = F.regexp_extract_all(_col(text), F.lit(pattern), 0)
    formatted = F.transform(matches, lambda m: format_phone(m))
    return F.coalesce(F.array_distinct(F.filter(formatted, lambda p: p.isNotNull())),
                      F.array().cast("array<string>"))


def first_text_phone_raw(text: str | Column) -> Column:
    """The first phone-shaped run in ``text`` as it is written, or null."""
    return F.regexp_extract(_col(text), PHONE_PATTERN, 0)
