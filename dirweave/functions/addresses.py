"""Address line tests and parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dirweave.config import ADDRESS_LOOSE, ADDRESS_STRICT, DEFAULT_STATE
from dirweave.functions.text import _col, strip_chars, strip_ws

LOOSE = "(?U)" + ADDRESS_LOOSE
STRICT = "(?U)" + ADDRESS_STRICT


def looks_like_address(c: str | Column, state: str = DEFAULT_STATE) -> Column:
    """A line naming the state with ``, STATE`` or a comma plus a five-digit word."""
    t = _col(c)
    return t.contains(state) & (t.contains(f", {state}")
                                | (t.contains(",") & t.rlike(r"\b\d{5}\b")))


def is_strict_address(c: str | Column) -> Column:
    return _col(c).rlike(STRICT)


def _nz(c: Column) -> Column:
    return F.when(c != "", c)


def parse_address(c: str | Column, mode: str = "loose") -> dict[str, Column]:
    """Street, city, state and ZIP of an address line.

    ``loose`` matches the line's start and trims spaces and commas from street
    and city; ``strict`` needs the whole line to match; ``split`` takes the
    first and second-to-last comma-separated parts. No match gives nulls.
    """
    t = _col(c)
    if mode == "split":
        parts = F.transform(F.split(t, ","), lambda p: strip_ws(p))
        many = F.size(parts) >= 2
        return {
            "street": F.when(many, F.get(parts, 0)),
            "city": F.when(many, F.element_at(parts, -2)),
            "state": F.lit(None).cast("string"),
            "zip": F.lit(None).cast("string"),
        }
    if mode == "loose":
        pat, clean = LOOSE, (lambda g: strip_chars(g, " ,"))
    elif mode == "strict":
        pat, clean = STRICT, strip_ws
    else:
        raise ValueError(f"unknown address mode {mode!r}")
    ok = t.rlike(pat)
    return {
        "street": F.when(ok, clean(F.regexp_extract(t, pat, 1))),
        "city": F.when(ok, clean(F.regexp_extract(t, pat, 2))),
        "state": F.when(ok, F.lit(DEFAULT_STATE)),
        "zip": F.when(ok, _nz(F.regexp_extract(t, pat, 4))),
    }
