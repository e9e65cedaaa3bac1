"""Column expressions for blanks, trimming and identity keys.

Spark's ``trim`` removes only spaces and Java's ``\\s`` is ASCII, so the
whitespace class is spelt out: ASCII whitespace, every Unicode separator
(no-break space included), NEL and the information separators that Python's
``str.strip`` also removes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirweave.config import NAN_AWARE_COLUMNS

WS_CLASS = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"
_TRIM_RE = rf"^{WS_CLASS}+|{WS_CLASS}+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove Unicode whitespace from both ends."""
    return F.regexp_replace(_col(c), _TRIM_RE, "")


def strip_chars(c: str | Column, chars: str) -> Column:
    """Remove any of ``chars`` from both ends, like Python's ``str.strip(chars)``."""
    cls = "[" + "".join("\\" + ch for ch in chars) + "]"
    return F.regexp_replace(_col(c), f"^{cls}+|{cls}+$", "")


def is_blank(c: str | Column, nan_aware: bool = False) -> Column:
    """True when the value is null, empty after trimming, or (optionally) nan/none."""
    s = strip_ws(c)
    cond = _col(c).isNull() | (s == "")
    if nan_aware:
        cond = cond | F.lower(s).isin("nan", "none")
    return cond


def blank_to_null(c: str | Column, nan_aware: bool = False) -> Column:
    """Null for blank values, the untouched value otherwise."""
    return F.when(~is_blank(c, nan_aware), _col(c))


def clean_value(c: str | Column, nan_aware: bool = False) -> Column:
    """Trimmed value, or null when blank."""
    s = strip_ws(c)
    return F.when(~is_blank(c, nan_aware), s)


def clean_blanks(df: DataFrame, cols: Iterable[str],
                 nan_aware: Iterable[str] = NAN_AWARE_COLUMNS) -> DataFrame:
    """Replace blank-like values by null in ``cols``; other values stay exactly as they are."""
    nan_cols = set(nan_aware)
    cols = [c for c in cols if c in df.columns]
    return df.withColumns({c: blank_to_null(c, c in nan_cols) for c in cols})


def key_part(c: str | Column) -> Column:
    """One part of an identity key: trimmed, lower-cased, null as the empty string."""
    return F.lower(F.coalesce(strip_ws(c), F.lit("")))


def with_entity_key(df: DataFrame, cols: Iterable[str] = ("name", "street", "city"),
                    prefix: str = "key_") -> DataFrame:
    """Add ``key_<col>`` columns holding the normalised identity key."""
    return df.withColumns({f"{prefix}{c}": key_part(c) for c in cols})
