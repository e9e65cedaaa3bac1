"""URL expressions: canonical form, parts and host classification.

URLs are split with regular expressions rather than ``parse_url``, which
gives null for URLs with spaces and no host for hosts with underscores.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dirweave.functions.text import _col, is_blank, strip_ws

_SPLIT = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)"


def with_scheme(c: str | Column) -> Column:
    """Trimmed URL with ``https://`` prefixed unless it starts with http:// or https://."""
    s = strip_ws(c)
    return F.when(s.startswith("http://") | s.startswith("https://"), s).otherwise(
        F.concat(F.lit("https://"), s))


def canonical_url(c: str | Column, strip_slash: bool = True) -> Column:
    """Scheme, authority and path of a website; null when blank.

    Query, fragment and ``;`` parameters of the last path segment are dropped.
    With ``strip_slash`` one trailing slash goes too, unless the path is ``/``.
    """
    s = with_scheme(c)
    scheme = F.regexp_extract(s, _SPLIT, 1)
    authority = F.regexp_extract(s, _SPLIT, 2)
    path = F.regexp_replace(F.regexp_extract(s, _SPLIT, 3), r";[^/]*$", "")
    if strip_slash:
        path = F.when((path != "/") & path.endswith("/"),
                      F.regexp_replace(path, "/$", "")).otherwise(path)
    out = F.concat(scheme, F.lit("://"), authority, path)
    return F.when(~is_blank(c, nan_aware=True), out)


def lower_site(c: str | Column) -> Column:
    """Trimmed website with scheme and host in lower case; path and query keep theirs."""
    s = strip_ws(c)
    head = F.regexp_extract(s, r"^((?:[A-Za-z][A-Za-z0-9+.\-]*://)?[^/?#]*)", 1)
    return F.concat(F.lower(head), F.substring(s, F.length(head) + 1, F.length(s)))


def url_authority(c: str | Column) -> Column:
    """Text between ``//`` and the next ``/``, ``?``, ``#`` or the end; null without ``//``."""
    a = F.regexp_extract(_col(c), r"//([^/?#]*)", 1)
    return F.when(_col(c).contains("//"), a)


def url_host(c: str | Column) -> Column:
    """Lower-cased authority (port kept)."""
    return F.lower(url_authority(c))


def url_origin(c: str | Column) -> Column:
    """``scheme://authority`` in the URL's own case."""
    return F.regexp_extract(_col(c), r"^([^:/?#]*://[^/?#]*)", 1)


def bare_domain(host: str | Column) -> Column:
    """Host without one leading ``www.``."""
    return F.regexp_replace(_col(host), r"^www\.", "")


def contains_any(c: str | Column, needles: Iterable[str]) -> Column:
    """True when the value contains any needle as a substring."""
    col = _col(c)
    cond = F.lit(False)
    for n in needles:
        cond = cond | col.contains(n)
    return cond


def host_matches(host: str | Column, entries: Iterable[str], mode: str = "substring") -> Column:
    """Whether ``host`` matches any list entry.

    ``substring``: the entry occurs anywhere in the host, so ``x.com`` matches
    ``phoenix.com``. ``suffix``: the host equals the entry or ends with
    ``.entry``; an entry ending in a dot (``menus.``) must start the host or a
    label of it.
    """
    h = _col(host)
    if mode == "substring":
        return contains_any(h, entries)
    if mode != "suffix":
        raise ValueError(f"unknown match mode {mode!r}")
    cond = F.lit(False)
    for e in entries:
        if e.endswith("."):
            cond = cond | h.startswith(e) | h.contains("." + e)
        else:
            cond = cond | (h == e) | h.endswith("." + e)
    return cond


def resolve_host(ref: str | Column, base_host: str | Column) -> Column:
    """Host of ``ref`` resolved against a page whose host is ``base_host``.

    Absolute and protocol-relative references carry their own authority;
    references with another scheme (``tel:``, ``mailto:``) have none; all
    others resolve to the page's host.
    """
    r = strip_ws(ref)
    own = F.lower(F.regexp_extract(r, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)", 1))
    has_authority = r.rlike(r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//")
    other_scheme = r.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:")
    return (F.when(has_authority, own)
            .when(other_scheme, F.lit(None).cast("string"))
            .otherwise(_col(base_host) if not isinstance(base_host, str) else F.col(base_host)))
