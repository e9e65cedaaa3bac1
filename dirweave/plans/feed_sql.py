"""Reference SQL (DuckDB dialect) for the open-data feed jobs, used to check them.

Keys are lower-cased; when two keys become equal the later one wins; each
field takes its first non-blank alias, trimmed; the address may come from a
nested location object.
"""

from __future__ import annotations

from dirweave.config import DEFAULT_STATE, FEED_ALIASES, NAN_AWARE_COLUMNS
from dirweave.plans.listing_sql import blank, canonical, fmt_phone, key, trim


def _entries(src: str, json_col: str) -> str:
    return (f"SELECT rec_id, i, lower(k) AS lk, json_extract_string({json_col}, '$.\"' || k || '\"') AS v "
            f"FROM (SELECT rec_id, {json_col}, unnest(json_keys({json_col})) AS k, "
            f"generate_subscripts(json_keys({json_col}), 1) AS i FROM {src})")


def _aliases(nested: bool) -> list[str]:
    names = set()
    for field, (aliases, loc_key) in FEED_ALIASES.items():
        if nested and loc_key:
            names.add(loc_key)
        if not nested:
            names.update(aliases)
    return sorted(names)


def _wide(entries: str, nested: bool) -> str:
    """One row per record with the last value of each alias key as a column."""
    prefix = "l_" if nested else "t_"
    cols = ", ".join(f"arg_max(v, i) FILTER (WHERE lk = '{a}') AS {prefix}{a}" for a in _aliases(nested))
    return f"(SELECT rec_id, {cols} FROM ({entries}) GROUP BY rec_id)"


def _fields() -> str:
    out = []
    for field, (names, nested) in FEED_ALIASES.items():
        nan = field in NAN_AWARE_COLUMNS
        opts = [f"CASE WHEN {blank('t_' + n, nan)} THEN NULL ELSE {trim('t_' + n)} END" for n in names]
        if nested:
            v = "l_" + nested
            opts.append(f"CASE WHEN {blank(v, nan)} THEN NULL ELSE {trim(v)} END")
        if field == "state":
            opts.append(f"'{DEFAULT_STATE}'")
        out.append(f"coalesce({', '.join(opts)}) AS {field}")
    return ", ".join(out)


_OBJ = ("(SELECT rec_id, received_at, payload FROM feed_records "
        "WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')")
_LOC = (f"(SELECT rec_id, arg_max(v, i) AS loc FROM ({_entries(_OBJ, 'payload')}) "
        f"WHERE lk = 'location' GROUP BY rec_id HAVING json_valid(arg_max(v, i)) "
        f"AND json_type(arg_max(v, i)) = 'OBJECT')")

PARSE_FEED_RECORDS_SQL = (
    f"SELECT r.rec_id, {_fields()}, r.received_at FROM {_OBJ} r "
    f"LEFT JOIN {_wide(_entries(_OBJ, 'payload'), False)} t USING (rec_id) "
    f"LEFT JOIN {_wide(_entries(_LOC, 'loc'), True)} l USING (rec_id) "
    f"UNION ALL SELECT rec_id, NULL, NULL, NULL, '{DEFAULT_STATE}', NULL, NULL, NULL, received_at "
    f"FROM feed_records WHERE NOT coalesce(json_valid(payload) AND json_type(payload) = 'OBJECT', false)")

_VALID = (f"(SELECT * FROM ({PARSE_FEED_RECORDS_SQL}) p WHERE p.rec_id IN (SELECT rec_id FROM {_OBJ}) "
          f"AND name IS NOT NULL AND (street IS NOT NULL OR city IS NOT NULL))")
_FIRST = (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key('name')}, {key('street')} "
          f"ORDER BY rec_id) AS rn FROM {_VALID}) WHERE rn = 1)")

INGEST_OPEN_DATA_SQL = (f"SELECT rec_id, name, street, city, state, zip, phone, website, "
                        f"'open data feed' AS source FROM {_FIRST}")

FEED_DIRECTORY_SQL = (f"SELECT rec_id, name, street, city, state, zip, {fmt_phone('phone')} AS phone, "
                      f"{canonical('website')} AS website FROM {_FIRST}")
