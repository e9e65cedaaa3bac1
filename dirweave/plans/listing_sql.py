"""Reference SQL (DuckDB dialect) for the listing jobs, used to check them.

Each constant states what one job returns, over the stored tables registered
as views under their own names. The fragments spell out the same rules as
the column functions: Unicode whitespace trimming, blank handling, phone
formatting and the canonical URL form.
"""

from __future__ import annotations

from dirweave.config import BANNED_CRAWL, BANNED_SEARCH, CONTACT_PATHS_URL_FIRST, DIRECTORY_HOSTS, SOCIAL_HOSTS

WS = r"[\s\x{0B}\pZ\x{85}\x{1C}-\x{1F}]"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def blank(x: str, nan: bool = False) -> str:
    cond = f"({x} IS NULL OR {trim(x)} = ''"
    if nan:
        cond += f" OR lower({trim(x)}) IN ('nan', 'none')"
    return cond + ")"


def clean(x: str, nan: bool = False) -> str:
    return f"CASE WHEN {blank(x, nan)} THEN NULL ELSE {x} END"


def key(x: str) -> str:
    return f"lower(coalesce({trim(x)}, ''))"


def digits(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({d}) = 11 AND {d} LIKE '1%' THEN substr({d}, 2) ELSE {d} END)"


def fmt_phone(x: str) -> str:
    d = digits(x)
    return (f"(CASE WHEN length({d}) = 10 THEN '(' || substr({d}, 1, 3) || ') ' || "
            f"substr({d}, 4, 3) || '-' || substr({d}, 7, 4) END)")


def canonical(x: str, strip_slash: bool = True) -> str:
    t = trim(x)
    s = f"(CASE WHEN starts_with({t}, 'http://') OR starts_with({t}, 'https://') THEN {t} ELSE 'https://' || {t} END)"
    scheme = f"(CASE WHEN starts_with({s}, 'http://') THEN 'http' ELSE 'https' END)"
    rest = f"substr({s}, length({scheme}) + 4)"
    auth = f"regexp_extract({rest}, '^[^/?#]*')"
    path = f"regexp_replace(regexp_extract({rest}, '^[^/?#]*([^?#]*)', 1), ';[^/]*$', '')"
    if strip_slash:
        path = (f"(CASE WHEN {path} <> '/' AND ends_with({path}, '/') "
                f"THEN substr({path}, 1, length({path}) - 1) ELSE {path} END)")
    return f"(CASE WHEN {blank(x, True)} THEN NULL ELSE {scheme} || '://' || {auth} || {path} END)"


def authority(url: str) -> str:
    return f"(CASE WHEN contains({url}, '//') THEN regexp_extract({url}, '//([^/?#]*)', 1) END)"


def origin(url: str) -> str:
    return f"regexp_extract({url}, '^([^:/?#]*://[^/?#]*)', 1)"


def any_substring(host: str, entries) -> str:
    return "(" + " OR ".join(f"contains({host}, '{e}')" for e in entries) + ")"


def any_suffix(host: str, entries) -> str:
    parts = []
    for e in entries:
        if e.endswith("."):
            parts.append(f"starts_with({host}, '{e}') OR contains({host}, '.{e}')")
        else:
            parts.append(f"{host} = '{e}' OR ends_with({host}, '.{e}')")
    return "(" + " OR ".join(parts) + ")"


TEXT = ("name", "street", "city", "state", "zip", "website", "phone", "source", "category")
NAN = ("website", "phone")
CLEAN_COLUMNS = ", ".join(f"{clean(c, c in NAN)} AS {c}" for c in TEXT)
CLEANED = f"(SELECT ord, {CLEAN_COLUMNS} FROM listings)"
COLS = "ord, name, street, city, state, zip, website, phone, source, category"

CLEAN_BLANKS_SQL = f"SELECT {COLS} FROM {CLEANED}"

_zip = "regexp_replace(zip, '\\.0$', '')"
LOAD_LISTINGS_SQL = (f"SELECT ord, name, street, city, state, "
                     f"CASE WHEN regexp_matches({_zip}, '^[0-9]{{4}}$') THEN '0' || {_zip} ELSE {_zip} END AS zip, "
                     f"website, phone, source, category FROM {CLEANED}")

VALID_LISTINGS_SQL = f"SELECT {COLS} FROM {CLEANED} WHERE name IS NOT NULL AND (street IS NOT NULL OR city IS NOT NULL)"
VALID_LISTINGS_STRICT_SQL = f"SELECT {COLS} FROM {CLEANED} WHERE name IS NOT NULL AND street IS NOT NULL"
PENDING_SEARCH_ROWS_SQL = f"SELECT {COLS} FROM {CLEANED} WHERE name IS NOT NULL AND website IS NULL"
PENDING_CRAWL_ROWS_SQL = f"SELECT {COLS} FROM {CLEANED} WHERE website IS NOT NULL"

ENTITY_KEYS_SQL = (f"SELECT ord, {key('name')} AS key_name, {key('street')} AS key_street, "
                   f"{key('city')} AS key_city FROM listings")


def _dedupe(keys, pick: str) -> str:
    part = ", ".join(key(k) for k in keys)
    direction = "ASC" if pick == "first" else "DESC"
    src = f"(SELECT {COLS} FROM {CLEANED} WHERE name IS NOT NULL AND (street IS NOT NULL OR city IS NOT NULL))" \
        if pick == "first" else CLEANED
    return (f"SELECT {COLS} FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY ord {direction}) AS rn "
            f"FROM {src}) WHERE rn = 1")


DEDUPE_FIRST_NAME_STREET_SQL = _dedupe(("name", "street"), "first")
DEDUPE_FIRST_NAME_STREET_CITY_SQL = _dedupe(("name", "street", "city"), "first")
DEDUPE_LAST_SQL = _dedupe(("name", "street", "city"), "last")

NORMALIZE_PHONES_SQL = (f"SELECT ord, CASE WHEN {blank('phone', True)} THEN NULL ELSE {fmt_phone('phone')} END AS phone "
                        f"FROM listings")
NORMALIZE_PHONES_KEEP_SQL = (f"SELECT ord, CASE WHEN {blank('phone', True)} THEN NULL "
                             f"ELSE coalesce({fmt_phone('phone')}, {trim('phone')}) END AS phone FROM listings")

CANONICALIZE_URLS_SQL = f"SELECT ord, {canonical('website')} AS website FROM listings"
CANONICALIZE_URLS_KEEP_SLASH_SQL = f"SELECT ord, {canonical('website', False)} AS website FROM listings"

_site = canonical("website")
URL_PARTS_SQL = (f"SELECT ord, host, origin, regexp_replace(host, '^www\\.', '') AS domain FROM "
                 f"(SELECT ord, lower({authority(_site)}) AS host, {origin(_site)} AS origin FROM listings)")


def _classify(match) -> str:
    flags = ", ".join(
        f"CASE WHEN host IS NULL THEN NULL ELSE {match('host', lst)} END AS {n}"
        for n, lst in (("banned_search", BANNED_SEARCH), ("banned_crawl", BANNED_CRAWL),
                       ("directory", DIRECTORY_HOSTS), ("social", SOCIAL_HOSTS)))
    return f"SELECT ord, host, {flags} FROM (SELECT ord, lower({authority(_site)}) AS host FROM listings)"


CLASSIFY_HOSTS_SQL = _classify(any_substring)
CLASSIFY_HOSTS_SUFFIX_SQL = _classify(any_suffix)

_paths = ", ".join(f"'{p}'" for p in CONTACT_PATHS_URL_FIRST)
CONTACT_FRONTIER_SQL = (
    f"SELECT ord, CAST(i AS INTEGER) AS priority, origin || ([{_paths}])[i + 1] AS url FROM "
    f"(SELECT ord, {origin(_site)} AS origin, unnest(range({len(CONTACT_PATHS_URL_FIRST)})) AS i "
    f"FROM listings WHERE NOT {blank('website', True)})")

_name, _city = trim("name"), f"coalesce({clean(trim('city'))}, '')"
SEARCH_QUERIES_SQL = (
    f"SELECT ord, 1 AS attempt, {_name} || ' ' || {_city} || ' NJ dispensary' AS query FROM listings "
    f"WHERE NOT {blank('name')} AND {blank('website', True)} UNION ALL "
    f"SELECT ord, 2 AS attempt, {_name} || ' ' || {_city} || ' New Jersey cannabis' AS query FROM listings "
    f"WHERE NOT {blank('name')} AND {blank('website', True)}")

EXPORT_LISTINGS_SQL = "SELECT ord, name, street, city, state, zip, website, phone, source FROM listings"

SOURCE_COVERAGE_SQL = (
    f"SELECT source, count(*) AS listings, "
    f"count(DISTINCT {key('name')} || '|' || {key('street')} || '|' || {key('city')}) "
    "FILTER (name IS NOT NULL) AS businesses, "
    f"count(website) AS with_website, count({fmt_phone('phone')}) AS with_phone FROM {CLEANED} GROUP BY source")

APOSTROPHE_KEYS_SQL = (
    f"WITH k AS (SELECT key_name, key_street, key_city, count(*) AS listings, min(ord) AS first_ord "
    f"FROM ({ENTITY_KEYS_SQL}) GROUP BY ALL), "
    "m AS (SELECT *, translate(key_name, '‘’', '''''') AS merged_name, translate(key_street, '‘’', '''''') AS merged_street, "
    "translate(key_city, '‘’', '''''') AS merged_city FROM k) "
    "SELECT * FROM m QUALIFY count(*) OVER (PARTITION BY merged_name, merged_street, merged_city) > 1")

REGIONAL_GROWTH_SQL = (
    f"WITH b AS (SELECT {key('name')} AS n, {key('street')} AS s, {key('city')} AS city, min(harvested_at) AS t "
    f"FROM (SELECT c.*, l.harvested_at FROM {CLEANED} c JOIN listings l USING (ord)) WHERE name IS NOT NULL AND city IS NOT NULL "
    "GROUP BY ALL), "
    "n AS (SELECT city, CAST(date_trunc('month', t) AS DATE) AS month, count(*) AS new FROM b GROUP BY ALL), "
    "m AS (SELECT city, CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), "
    "(SELECT date_trunc('month', CAST(max(harvested_at) AS TIMESTAMP)) FROM listings), INTERVAL 1 MONTH)) AS DATE) AS month FROM n GROUP BY city) "
    "SELECT city, month, coalesce(new, 0) AS new_businesses, "
    "CAST(sum(coalesce(new, 0)) OVER (PARTITION BY city ORDER BY month) AS BIGINT) AS total_businesses "
    "FROM m LEFT JOIN n USING (city, month)")
