"""Column functions on small made-up rows: addresses, phones, URLs, hosts, blanks."""

import pytest
from pyspark.sql import functions as F

from dirweave.functions.addresses import looks_like_address, parse_address
from dirweave.functions.phones import normalize_phone, text_phones
from dirweave.functions.text import blank_to_null, key_part
from dirweave.functions.urls import bare_domain, canonical_url, host_matches, url_authority, url_origin


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("line,loose,strict,split", [
    ("12 Main St, Trenton, NJ 08608", ("12 Main St", "Trenton", "08608"), ("12 Main St", "Trenton", "08608"),
     ("12 Main St", "Trenton")),
    ("8 Oak St, Trenton, NJ 08608", ("8 Oak St", "Trenton", "08608"), (None, None, None), ("8 Oak St", "Trenton")),
    ("Unit A, 12 Main St, Trenton, NJ 08608", ("Unit A, 12 Main St", "Trenton", "08608"), (None, None, None),
     ("Unit A", "Trenton")),
    ("NJ-12, Camden, NJ", ("NJ-12", "Camden", None), ("NJ-12", "Camden", None), ("NJ-12", "Camden")),
    ("12 Main St, Trenton, NJ 08608, USA", ("12 Main St", "Trenton", "08608"), (None, None, None),
     ("12 Main St", "NJ 08608")),
    ("Trenton, NJ 08608", (None, None, None), (None, None, None), ("Trenton", "Trenton")),
])
def test_address_modes(spark, line, loose, strict, split):
    df = spark.createDataFrame([(line,)], "t string")
    for mode, want in (("loose", loose), ("strict", strict)):
        p = parse_address(F.col("t"), mode)
        got = df.select(p["street"], p["city"], p["zip"]).first()
        assert tuple(got) == want, mode
    p = parse_address(F.col("t"), "split")
    assert tuple(df.select(p["street"], p["city"]).first()) == split


@pytest.mark.parametrize("line,ok", [
    ("Route 9, Elk Run, NJ", True), ("12 Main St, Elk Run NJ 08001", True), ("NJ 08001", False),
    ("12 Main St, Elk Run, nj 08001", False)])
def test_address_lines(spark, line, ok):
    assert one(spark, line, looks_like_address) is ok


@pytest.mark.parametrize("raw,strict,keep", [
    ("+1 609.555.0101", "(609) 555-0101", "(609) 555-0101"),
    ("555-0101", None, "555-0101"),
    ("(609) 555-0101 ext. 4", None, "(609) 555-0101 ext. 4"),
    ("  NaN ", None, None), (" ", None, None), (None, None, None),
    ("(609) 555-0101", "(609) 555-0101", "(609) 555-0101"),
])
def test_normalize_phone(spark, raw, strict, keep):
    assert one(spark, raw, normalize_phone) == strict
    assert one(spark, raw, lambda c: normalize_phone(c, keep_invalid=True)) == keep


def test_text_phones_order_repeats_and_long_numbers(spark):
    assert one(spark, "609-555-0101 or (609) 555-0101", text_phones) == ["(609) 555-0101"]
    assert one(spark, "order 4000123456789010", text_phones) == ["(400) 012-3456"]
    assert one(spark, "order 4000123456789010", lambda c: text_phones(c, bounded=True)) == []
    assert one(spark, "call 201.555.0199 then +1 (609) 555-0101", text_phones) == \
        ["(201) 555-0199", "(609) 555-0101"]


@pytest.mark.parametrize("raw,strip,keep", [
    ("Shop.example/menu/?a=1#top", "https://Shop.example/menu", "https://Shop.example/menu/"),
    ("http://shop.example/", "http://shop.example/", "http://shop.example/"),
    ("https://shop.example/a;v=1", "https://shop.example/a", "https://shop.example/a"),
    ("HTTPS://A.EXAMPLE", "https://HTTPS://A.EXAMPLE", "https://HTTPS://A.EXAMPLE"),
    (" none ", None, None),
    ("https://a.example", "https://a.example", "https://a.example"),
])
def test_canonical_url(spark, raw, strip, keep):
    assert one(spark, raw, canonical_url) == strip
    assert one(spark, raw, lambda c: canonical_url(c, strip_slash=False)) == keep
    if strip:
        assert one(spark, strip, canonical_url) == strip


def test_url_parts(spark):
    url = "http://WWW.Shop.example:8080/a"
    host = one(spark, url, lambda c: F.lower(url_authority(canonical_url(c))))
    assert host == "www.shop.example:8080"
    assert one(spark, url, lambda c: url_origin(canonical_url(c))) == "http://WWW.Shop.example:8080"
    assert one(spark, host, bare_domain) == "shop.example:8080"


@pytest.mark.parametrize("host,substring,suffix", [
    ("phoenix.com", True, False), ("www.x.com", True, True), ("x.com", True, True),
    ("menus.greenwave.example", True, True), ("shop.example", False, False)])
def test_host_match_modes(spark, host, substring, suffix):
    lst = ["x.com", "menus."]
    assert one(spark, host, lambda c: host_matches(c, lst, "substring")) is substring
    assert one(spark, host, lambda c: host_matches(c, lst, "suffix")) is suffix


def test_blanks_and_keys(spark):
    assert one(spark, " \t ", blank_to_null) is None
    assert one(spark, "nan", blank_to_null) == "nan"
    assert one(spark, "nan", lambda c: blank_to_null(c, nan_aware=True)) is None
    assert one(spark, "  Café  ", key_part) == "café"
    assert one(spark, None, key_part) == ""
    assert one(spark, "Sunrise’s", key_part) != one(spark, "Sunrise's", key_part)
