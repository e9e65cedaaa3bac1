"""Open-data feed records to standard listing rows.

Payload keys arrive in any case and under several aliases, with the address
sometimes nested in a ``location`` object. Payloads are parsed against a
declared map schema (string keys, values as JSON text), keys are
lower-cased, and each field takes its first non-blank alias.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirweave.config import DEFAULT_STATE, FEED_ALIASES, FEED_SOURCE, NAN_AWARE_COLUMNS
from dirweave.functions.text import clean_value

PAYLOAD_SCHEMA = "map<string,string>"
FEED_COLUMNS = ("name", "street", "city", "state", "zip", "phone", "website")


def _entries(json_text: Column) -> Column:
    """Lower-cased (k, v) entries of a JSON object, in document order; null if not an object.

    The text is read as the only element of an array, so text after the object makes it no JSON.
    """
    alone = F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), f"array<{PAYLOAD_SCHEMA}>",
                        {"allowSingleQuotes": "false"})
    parsed = F.when(F.size(alone) == 1, F.get(alone, 0))
    return F.transform(F.map_entries(parsed),
                       lambda e: F.struct(F.lower(e["key"]).alias("k"), e["value"].alias("v")))


def _value(entries: Column, key: str) -> Column:
    """Value of ``key``; when lower-casing made keys equal, the later one wins."""
    return F.try_element_at(F.filter(entries, lambda e: e["k"] == key), F.lit(-1))["v"]


def normalize_records(df: DataFrame, payload: str = "payload", aliases=FEED_ALIASES,
                      default_state: str = DEFAULT_STATE) -> DataFrame:
    """Add the standard listing fields read from each JSON payload.

    Adds ``parsed`` (false for payloads that are not JSON objects). Unparsed
    payloads give null fields except the default state.
    """
    entries = _entries(F.col(payload))
    df = df.withColumn("_e", entries)
    df = df.withColumn("_loc", _entries(_value(F.col("_e"), "location")))
    fields = {}
    for field, (names, nested) in aliases.items():
        nan = field in NAN_AWARE_COLUMNS
        options = [clean_value(_value(F.col("_e"), n), nan) for n in names]
        if nested:
            options.append(clean_value(_value(F.col("_loc"), nested), nan))
        if field == "state":
            options.append(F.lit(default_state))
        fields[field] = F.coalesce(*options)
    fields["parsed"] = F.col("_e").isNotNull()
    return df.withColumns(fields).drop("_e", "_loc")


def feed_listings(records: DataFrame, source: str = FEED_SOURCE) -> DataFrame:
    """Feed rows in listing form, stamped with their source label; ``parsed`` marks JSON objects."""
    return normalize_records(records).withColumn("source", F.lit(source))


def usable_feed_row() -> Column:
    """A parsed record naming a business and giving a street or a city."""
    from dirweave.operators.listings import is_valid

    return F.col("parsed") & is_valid()
