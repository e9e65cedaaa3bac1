"""Table jobs over listing rows: cleaning, validation, selection and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirweave.config import STORED_COLUMNS
from dirweave.functions.phones import normalize_phone
from dirweave.functions.text import clean_blanks, is_blank, key_part
from dirweave.functions.urls import canonical_url

TEXT_COLUMNS = ("name", "street", "city", "state", "zip", "website", "phone", "source", "category")


def clean_listings(df: DataFrame) -> DataFrame:
    """Blank-like values become null in every listing column present."""
    return clean_blanks(df, [c for c in TEXT_COLUMNS if c in df.columns])


def repair_zip(c: str | Column) -> Column:
    """Drop a trailing ``.0`` and restore the leading zero of four-digit ZIPs."""
    z = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"\.0$", "")
    return F.when(z.rlike(r"^[0-9]{4}$"), F.concat(F.lit("0"), z)).otherwise(z)


def load_listings(df: DataFrame) -> DataFrame:
    """Standard listing schema with blanks as null and ZIP codes repaired."""
    out = clean_listings(df)
    return out.withColumn("zip", repair_zip("zip"))


def is_valid(rule: str = "name_and_place") -> Column:
    """A listing names a business and gives a street or a city (``strict``: name and street)."""
    has_name = ~is_blank("name")
    if rule == "strict":
        return has_name & ~is_blank("street")
    if rule != "name_and_place":
        raise ValueError(f"unknown rule {rule!r}")
    return has_name & (~is_blank("street") | ~is_blank("city"))


def valid_listings(df: DataFrame, rule: str = "name_and_place") -> DataFrame:
    """Rows naming a business and giving a street or a city (``strict``: name and street)."""
    return df.filter(is_valid(rule))


def pending_rows(df: DataFrame, stage: str) -> DataFrame:
    """Rows still to process: ``search`` wants named rows without a website,
    ``crawl`` wants every row with a website, phone or not."""
    site = is_blank("website", nan_aware=True)
    if stage == "search":
        return df.filter(~is_blank("name") & site)
    if stage == "crawl":
        return df.filter(~site)
    raise ValueError(f"unknown stage {stage!r}")


def _key_cols(key: Sequence[str]) -> list[Column]:
    return [key_part(c).alias(f"key_{c}") for c in key]


def dedupe_first(df: DataFrame, key: Sequence[str], order: str | Sequence[str] = "ord",
                 where: Column | None = None) -> DataFrame:
    """Keep, per normalised key, the whole row that comes first in ``order``.

    Aggregating with ``min_by`` lets each map task keep one row per key before
    the shuffle, so a key holding a large share of rows never lands whole in
    one task. Rows failing ``where`` never win and claim no key; testing them
    inside the aggregation keeps costly derived columns from being computed
    twice, as a filter pushed below their projection would.
    """
    return _dedupe(df, key, order, F.min_by, where)


def dedupe_last(df: DataFrame, key: Sequence[str], order: str | Sequence[str] = "ord") -> DataFrame:
    """Keep, per normalised key, the whole row that comes last in ``order``, unmerged."""
    return _dedupe(df, key, order, F.max_by)


def _dedupe(df: DataFrame, key, order, pick, where: Column | None = None) -> DataFrame:
    order = [order] if isinstance(order, str) else list(order)
    cols = df.columns
    rank = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    if where is not None:
        rank = F.when(where, rank)
    kept = (df.select(*_key_cols(key), F.struct(*cols).alias("_row"), rank.alias("_rank"))
            .groupBy(*[f"key_{c}" for c in key])
            .agg(pick("_row", "_rank").alias("_row")))
    if where is not None:
        kept = kept.filter(F.col("_row").isNotNull())
    return kept.select("_row.*")


def normalize_phones(df: DataFrame, keep_invalid: bool = False) -> DataFrame:
    return df.withColumn("phone", normalize_phone("phone", keep_invalid))


def canonicalize_urls(df: DataFrame, strip_slash: bool = True) -> DataFrame:
    return df.withColumn("website", canonical_url("website", strip_slash))


def stored_listing_columns(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in STORED_COLUMNS if c in df.columns])
