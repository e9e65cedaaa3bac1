"""Secrets in documents: certain ones by their form, uncertain ones by what stands near them.

A lone random-looking string, user name or address is weak evidence. Where an access
identifier, a secret and an endpoint stand close together, they are likely the parts of one
credential, and only then they are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Secrets that are reported wherever they occur. A key name with a value counts from six
# characters on; shorter values are read, so they hide no later match, and then left out.
ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
CERTAIN = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
# Parts of credentials, and the role each one plays.
PARTS = {
    "user": ("access", r"""(?i:\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[\w.@-]{3,})"""),
    "endpoint": ("endpoint", r"(?i:\b[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]{4,}|\b(?:host|server|endpoint)"
                             r"""["']?\x20*[:=]\x20*["']?[\w.-]{4,}(?::\d{1,5})?)"""),
    "weak": ("secret", r"(?<![\w+/=-])(?=[\w+/=-]{0,60}\d)(?=[\w+/=-]{0,60}[A-Z])(?=[\w+/=-]{0,60}[a-z])"
                       r"[A-Za-z0-9+/_=-]{20,}"),
}
PATTERNS = CERTAIN | {kind: pattern for kind, (_, pattern) in PARTS.items()}
KINDS = tuple(PATTERNS)
ROLES = {"access": ("access", "user"), "endpoint": ("endpoint",), "secret": ("assign", "hex", "weak")}


def _matches(kind: str) -> Column:
    """The matches of a kind as an array of (rank, place, gap, length, kept).

    Splitting a text at its matches gives the gaps between them. Lengths are enough to
    find where a match stands: it ends after all gaps and matches up to it.
    """
    pattern = F.lit(PATTERNS[kind])
    steps = F.arrays_zip(F.split("text", PATTERNS[kind], -1).alias("gap"),
                         F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"))

    def step(x: Column, place: Column) -> Column:
        kept = F.length(F.regexp_extract(x["match"], ASSIGNED, 2)) >= 6 if kind == "assign" else F.lit(True)
        return F.struct(F.lit(KINDS.index(kind)).alias("rank"), place.alias("place"), F.length(x["gap"]).alias("gap"),
                        F.length(x["match"]).alias("length"), kept.alias("kept"))

    return F.transform(F.filter(steps, lambda x: x["match"].isNotNull()), step)


def secret_spans(docs: DataFrame, scope_chars: int = 400) -> DataFrame:
    """The secrets of every document, whole texts read.

    Returns one row per row of ``docs``: doc_id and spans, an array of (start, rank, end)
    ordered by start and rank, where KINDS[rank] is the kind and start and end count code
    points, end exclusive. Kinds assign, access and hex are reported always. The parts of a
    credential (user, endpoint, weak) are joined by interval: one is reported when an access
    identifier, an endpoint and a secret all stand within ``scope_chars`` of it. Only text outside
    the spans counts as distance, so a long part puts none of its neighbours out of reach. Null texts
    count as empty. Rows that repeat a doc_id keep their own spans; null doc_ids are allowed.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows that repeat an id and its text are counted where they are read, so many of them make no large group.
    copy = ["doc_id", "version", "part"]
    rows = docs.select("doc_id", F.xxhash64(text).alias("version"), F.spark_partition_id().alias("part"), text.alias("text"))
    # a marker in front keeps documents without spans
    marker = F.array(F.struct(F.lit(-1).alias("rank"), F.lit(0).alias("place"), F.lit(0).alias("gap"),
                              F.lit(0).alias("length"), F.lit(True).alias("kept")))
    matches = rows.select(*copy, F.inline(F.concat(marker, *map(_matches, PATTERNS))))
    matches = matches.groupBy(*matches.columns).agg(F.count(F.lit(1)).alias("copies")).repartition(*copy)

    document = Window.partitionBy(*copy)
    of_kind = Window.partitionBy(*copy, "rank").orderBy("place")
    events = (matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(of_kind).cast("int"))
              .withColumn("start", F.col("end") - F.col("length")).filter("kept"))
    before = document.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = document.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    near = document.orderBy("outside").rangeBetween(-scope_chars, scope_chars)
    seen = [F.max(F.col("rank").isin([KINDS.index(k) for k in kinds])).over(near)
            for kinds in ROLES.values()]
    certain = F.col("rank") < len(CERTAIN)
    return (events
            .withColumn("gap", F.greatest(F.lit(0), F.col("start") - F.max("end").over(before)))
            .withColumn("outside", F.sum("gap").over(so_far))
            .withColumn("linked", certain | (seen[0] & seen[1] & seen[2]))
            .groupBy(*copy)
            .agg(F.max("copies").cast("int").alias("copies"),
                 F.array_sort(F.collect_set(F.when(
                     F.col("linked") & (F.col("rank") >= 0), F.struct("start", "rank", "end"))))
                 .alias("spans"))
            .select("doc_id", "spans", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .drop("copy"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of the secrets of every document.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (hex digest of the certain
    spans, each as kind:start:end, joined by commas) and spans (all of them, as text).
    """
    found = secret_spans(docs)
    names = F.array(*map(F.lit, KINDS))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["rank"]), s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["rank"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, CERTAIN),
        F.sha2(written(F.filter("spans", lambda s: s["rank"] < len(CERTAIN))), 256).alias("base_sha256"),
        written("spans").alias("spans"))
