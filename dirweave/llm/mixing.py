"""Mix the sources of a corpus to target weights, counted in words.

Each source's documents are put in a random but repeatable order, and the mix takes them in
that order up to the source's exact budget, starting over when the source is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirweave.operators.ordering import number_rows
from dirweave.session import cut_lineage


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add a target to each row of (source, source_size).

    Sources in order of their names, null last, take the weights in turn and share ``share``
    times all words. No target exceeds ``most`` times its source; what is over goes to the
    others by weight, until none is above. Each pass over the small table settles at least one
    more source, and only sums reach the driver.
    """
    ranked = number_rows(sizes.sparkSession, sizes.withColumn("no_name", F.col("source").isNull()),
                         ("no_name", "source"), "sources", "rank")
    weight = F.get(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights)).cast("int"))
    table = cut_lineage(ranked.select("source", "source_size", weight.cast("double").alias("weight"),
                                      (most * F.col("source_size")).alias("cap")), "source-weights")
    total = (table.agg(F.sum("source_size")).first()[0] or 0) * share
    per_weight, full = 0.0, None
    while True:
        over = F.col("weight") * per_weight >= F.col("cap")
        capped, open_weight, n = table.agg(F.sum(F.when(over, F.col("cap"))), F.sum(F.when(~over, F.col("weight"))),
                                           F.count_if(over)).first()
        if n == full or not open_weight:
            break
        per_weight, full = (total - (capped or 0.0)) / open_weight, n
    return table.select("source", "source_size",
                        F.least(F.col("cap"), F.col("weight") * per_weight).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                most: float = 2.0, seed: int = 7, rows_per_range: int = 50_000,
                row_id: str = "doc_id") -> DataFrame:
    """Decide how many words the mix takes of each document.

    Returns one row for each row of ``docs``: doc_id, size (words), source_size, target
    (of its source), taken and source. A source is read whole as often as its target allows, then in the
    order of a hash of doc_id and text up to the exact rest; the document at the cut gives its
    first words only. Null texts have no words; null sources form one source. Repeated rows
    share what is left at the cut. ``row_id`` names the column that is returned in place of doc_id;
    it has no influence on the order.

    The hash range is cut into equal parts of about ``rows_per_range`` documents. Sums per
    part find the part that holds the cut, and only that part is put in order.
    """
    sized = cut_lineage(docs.select(
        row_id, "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")), "document-sizes")
    n_ranges = max(1, sized.count() // rows_per_range)
    part = F.floor((F.col("key") / 2.0 ** 64 + 0.5) * n_ranges).alias("part")
    sums = cut_lineage(sized.groupBy("source", part).agg(F.sum("size").alias("words")), "range-words")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("epochs", whole.cast("long"))
            .withColumn("rest", F.floor("target") - F.col("epochs") * F.col("source_size")))

    same_source = F.col("s.source").eqNullSafe(F.col("p.source"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # a row for each source, stored so that Spark knows their size and can broadcast them if small
    cut_part = cut_lineage(sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).alias("s")
                .join(plan.alias("p"), same_source)
                .filter("before <= rest and rest < before + words")
                .select("s.source", "part", F.expr("rest - before").alias("left")), "cut-ranges")
    inside = (sized.withColumn("part", part).alias("s")
              .join(cut_part.alias("p"), same_source & (F.col("s.part") == F.col("p.part")))
              .groupBy("s.source", "key", "left")
              .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("copies")))
    in_order = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (inside.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
            .filter("before <= left and left < before + words")
            .select("source", F.col("key").alias("cut"),
                    F.expr("(left - before) div copies").alias("at_cut")))
    decided = cut_lineage(plan.alias("s").join(cuts.alias("p"), same_source, "left")
                          .select("s.*", "cut", "at_cut"), "source-cuts")
    extra = (F.when(F.col("key") < F.col("cut"), F.col("size"))
             .when(F.col("key") == F.col("cut"), F.col("at_cut")).otherwise(0))
    return (sized.alias("s").join(decided.alias("p"), same_source)
            .select(row_id, "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + extra).alias("taken"), "s.source"))
