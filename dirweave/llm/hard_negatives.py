"""Hard negatives: rows of another label that score nearly as high as a positive.

Positives and negatives are both found by joins with a score threshold. A join compares blocks of
rows with blocks of anchors. Each block of rows is indexed by dimension, without the dimensions in
which no pair can reach the threshold by itself. Partial scores are added up from the index, and
rows whose remaining norms can't lift any anchor over its threshold are dropped on the way.

Thresholds start where a few rows are expected above them. Anchors whose windows don't fill are
joined again with lower thresholds, down to the end of the window, so results are always whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dirweave.llm.whitening import moments, whole_number_vectors
from dirweave.session import cut_lineage, map_frames, ship_package

EXPECTED = 12  # rows expected in a window above its first threshold
LOWEST, HIGHEST = -(1 << 62), 1 << 62
_STEP = 8  # dimensions that are added up at once
_CELLS = 1 << 22  # partial scores that a task holds at once


class DimensionIndex:
    """Posting lists of a block of vectors, for a few dimensions each.

    Dimensions are ordered by falling energy. A vector's entries are left out of the lists from where
    its remaining norm, times the anchors' greatest, is below the lowest threshold: a pair
    that meets only there can't reach it. These entries stay beside the lists.
    """

    def __init__(self, rows: np.ndarray, anchors: np.ndarray, lowest: float) -> None:
        self.order = np.argsort(-np.square(rows).sum(axis=0), kind="stable")
        self.rows = rows[:, self.order]
        self.starts = range(0, rows.shape[1], _STEP)
        self.row_norms = self.remaining(self.rows)
        reach = self.row_norms * self.remaining(anchors[:, self.order]).max(axis=0)
        listed = reach[:, :-1] >= lowest
        self.postings = [np.flatnonzero(listed[:, k]) for k in range(len(self.starts))]
        self.left_out = [np.flatnonzero(~listed[:, k]) for k in range(len(self.starts))]

    def remaining(self, vectors: np.ndarray) -> np.ndarray:
        """Norms of what is left of each vector from each step on; the last column is zero."""
        energy = np.add.reduceat(np.square(vectors), self.starts, axis=1)
        return np.sqrt(np.append(energy[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros((len(vectors), 1)), axis=1))

    def scores(self, anchors: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Scores of anchors (lines) with rows (columns); minus infinity for rows below the cuts of all anchors."""
        anchors = anchors[:, self.order]
        norms = self.remaining(anchors)
        scores = np.zeros((len(anchors), len(self.rows)))
        alive = np.ones(len(self.rows), bool)

        def add(k: int, members: np.ndarray) -> None:
            members = members[alive[members]]
            if len(members):
                dims = slice(k * _STEP, (k + 1) * _STEP)
                part = scores[:, members] + anchors[:, dims] @ self.rows[members, dims].T
                scores[:, members] = part
                bound = part + norms[:, k + 1, None] * self.row_norms[members, k + 1]
                # scores are whole numbers, so one more makes up for rounding in the norms
                alive[members] = (bound + 1 >= cuts[:, None]).any(axis=0)

        for lists in (self.postings, self.left_out):
            for k, members in enumerate(lists):
                add(k, members)
        scores[:, ~alive] = -np.inf
        return scores


def _search(rows: pd.DataFrame, anchors: pd.DataFrame, same_label: bool, most: int) -> Iterator[tuple]:
    """The best ``most`` rows of a block in each window of a block of anchors."""
    rows = rows.sort_values("vec_id")  # of equal scores the smaller vec_id comes first
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    x, a = (np.stack(f["x"]).astype(float) for f in (rows, anchors))
    cuts = anchors["cut"].to_numpy().astype(float)
    index = DimensionIndex(x, a, cuts.min())
    height = max(1, _CELLS // len(x))
    for at in range(0, len(a), height):
        scores = index.scores(a[at:at + height], cuts[at:at + height])
        for line, anchor in zip(scores, anchors.iloc[at:at + height].itertuples(), strict=True):
            fits = (labels == anchor.label) & (ids != anchor.anchor_id) if same_label else labels != anchor.label
            near = np.flatnonzero(fits & (line >= anchor.cut))
            near = near[np.argsort(-line[near], kind="stable")]
            for window in anchor.windows:
                inside = line[near]
                chosen = near[(inside <= window["top"]) & (inside >= window["floor"])][:most]
                for row in chosen:
                    yield anchor.anchor_id, window["window_id"], window["top"], ids[row], line[row]


def _blocks(rows: DataFrame, anchors: DataFrame, group: Column, rows_per_block: int,
            anchors_per_block: int) -> tuple[DataFrame, DataFrame]:
    """Deal rows and anchors of each group to blocks, and send every block of one to every block of the other."""
    sizes = cut_lineage(
        rows.groupBy(group.alias("group")).agg(F.ceil(F.count(F.lit(1)) / rows_per_block).cast("int").alias("parts"))
        .join(anchors.groupBy(group.alias("group"))
              .agg(F.ceil(F.count(F.lit(1)) / anchors_per_block).cast("int").alias("batches")), "group"), "block-sizes")

    def deal(side: DataFrame, key: str, own: str, number: str, other: str, others: str) -> DataFrame:
        return (side.withColumn("group", group).join(sizes, "group")
                .withColumn(own, F.pmod(F.xxhash64(key), F.col(number)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
                .drop("parts", "batches"))

    return (deal(rows, "vec_id", "part", "parts", "batch", "batches"),
            deal(anchors, "anchor_id", "batch", "batches", "part", "parts"))


def fill_windows(rows: DataFrame, windows: DataFrame, same_label: bool, most: int,
                 rows_per_block: int = 10_000, anchors_per_block: int = 50_000) -> DataFrame:
    """The best ``most`` rows in each score window of each anchor.

    ``rows`` has vec_id, label and x. ``windows`` has anchor_id, label, x, window_id, floor and top (the
    scores of a window, both included), pool (rows that may match), and mean and deviation of the
    anchor's scores; an anchor has few windows. Returns anchor_id, window_id, top, rank, vec_id and score.
    Rows have the anchor's label, or with ``same_label`` false another one.
    """
    id_type = rows.schema["vec_id"].dataType.simpleString()
    found_type = f"anchor_id {id_type}, window_id {id_type}, top long, vec_id {id_type}, score long"
    columns = [field.split()[0] for field in found_type.split(", ")]
    group = F.col("label") if same_label else F.lit(0)
    ship_package(rows.sparkSession)

    def search(rows_block: pd.DataFrame, anchor_block: pd.DataFrame) -> pd.DataFrame:
        if rows_block.empty or anchor_block.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
        return pd.DataFrame(_search(rows_block, anchor_block, same_label, most), columns=columns).astype("int64")

    def cut(expected: int) -> Callable:
        """Adds the score above which a window is expected to hold so many rows, if scores were normally distributed."""
        def estimate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            normal = NormalDist()
            for f in frames:
                cuts = []
                for w in f.itertuples():
                    above = expected / max(w.pool, 1) + 1 - (normal.cdf((w.top - w.mean) / w.deviation) if w.deviation else 1)
                    guess = w.mean - w.deviation * normal.inv_cdf(above) if w.deviation and 0 < above < 1 else w.floor
                    cuts.append(max(w.floor, int(guess)))
                yield f.assign(cut=cuts)
        return estimate

    open_windows, results, expected = cut_lineage(windows, "windows"), [], EXPECTED
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in windows.schema)
    in_order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    while True:
        tried = cut_lineage(map_frames(open_windows, cut(expected), f"{schema}, cut long"), "thresholds")
        anchors = tried.groupBy("anchor_id", "label").agg(
            F.first("x").alias("x"), F.min("cut").alias("cut"),
            F.collect_list(F.struct("window_id", "floor", "top")).alias("windows"))
        row_blocks, anchor_blocks = _blocks(rows, anchors, group, rows_per_block, anchors_per_block)
        block = ["group", "part", "batch"]
        best = cut_lineage(
            row_blocks.groupBy(*block).cogroup(anchor_blocks.groupBy(*block)).applyInPandas(search, found_type)
            .withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= most), "best-rows")
        counts = best.groupBy("anchor_id", "window_id").agg(F.count(F.lit(1)).alias("found"))
        key = ["anchor_id", "window_id"]
        open_windows = cut_lineage(
            tried.join(counts, key, "left").filter((F.coalesce("found", F.lit(0)) < most) & (F.col("cut") > F.col("floor")))
            .drop("found", "cut"), "open-windows")
        results.append(best.join(open_windows.select(*key), key, "left_anti"))
        if open_windows.isEmpty():
            return reduce(DataFrame.union, results).select("anchor_id", "window_id", "top", "rank", "vec_id", "score")
        expected *= 16


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """Mine hard negatives for the anchors among ``vectors`` (vec_id, label, embedding).

    Entries become whole numbers, floor(scale * entry), and a score is the inner product of two such
    vectors. An anchor's positives are the ``positives`` rows of its label with the highest scores. For each
    of them the result has the ``negatives`` best rows of other labels that score at most as high as the
    positive and at least ``least_percent`` of it: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. Of equal scores the smaller vec_id comes first.

    Rows take no part if vec_id or label is null or the vector isn't usable: null, another length than
    most, or an entry that is null, not finite or beyond 2**22 / scale. Rows that repeat a vec_id count once, the
    one of smallest label and vector. ``is_anchor`` is a condition on vec_id.
    """
    usable = whole_number_vectors(vectors.filter("vec_id is not null and label is not null"), scale, 1 << 22, "vec_id", "label")
    rows = cut_lineage(usable.groupBy("vec_id").agg(F.min(F.struct("label", "x")).alias("row"))
                       .select("vec_id", "row.*"), "mining-rows")
    found = moments(rows)
    id_type, label_type = (rows.schema[c].dataType.simpleString() for c in ("vec_id", "label"))

    def expect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                x = np.stack(f["x"]).astype(float)
                spread = np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", x, found.covariance, x), 0))
                yield f.assign(mean=x @ found.sums / found.n, deviation=spread)

    anchors = cut_lineage(map_frames(
        rows.filter(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "x"), expect,
        f"anchor_id {id_type}, label {label_type}, x array<int>, mean double, deviation double"), "anchors")
    of_label = rows.groupBy("label").agg(F.count(F.lit(1)).alias("pool"))
    best = fill_windows(rows, anchors.join(of_label, "label").select(
        "*", F.col("anchor_id").alias("window_id"), F.lit(LOWEST).alias("floor"), F.lit(HIGHEST).alias("top")),
        True, positives)
    # 100 * score >= least_percent * positive score, in whole numbers
    floor = F.ceil(F.col("score") * least_percent / F.lit(100).cast("decimal(20,0)")).cast("long")
    windows = (best.select("anchor_id", F.col("vec_id").alias("window_id"), floor.alias("floor"), F.col("score").alias("top"))
               .filter("floor <= top").join(anchors, "anchor_id").withColumn("pool", F.lit(found.n)))
    return fill_windows(rows, windows, False, negatives).select(
        "anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("top").alias("positive_score"), F.col("score").alias("negative_score"))
