"""Whitening of embeddings: their leading directions, each scaled to variance one.

Mean and covariance come from the distinct vectors, so copies don't pull the directions towards
themselves. They are summed over all data; only sums as large as one covariance matrix reach the
driver, where the matrix is taken apart by spectrum slicing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirweave.llm.spectrum import leading_eigenpairs
from dirweave.session import cut_lineage, map_frames


def whole_number_vectors(rows: DataFrame, scale: int, limit: int, *keep: str) -> DataFrame:
    """The columns ``keep`` and x: each vector's entries times ``scale``, rounded down.

    Vectors that are null or hold a null, a non-finite entry or one that reaches ``limit`` after
    scaling are left out, and so are vectors of another length than most have (of equally frequent
    lengths, the greatest counts).
    """
    scaled = F.transform("embedding", lambda c: c.cast("double") * scale)
    usable = rows.select(*keep, scaled.alias("x")).filter(
        F.size("x") > 0).filter(F.forall("x", lambda c: F.coalesce(F.abs(c) < limit, F.lit(False))))
    length = usable.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (usable.filter(F.size("x") == (length["length"] if length else 0))
            .withColumn("x", F.transform("x", lambda c: F.floor(c).cast("int"))))


def add_up(vectors: DataFrame, parts: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``parts(x)`` over all batches of the column x, ``kind`` being long or double.

    ``parts`` makes an array of the same shape from each batch. Every task adds up its own; Spark
    adds the tasks' sums entry by entry.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for f in frames:
            if len(f):
                part = parts(np.stack(f["x"]).astype(np.int64))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    sums = map_frames(vectors.select("x"), run, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sums.orderBy("place").collect()])


@dataclass
class Moments:
    """Number of vectors, sum of each entry, and covariance with divisor n."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less their mean; the difference is exact before it is divided."""
        return (self.n * x - self.sums) / self.n


def moments(vectors: DataFrame) -> Moments:
    """Moments of the whole-number vectors in column x, centred before multiplying."""
    totals = add_up(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(totals):
        return Moments(0, np.empty(0, np.int64), np.empty((0, 0)))
    found = Moments(int(totals[-1]), totals[:-1], np.empty((0, 0)))
    upper = np.triu_indices(len(found.sums))

    def products(x: np.ndarray) -> np.ndarray:
        c = found.centred(x)
        return (c.T @ c)[upper]

    covariance = np.zeros((len(found.sums),) * 2)
    covariance[upper] = add_up(vectors, products, "double") / found.n
    found.covariance = covariance + np.triu(covariance, 1).T
    return found


def whiten(rows: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whiten the vectors in column embedding of ``rows`` (vec_id, embedding).

    Entries become whole numbers first, x = floor(scale * entry) + offset. The distinct x are
    the fit list: its mean, covariance and unit eigenvectors hold for all rows. Returns, for each row
    and component, numbered from 1 by falling eigenvalue e:

    * n, the length of the fit list
    * deviation, the sum over entries of (n * x - sum of x over the fit list) squared; null
      where a long can't hold it
    * whitened, the centred x along the component, over sqrt(e)
    * explained, e's share of the whole variance
    * identity_error, how far the whitened fit list's covariance is from the identity at most

    Components without variance can't be scaled and are left out, so a fit list of one vector gives
    no rows. Rows without a usable vector are left out (see ``whole_number_vectors``); rows with a
    repeated or null vec_id are kept.
    """
    vectors = whole_number_vectors(rows, scale, 1 << 30, "vec_id").withColumn("x", F.transform("x", lambda c: c + offset))
    fit = cut_lineage(vectors.select("x").distinct(), "distinct-vectors")
    found = moments(fit)
    values, directions = leading_eigenpairs(found.covariance, components)
    to_white = directions.T / np.sqrt(values)
    k = len(values)

    def spread(x: np.ndarray) -> np.ndarray:
        white = found.centred(x) @ to_white
        return white.T @ white

    error = float(np.abs(add_up(fit, spread, "double") / found.n - np.eye(k).ravel()).max()) if k else 0.0
    share = values / found.covariance.trace() if k else values

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if not (len(f) and k):
                continue
            x = np.stack(f["x"]).astype(np.int64)
            distance = found.n * x - found.sums
            fits = (distance.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            deviation = pd.Series((distance ** 2).sum(axis=1), dtype="Int64").where(fits)
            yield pd.DataFrame({
                "vec_id": f["vec_id"].repeat(k).array, "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(f)),
                "n": found.n, "deviation": deviation.repeat(k).array, "whitened": (found.centred(x) @ to_white).ravel(),
                "explained": np.tile(share, len(f)), "identity_error": error})

    id_type = rows.schema["vec_id"].dataType.simpleString()
    return map_frames(vectors, project, f"vec_id {id_type}, component int, n long, deviation long, whitened double, "
                                        "explained double, identity_error double")
