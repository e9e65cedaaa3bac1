"""Session-level helpers: where jobs write, and sending this package to workers."""

from __future__ import annotations

import datetime
import os
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "dirweave.output.dir"


def _shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach: ``spark.checkpoint.dir``.

    A session on one machine may leave it unset and then uses its warehouse
    folder. On a cluster that folder may be local to one machine, so there an
    unset setting is an error.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if shared:
        return shared
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir")


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``dirweave.output.dir`` when set, else one in the shared folder."""
    return (spark.conf.get(OUTPUT_CONF, None)
            or posixpath.join(_shared_root(spark), "dirweave-output"))


def output_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(output_root(spark), *parts)


def run_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run's table ``name``.

    Runs never share a folder, so a result stays readable while the same job
    runs again or on other input. Folder names sort by time: the last one
    holds the latest finished table once it has a ``_SUCCESS`` file.
    """
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return output_path(spark, name, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as Parquet in the shared folder and read it back.

    Later branches then reuse it instead of computing it again, and a lost
    executor costs no recomputation. Parquet is columnar and compressed, so
    this is cheaper than an RDD checkpoint of serialised rows.
    """
    spark = df.sparkSession
    path = posixpath.join(_shared_root(spark), "dirweave-staged", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package where it isn't installed on the executors.

    Sends its source once for each Spark application, as ``--py-files`` would.
    """
    folder = os.path.dirname(os.path.abspath(__file__))
    app = spark.sparkContext.applicationId
    if app in _shipped or not os.path.isdir(folder):  # not a folder: it came as a zip file itself
        return
    target = os.path.join(tempfile.mkdtemp(prefix="dirweave-"), "dirweave")
    spark.sparkContext.addPyFile(shutil.make_archive(
        target, "zip", os.path.dirname(folder), os.path.basename(folder)))
    _shipped.add(app)


def map_frames(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInPandas`` for functions of this package."""
    ship_package(df.sparkSession)
    return df.mapInPandas(function, schema)
