"""Writing job outputs and run reports."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from dirweave.session import run_path
from dirweave.sources.published import publish

log = logging.getLogger("dirweave")


def write_table(df: DataFrame, spark: SparkSession, name: str, order_by: str | None = None) -> DataFrame:
    """Write this run's Parquet table, publish it as the current ``name`` and read it back.

    Reading the written table back gives later steps a short lineage and makes
    a rerun after a lost executor start from stored data.
    """
    path = run_path(spark, name)
    if order_by:
        # a distributed range sort: files hold consecutive, ordered runs of rows
        df = df.orderBy(order_by)
    df.write.parquet(path)
    publish(spark, name, [path])
    return spark.read.schema(df.schema).parquet(path)


def observed(df: DataFrame, name: str, **metrics) -> tuple[DataFrame, Observation]:
    """Attach counters that Spark fills in while the data is written (no extra pass)."""
    obs = Observation(name)
    exprs = [m.alias(k) for k, m in metrics.items()]
    return df.observe(obs, *exprs), obs


def report(spark: SparkSession, name: str, metrics: dict) -> dict:
    """Log a run's counters and store them as one JSON line beside its output."""
    clean = {k: (int(v) if isinstance(v, (int,)) or hasattr(v, "__int__") else v)
             for k, v in metrics.items()}
    log.info("%s: %s", name, json.dumps(clean, sort_keys=True))
    (spark.createDataFrame([clean]).coalesce(1)
     .write.json(run_path(spark, f"{name}_report")))
    return clean
