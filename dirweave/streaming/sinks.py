"""Sinks of restartable jobs.

A micro-batch writes its rows to ``<dir>/batch=<id>``, replacing that folder, so a batch replayed
after a failure overwrites its own earlier attempt and is never counted twice. Jobs whose rows
are costly save them in small groups instead: a task stores a few rows at a time, each time as a file that stays,
whatever becomes of the task and of the others. A run that was stopped leaves out what is saved.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dirweave.operators.ordering import number_rows
from dirweave.session import ship_package
from dirweave.sources.files import open_store, store_uri
from dirweave.sources.published import hadoop_path

GROUP = "_group"
GROUPS_PER_TASK = 400
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def batch_writer(out_dir: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (transformed) batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id) if transform else batch
        rows.write.mode("overwrite").parquet(posixpath.join(out_dir, f"batch={batch_id}"))
    return write


def in_groups(df: DataFrame, size: int, order: str) -> tuple[DataFrame, int]:
    """Number groups of at most ``size`` rows in ``order`` as column _group; also returns how many there are."""
    numbered = number_rows(df.sparkSession, df, (order,), "groups", column=GROUP)
    numbered = numbered.withColumn(GROUP, F.floor((F.col(GROUP) - 1) / size).cast("int"))
    last = numbered.agg(F.max(GROUP)).first()[0]
    return numbered, 0 if last is None else last + 1


def save_tasks(df: DataFrame, path: str) -> None:
    """Add the rows of ``df`` to ``path``, those of each task as soon as it ends.

    With this committer a task moves its one file into place itself, so what is done outlasts a job that
    fails or is stopped.
    """
    df.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)


def save_batches(batches, folder: str):
    """Store each record batch as a Parquet file of its own in ``folder`` as soon as it comes.

    At the end the batches are put together in one file, so that tables don't consist of tiny ones. If the task
    is stopped just then, rows can be there twice.
    """
    import pyarrow as pa
    import pyarrow.parquet as pq

    store, folder = open_store(folder)
    task, files = uuid.uuid4().hex, []

    def save(tables, name: str) -> str:
        # readers pass over names with a leading underscore, so they never see half a file
        hidden, path = f"{folder}/_{task}-{name}", f"{folder}/{task}-{name}.parquet"
        first = next(tables)
        with store.open_output_stream(hidden) as out, pq.ParquetWriter(out, first.schema, use_dictionary=name == "all") as writer:
            writer.write_table(first)
            for table in tables:
                writer.write_table(table)
        store.move(hidden, path)
        return path

    for batch in batches:
        if batch.num_rows:
            files.append(save(iter([pa.Table.from_batches([batch])]), str(len(files))))
    if len(files) > 1:
        save((pa.concat_tables(pq.ParquetFile(store.open_input_file(f)).read(use_threads=False) for f in some)
              for some in batched(files, 50)), "all")
        for file in files:
            store.delete_file(file)
    yield from ()


def save_groups(df: DataFrame, groups: int, work: Callable[[DataFrame], DataFrame], path: str, size: int = 20) -> None:
    """Do ``work`` on the rows of ``df`` and add them to ``path``, ``size`` rows at a time, as they are done.

    A task has up to 400 groups, so large tables need neither a task nor a file for each. ``work`` must not
    shuffle. Readers of ``path`` must allow for rows that are there twice.
    """
    if not groups:
        return
    spark = df.sparkSession
    ship_package(spark)
    tasks = max(min(groups, 4 * spark.sparkContext.defaultParallelism), ceil(groups / GROUPS_PER_TASK))
    done = work(df.repartitionById(tasks, F.col(GROUP) % tasks)).drop(GROUP)
    hadoop, fs = hadoop_path(spark, path)
    fs.mkdirs(hadoop)
    folder, rows = store_uri(spark, path), spark.conf.get(ARROW_ROWS)
    # Python gets the rows in batches of this size, and with it the steps of ``work`` that run in Python
    spark.conf.set(ARROW_ROWS, str(size))
    try:
        done.mapInArrow(lambda batches: save_batches(batches, folder), "saved long").write.format("noop").mode("overwrite").save()
    finally:
        spark.conf.set(ARROW_ROWS, rows)


def saved_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What finished tasks have saved at ``path`` so far."""
    p, fs = hadoop_path(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(p) else spark.createDataFrame([], schema)
