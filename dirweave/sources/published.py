"""Tables under a name: readers get the newest finished run, and earlier results stay readable.

A job writes its rows to a new folder and then publishes a version: one small file that says which
folders hold the table now. A reader of the name sees either the version before or the new one,
never half of a run. A version may share folders with earlier ones, so a job that changes part of
a table writes that part only. Files of earlier versions are left alone; delete them once nothing
reads them.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession

from dirweave.session import output_path

VERSIONS = "_versions"


class TableChanged(RuntimeError):
    """Another run published a version after this run had read the table."""


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, whichever store it is in."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, name: str) -> tuple[int, dict]:
    """Number and contents of the newest version of table ``name``; (0, {}) without one.

    Contents hold ``folders``, named below the table's own folder, and what the job added.
    """
    path, fs = hadoop_path(spark, output_path(spark, name, VERSIONS))
    if not fs.exists(path):
        return 0, {}
    files = {int(s.getPath().getName()): s.getPath() for s in fs.listStatus(path) if s.getPath().getName().isdigit()}
    for number in sorted(files, reverse=True):
        stream = fs.open(files[number])
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        if text.endswith("\n"):  # else it is being written
            return number, json.loads(text)
    return 0, {}


def publish(spark: SparkSession, name: str, folders: list[str], after: int | None = None, **more) -> int:
    """Make ``folders`` the current contents of table ``name`` and return the new version's number.

    ``after`` is the version that the run built on: if another one was published since,
    ``TableChanged`` is raised and nothing changes. Without it the newest publisher wins.
    """
    home = output_path(spark, name)
    contents = json.dumps({"folders": [posixpath.relpath(f, home) for f in folders], **more}, sort_keys=True) + "\n"
    while True:
        number = (current_version(spark, name)[0] if after is None else after) + 1
        path, fs = hadoop_path(spark, posixpath.join(home, VERSIONS, f"{number:08d}"))
        try:
            stream = fs.create(path, False)  # fails if the version exists
        except Exception as error:
            if not fs.exists(path):
                raise
            if after is not None:
                raise TableChanged(f"{name} has a version after {after}") from error
            continue
        stream.write(bytearray(contents, "utf-8"))
        stream.close()
        return number


def current_folders(spark: SparkSession, name: str) -> list[str]:
    """The folders that hold table ``name`` now; none if nothing was published."""
    return [output_path(spark, name, f) for f in current_version(spark, name)[1].get("folders", [])]


def read_current(spark: SparkSession, name: str) -> DataFrame:
    """The newest finished run of a Parquet table. The result stays readable when the next run is published."""
    folders = current_folders(spark, name)
    if not folders:
        raise FileNotFoundError(f"no finished run of {name}")
    return spark.read.parquet(*folders)
