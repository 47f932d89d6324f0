"""Dated Parquet snapshots and other tables that are replaced in one step.

A table is a folder ``<root>/<leaf>`` with one subfolder per version and a
small file ``_current`` that names the version to read. A new version is
written in full first; then one rename puts the new ``_current`` in place of
the old one. Readers see the previous complete version or the new complete
one, whenever a job stops, and a result read before a rerun stays readable.
Old versions are kept; how long is the operator's choice.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def stamp(as_of: dt.date) -> str:
    """The ddmmyy stamp used in snapshot names (does not sort by date as text)."""
    return as_of.strftime("%d%m%y")


def snapshot_path(root: str, name: str, as_of: dt.date) -> str:
    return f"{root.rstrip('/')}/{name}_{stamp(as_of)}.parquet"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def current_version(spark: SparkSession, root: str, leaf: str) -> str | None:
    """Folder of the version of ``<root>/<leaf>`` to read, or None if the table was never written."""
    fs, pointer = _fs(spark, f"{root.rstrip('/')}/{leaf}/_current")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        name = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return f"{root.rstrip('/')}/{leaf}/{name}"


def switch_version(spark: SparkSession, root: str, leaf: str, version: str) -> None:
    """Make ``version`` the one that readers get, by one atomic rename."""
    folder, jvm = f"{root.rstrip('/')}/{leaf}", spark.sparkContext._jvm
    fs, written = _fs(spark, f"{folder}/_next-{version}")
    stream = fs.create(written, True)
    stream.write(version.encode())
    stream.close()
    replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(written.toUri() if written.toUri().getScheme() else fs.getUri(),
                                                                spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(written, jvm.org.apache.hadoop.fs.Path(f"{folder}/_current"), replace)


def new_version() -> str:
    """A version name that no earlier run has used."""
    return f"version-{uuid.uuid4().hex}"


def write_table(df: DataFrame, root: str, leaf: str) -> str:
    """Write ``df`` as the new version of ``<root>/<leaf>`` and return that version's folder."""
    version = new_version()
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{leaf}/{version}")
    switch_version(df.sparkSession, root, leaf, version)
    return f"{root.rstrip('/')}/{leaf}/{version}"


def write_snapshot(df: DataFrame, root: str, name: str, as_of: dt.date) -> str:
    """Write the dated snapshot ``<name>_<ddmmyy>.parquet``; a rerun replaces it."""
    return write_table(df, root, f"{name}_{stamp(as_of)}.parquet")


def read_snapshot(spark: SparkSession, root: str, name: str, as_of: dt.date) -> DataFrame:
    """The snapshot written for ``as_of``; fails naming the date when there is none.

    It never falls back to another date and never recomputes.
    """
    path = current_version(spark, root, f"{name}_{stamp(as_of)}.parquet")
    if path is None:
        raise FileNotFoundError(
            f"no '{name}' snapshot for {as_of.isoformat()} (expected {snapshot_path(root, name, as_of)})"
        )
    return spark.read.parquet(path)


def segment_export(df: DataFrame, segment_col: str, segment, path: str) -> DataFrame:
    """Write one segment's rows as the new version of the table at ``path`` and read them back."""
    root, leaf = path.rstrip("/").rsplit("/", 1)
    return df.sparkSession.read.parquet(write_table(df.where(df[segment_col] == segment), root, leaf))
