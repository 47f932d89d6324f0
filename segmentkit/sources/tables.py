"""Source tables: Parquet files or directories under a root, or catalog tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows and columns of ``<root>/<name>.parquet``, read lazily.

    Column pruning and filters of later steps reach the Parquet scan.
    """
    return spark.read.parquet(table_path(root, name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of a catalog table (``catalog.schema.table``)."""
    return spark.table(name)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """The table as a file stream: each new Parquet file under it is a load batch.

    The schema is taken from the files already present, so the stream never
    infers types from a partial batch. A glob path lets the same call watch a
    single file or a directory of arriving files.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path + "*")


def table_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table's current files: path, modificationTime and length. No file is opened."""
    return spark.read.format("binaryFile").load(table_path(root, name) + "*").select("path", "modificationTime", "length")


def table_fingerprint(spark: SparkSession, root: str, name: str) -> str:
    """Identity of a table's current files (paths, sizes, modification times).

    Outputs derived from a table (fitted models) are stored under this
    identity, so they are reused while the files stay the same and never
    confused with outputs of other data.
    """
    each = F.xxhash64("path", "modificationTime", "length").cast("decimal(20,0)")
    files, total = table_files(spark, root, name).agg(F.count(F.lit(1)), F.sum(each)).first()
    return hashlib.sha1(f"{files}|{total}".encode()).hexdigest()[:16]
