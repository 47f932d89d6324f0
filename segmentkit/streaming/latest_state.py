"""Live latest-version table of an extract arriving as a stream of load batches.

The stream is aggregated per customer-brand with ``max_by(row, loaded_at)``
in Spark's state store (update mode): each micro-batch emits the current
latest version of every key it touched. ``foreachBatch`` appends those rows,
tagged with the batch id, to a change-log table. Reading the live table
resolves each key to its row with the greatest load time. From time to time
the log so far is folded into a table of one row per key, so that a read
resolves that table and the batches since, however long the stream has run.

Why this survives stops and replays: offsets and state are checkpointed, so
a restart continues where the last committed batch ended; a batch that is
replayed after a crash appends rows identical to ones already there, and
resolution by greatest load time ignores such copies. A row arriving with
an older load time than the stored one never wins, and no row is dropped
for being late (there is no watermark). The state holds one row per key,
spread over the shuffle partitions; for very large extracts use the RocksDB
state store provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmentkit import columns as C
from segmentkit.operators.quality import latest_versions
from segmentkit.sources.snapshots import current_version, write_table


def start_latest_state(stream: DataFrame, table_path: str, checkpoint: str, keys: Sequence[str] = C.KEYS,
                       ts: str = C.LOADED_AT, available_now: bool = True) -> StreamingQuery:
    """Start the upsert stream; returns the running query."""
    columns = stream.columns
    others = [c for c in columns if c not in keys]
    latest = stream.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(ts)).alias("_row"))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*columns)
        rows.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(table_path)

    writer = (latest.writeStream.outputMode("update").foreachBatch(append_batch)
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _unfolded(spark: SparkSession, table_path: str) -> tuple[DataFrame | None, DataFrame]:
    """The folded table, if there is one, and the log's batches since."""
    log, path = spark.read.parquet(table_path), current_version(spark, f"{table_path}_folded", "latest")
    if path is None:
        return None, log
    folded = spark.read.parquet(path)
    return folded, log.where(F.col("batch_id") > (folded.agg(F.max("batch_id")).first()[0] or 0))


def read_latest_state(spark: SparkSession, table_path: str, columns: Sequence[str], keys: Sequence[str] = C.KEYS,
                      ts: str = C.LOADED_AT) -> DataFrame:
    """The live table: one row per key, the version with the greatest load time."""
    folded, log = _unfolded(spark, table_path)
    rows = log.select(*columns) if folded is None else folded.select(*columns).unionByName(log.select(*columns))
    return latest_versions(rows, keys, ts, count_versions=None)


def fold_latest_state(spark: SparkSession, table_path: str, columns: Sequence[str], keys: Sequence[str] = C.KEYS,
                      ts: str = C.LOADED_AT, batches: int = 20) -> bool:
    """Fold the log once ``batches`` batches have come since the last time. Call it while the stream is stopped."""
    _, log = _unfolded(spark, table_path)
    waiting, last = log.select("batch_id").distinct().agg(F.count(F.lit(1)), F.max("batch_id")).first()
    if waiting < batches:
        return False
    rows = read_latest_state(spark, table_path, columns, keys, ts)
    write_table(rows.withColumn("batch_id", F.lit(last)), f"{table_path}_folded", "latest")
    return True
