"""Monitoring arriving loads: rows, distinct customers and quarantined rows
per brand and hour of load time, from the extract read as a stream.

Distinct counts cannot be kept by a streaming aggregation directly, so the
stream keeps running totals per (brand, hour, customer) in the state store
(update mode) and appends each batch's changed totals, tagged with the
batch id, to a log. The report takes each group's latest totals and counts
customers per (brand, hour). Windows are hours of UTC time,
[start, start + 1 hour). There is no watermark, so late rows always count;
a replayed batch appends copies of totals already logged, which taking the
latest totals per group ignores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from segmentkit import columns as C
from segmentkit.operators.quality import validate


def start_load_monitor(stream: DataFrame, brands: DataFrame, log_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the monitoring stream; ``brands`` is the static brand dimension."""
    checked = validate(stream, brands)
    totals = (checked.groupBy("brand_id", F.window(C.LOADED_AT, "1 hour").start.alias("window_start"),
                              "customer_number")
                     .agg(F.count(F.lit(1)).alias("rows"), F.count_if("quarantined").alias("quarantined")))

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(log_path)

    writer = (totals.writeStream.outputMode("update").foreachBatch(append_batch)
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_load_monitor(spark: SparkSession, log_path: str) -> DataFrame:
    """Rows, distinct customers and quarantined rows per brand and load hour."""
    log = spark.read.parquet(log_path)
    group = ["brand_id", "window_start", "customer_number"]
    latest = log.groupBy(*group).agg(F.max_by(F.struct("rows", "quarantined"), "batch_id").alias("t"))
    return (latest.groupBy("brand_id", "window_start")
                  .agg(F.sum("t.rows").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
                       F.sum("t.quarantined").alias("quarantined")))
