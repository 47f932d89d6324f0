"""Streaming jobs over the extract's arriving load files.

Each job watches the table's files as a stream, runs until everything
present has been processed (``availableNow``) and returns the resulting
table. Checkpoints and outputs live in the workspace under the names of the
job and the table, so running a job again after files have arrived resumes
from its checkpoint and reads only the new ones. A stream reads a file once:
when one that was read has since been replaced or taken away, what it brought
can't be undone, and the job starts over in a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit import columns as C
from segmentkit.plans.base import BRANDS, CURRENT, PRIOR, prepare
from segmentkit.plans.model import prior_kmeans
from segmentkit.session import job_folder
from segmentkit.sources.snapshots import current_version, write_table
from segmentkit.sources.tables import read_table, stream_table, table_files, table_fingerprint
from segmentkit.streaming.latest_state import fold_latest_state, read_latest_state, start_latest_state
from segmentkit.streaming.load_monitor import read_load_monitor, start_load_monitor


def stream_folder(spark: SparkSession, root: str, name: str) -> str:
    """Folder of the job's checkpoint and output: the last run's, if all files it found are still the same."""
    base, files = job_folder(spark, root, f"streams/{name}_{CURRENT}"), table_files(spark, root, CURRENT)
    last, run = current_version(spark, base, "files"), None
    if last is not None:
        known = spark.read.parquet(last)
        if known.join(files, files.columns, "left_anti").isEmpty():
            run = known.first()["run"]
    run = run or uuid.uuid4().hex
    write_table(files.withColumn("run", F.lit(run)), base, "files")
    return f"{base}/{run}"


def streaming_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Live table of each customer-brand's latest version, built from the extract as a stream."""
    folder = stream_folder(spark, root, "latest_state")
    stream = stream_table(spark, root, CURRENT)
    query = start_latest_state(stream, f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    fold_latest_state(spark, f"{folder}/table", stream.columns)
    return read_latest_state(spark, f"{folder}/table", stream.columns)


def streaming_load_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct customers and quarantined rows per brand and load hour, from the stream."""
    folder = stream_folder(spark, root, "load_monitor")
    stream = stream_table(spark, root, CURRENT)
    query = start_load_monitor(stream, read_table(spark, root, BRANDS), f"{folder}/log", f"{folder}/checkpoint")
    query.awaitTermination()
    return read_load_monitor(spark, f"{folder}/log")


def segment_change_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Versions that put a customer-brand in another segment than its version before, found from the extract as a stream.

    Segments are those of the prior extract, saved with its scaling. The
    stream labels each version as it arrives. The alerts are drawn from all
    labelled versions in order of load time, so one that arrives late also
    corrects the alert after it.
    """
    fit, model = prior_kmeans(spark, root)
    saved = [(j + 1, f, c, fit.scaler.means[f], fit.scaler.stds[f])
             for j, center in enumerate(model.centers) for f, c in zip(C.MODEL_FEATURES, center)]
    models = job_folder(spark, root, "models")
    write_table(spark.createDataFrame(saved, "cluster int, feature string, center double, mean double, std double"), models, "alert_segments.parquet")

    def labelled(rows: DataFrame) -> DataFrame:
        names = (*C.KEYS, C.LOADED_AT)
        return model.assign(fit.scaler.transform(fit.snapshot(prepare(rows, keep=names)), keep=names)).select(*names, "cluster")

    folder = stream_folder(spark, root, f"segments_{table_fingerprint(spark, root, PRIOR)}")
    (labelled(stream_table(spark, root, CURRENT)).writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start(f"{folder}/versions").awaitTermination())
    before = labelled(read_table(spark, root, PRIOR)).groupBy(*C.KEYS).agg(
        F.max(C.LOADED_AT).alias(C.LOADED_AT), F.max_by("cluster", C.LOADED_AT).alias("cluster")).withColumn("arrived", F.lit(False))
    versions = spark.read.parquet(f"{folder}/versions").dropDuplicates([*C.KEYS, C.LOADED_AT]).withColumn("arrived", F.lit(True))
    previous = F.lag("cluster").over(Window.partitionBy(*C.KEYS).orderBy("arrived", C.LOADED_AT))
    moved = before.union(versions).withColumn("previous_cluster", previous).where("arrived and previous_cluster != cluster")
    alerts = moved.select(*C.KEYS, C.LOADED_AT, "previous_cluster", "cluster")
    return spark.read.parquet(write_table(alerts, job_folder(spark, root, "tables"), "segment_alerts.parquet"))
