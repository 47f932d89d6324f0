"""The whole segmentation of one date, from the catalog table to the campaign team's export."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit import columns as C
from segmentkit.operators.relational import enrich_join, filter_segment
from segmentkit.plans.base import CURRENT, DEFAULT_AS_OF, fit_base, prepare
from segmentkit.plans.model import EXPORT_SEGMENT, clustered
from segmentkit.plans.segments import passport_of
from segmentkit.session import job_folder
from segmentkit.sources.snapshots import current_version, new_version, stamp, switch_version
from segmentkit.sources.tables import table_scan

TABLES = ("model", "clusters", "enriched", "passport", "export")


def segmentation_refresh(spark: SparkSession, root: str, table: str = CURRENT, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Segment the catalog table ``table`` and publish five tables for ``as_of``; return their row counts.

    They are the model snapshot, the same rows with their cluster, those rows
    with household attributes, the clusters' passport and the export of
    cluster 1. All are written below one version folder and become current
    together, so readers never see tables of two clusterings. ``root`` names
    the workspace folder; an unknown table fails the job.
    """
    extract = table_scan(spark, table)
    pre = prepare(extract)
    fit = fit_base(pre, scaler=True)
    folder, leaf, version = job_folder(spark, root, "segmentation"), stamp(as_of), new_version()

    def publish(name: str, rows: DataFrame) -> DataFrame:
        path = f"{folder}/{leaf}/{version}/{name}"
        rows.write.parquet(path)
        return spark.read.parquet(path)

    clusters = publish("clusters", clustered(fit.with_bands(fit.snapshot(pre)), fit))
    publish("model", clusters.select(*C.SNAPSHOT_COLUMNS))
    enriched = publish("enriched", enrich_join(clusters, extract, C.KEYS))
    publish("passport", passport_of(enriched.withColumn("segment", F.col("cluster")))[0])
    publish("export", filter_segment(enriched, "cluster", EXPORT_SEGMENT))
    switch_version(spark, folder, leaf, version)
    counts = [read_refreshed(spark, root, name, as_of).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("name"), F.lit(as_of).alias("as_of"), "rows") for name in TABLES]
    return reduce(DataFrame.unionByName, counts)


def read_refreshed(spark: SparkSession, root: str, name: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One of the tables that the refresh of ``as_of`` published."""
    version = current_version(spark, job_folder(spark, root, "segmentation"), stamp(as_of))
    if version is None:
        raise FileNotFoundError(f"no segmentation has been published for {as_of.isoformat()}")
    return spark.read.parquet(f"{version}/{name}")
