"""The dated snapshot job: source snapshot, model snapshot and enrichment for one date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.plans.base import (
    DEFAULT_AS_OF,
    ENRICHED_SNAPSHOT,
    MODEL_SNAPSHOT,
    SOURCE_SNAPSHOT,
    enrich_snapshot,
    snapshot_root,
)
from segmentkit.sources.snapshots import read_snapshot

SNAPSHOT_NAMES = (("source", SOURCE_SNAPSHOT), ("model", MODEL_SNAPSHOT), ("enriched", ENRICHED_SNAPSHOT))


def run_snapshot_job(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> None:
    """Publish the three dated snapshots; each replaces its predecessor all-or-nothing.

    A run stopped at any point leaves every snapshot either at its previous
    complete version or at the new complete one; running again publishes all
    three completely, so a rerun ends as one clean run would.
    """
    enrich_snapshot(spark, root, as_of)


def snapshot_job_restart(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the snapshot job for ``as_of`` and report each published snapshot's row count."""
    run_snapshot_job(spark, root, as_of)
    out = snapshot_root(spark, root)
    counts = None
    for label, name in SNAPSHOT_NAMES:
        part = (read_snapshot(spark, out, name, as_of)
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(label).alias("name"), F.lit(as_of).alias("as_of"), "rows"))
        counts = part if counts is None else counts.unionByName(part)
    return counts
