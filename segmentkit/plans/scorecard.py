"""The monthly retention run: from a new extract to one scorecard of the customers that campaigns may use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from segmentkit import columns as C
from segmentkit.operators.quality import latest_versions
from segmentkit.plans.base import DEFAULT_AS_OF, fit_base, prepare, snapshot_root
from segmentkit.plans.model import fit_kmeans
from segmentkit.plans.prior import saved_leave_model
from segmentkit.plans.quality import quarantine_invalid_rows, read_accepted
from segmentkit.session import durable
from segmentkit.sources.snapshots import read_snapshot, write_snapshot

SCORECARD = "scorecard"


def retention_scorecard(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Consent, tenure band, segment and chance of leaving of every customer-brand with a valid row, written for ``as_of``.

    Rows that break a rule go to the quarantine table with their reasons. Of
    the others the latest version of each key counts, so an invalid correction
    leaves the version before it standing. Bands and segments are those of the
    versions kept. A rerun for the same date replaces the scorecard.
    """
    quarantine_invalid_rows(spark, root)
    accepted = prepare(read_accepted(spark, root), keep=(*C.KEYS, C.LOADED_AT))
    rows = durable(latest_versions(accepted, count_versions=None))
    rows = rows.withColumn("p_leave", saved_leave_model(spark, root).probability(rows))
    fit, kept = fit_base(rows, scaler=True), (*C.KEYS, C.LOADED_AT, "consent", "tenure_band", "p_leave")
    scaled = fit.scaler.transform(fit.with_bands(fit.snapshot(rows)), keep=kept)
    card = fit_kmeans(scaled).assign(scaled).select(*C.KEYS, C.LOADED_AT, "consent", "tenure_band", "cluster", "p_leave")
    write_snapshot(card, snapshot_root(spark, root), SCORECARD, as_of)
    return read_snapshot(spark, snapshot_root(spark, root), SCORECARD, as_of)
