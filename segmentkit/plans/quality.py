"""Data quality and extract history jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit import columns as C
from segmentkit.operators import history as H
from segmentkit.operators import quality as Q
from segmentkit.operators.features import impute_category, quantile_band
from segmentkit.plans.base import BRANDS, CURRENT, PRIOR
from segmentkit.session import job_folder
from segmentkit.sources.snapshots import current_version, write_table
from segmentkit.sources.tables import read_table

ACCEPTED, QUARANTINED, MASTER = "retention_accepted.parquet", "retention_quarantined.parquet", "customer_master.parquet"
HISTORY = "customer_history.parquet"


def latest_record_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One current row per customer and brand (latest load wins), written as a table."""
    out = job_folder(spark, root, "tables")
    latest = Q.latest_versions(read_table(spark, root, CURRENT))
    path = write_table(latest, out, "retention_latest.parquet")
    return spark.read.parquet(path)


def key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Customer-brand keys held by more than one row, with distinct rows and load times."""
    return Q.key_duplicates(read_table(spark, root, CURRENT))


def channel_unknown_levels(spark: SparkSession, root: str) -> DataFrame:
    """Channel texts outside the six known levels, which the dummies would treat as none."""
    return Q.unknown_levels(read_table(spark, root, CURRENT), "channel", C.CHANNEL_LEVELS)


def household_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Matched households whose customers disagree on a household attribute."""
    return Q.household_conflicts(read_table(spark, root, CURRENT))


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Validate every row; write accepted and quarantined rows as two tables, and return both.

    Either table may be empty; together they hold every row of the extract.
    """
    validated = Q.validate(read_table(spark, root, CURRENT), read_table(spark, root, BRANDS))
    out = job_folder(spark, root, "tables")
    write_table(validated.where("not quarantined").drop("quarantined"), out, ACCEPTED)
    write_table(validated.where("quarantined").drop("quarantined"), out, QUARANTINED)
    both = (read_accepted(spark, root).withColumn("quarantined", F.lit(False))
            .unionByName(read_quarantined(spark, root).withColumn("quarantined", F.lit(True))))
    return both.select(*validated.columns)


def _written(spark: SparkSession, folder: str, leaf: str) -> DataFrame:
    path = current_version(spark, folder, leaf)
    if path is None:
        raise FileNotFoundError(f"no table {folder}/{leaf} has been written yet")
    return spark.read.parquet(path)


def read_accepted(spark: SparkSession, root: str) -> DataFrame:
    """The rows that the last validation run accepted; their reasons are empty."""
    return _written(spark, job_folder(spark, root, "tables"), ACCEPTED)


def read_quarantined(spark: SparkSession, root: str) -> DataFrame:
    """The rows that the last validation run quarantined, with the rules each broke."""
    return _written(spark, job_folder(spark, root, "tables"), QUARANTINED)


def extract_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per customer-brand: new, left, changed or unchanged between the two extracts."""
    return H.extract_changes(read_table(spark, root, PRIOR), read_table(spark, root, CURRENT))


def churn_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customer-brands kept, gained and lost per brand, with the churn rate."""
    brands = read_table(spark, root, BRANDS)
    known = brands.select("brand_id")
    prior = read_table(spark, root, PRIOR).join(known, "brand_id", "left_semi")
    current = read_table(spark, root, CURRENT).join(known, "brand_id", "left_semi")
    return H.churn_summary(prior, current, brands)


def churn_by_trait(spark: SparkSession, root: str) -> DataFrame:
    """Share of customer-brands that left since the prior extract, per level of each trait."""
    prior = Q.latest_versions(read_table(spark, root, PRIOR), count_versions=None)
    prior = quantile_band(prior, "tenure_months", C.TENURE_BAND_LABELS, "tenure_band")
    traits = ("channel", *C.PASSPORT_FLAGS, *C.EDM_ATTRIBUTES, "tenure_band")
    return H.churn_by_trait(impute_category(prior, traits), read_table(spark, root, CURRENT), traits)


def brand_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Customers holding both brands versus one brand only."""
    return H.brand_overlap(read_table(spark, root, CURRENT))


def _extract_time(df: DataFrame):
    return df.agg(F.max(C.LOADED_AT)).first()[0]


def merge_into_master(spark: SparkSession, master_root: str, extract: DataFrame, start_empty: bool = False) -> str:
    """Merge one extract into the persistent master table and publish the new version.

    The new version is written next to the old one and swapped in only when
    complete, so a merge that stops leaves the previous version readable and
    can simply be run again. A missing master is an error unless the caller
    asks to start from an empty one.
    """
    master = None if start_empty else _written(spark, master_root, MASTER)
    merged = H.merge_master(master, extract, _extract_time(extract))
    return write_table(merged, master_root, MASTER)


def customer_master_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Build the customer-brand master from empty: merge the prior, then the current extract."""
    master_root = job_folder(spark, root, "master")
    merge_into_master(spark, master_root, read_table(spark, root, PRIOR), start_empty=True)
    path = merge_into_master(spark, master_root, read_table(spark, root, CURRENT))
    return H.master_view(spark.read.parquet(path))


def merge_into_history(spark: SparkSession, folder: str, extract: DataFrame, start_empty: bool = False) -> str:
    """Merge one extract into the persistent history table; a merge that stops leaves the previous version in place."""
    history = None if start_empty else _written(spark, folder, HISTORY)
    return write_table(H.merge_history(history, extract), folder, HISTORY)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every customer-brand over both extracts, with the time until which it was valid."""
    folder = job_folder(spark, root, "history")
    merge_into_history(spark, folder, read_table(spark, root, PRIOR), start_empty=True)
    return spark.read.parquet(merge_into_history(spark, folder, read_table(spark, root, CURRENT)))
