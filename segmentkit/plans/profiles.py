"""Profiling jobs over the extract, the model snapshot and the enriched snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from segmentkit import columns as C
from segmentkit.operators import profiling as P
from segmentkit.plans.base import CURRENT, NUMERIC_SNAPSHOT_COLUMNS, enriched_rows, model_rows
from segmentkit.sources.tables import read_table

REPORT_BRAND = "040"
DRILLDOWN_SEGMENT = "Net klant"


def _enriched(spark: SparkSession, root: str, bands: bool = False) -> DataFrame:
    snap, _ = model_rows(spark, root, bands=bands)
    return enriched_rows(spark, root, snap)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Position, Spark type, numeric/categorical role and 0/1-flag test of every extract column."""
    return P.column_profile(read_table(spark, root, CURRENT), C.EDM_PREFIX)


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    """SQL nulls per column of the current extract, with their share of all rows."""
    return P.missing_values(read_table(spark, root, CURRENT))


def coercion_failures(spark: SparkSession, root: str) -> DataFrame:
    """Raw values of the model measures that are present but do not read as numbers."""
    return P.coercion_failures(read_table(spark, root, CURRENT), C.MODEL_MEASURES)


def flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Zeros and ones of each 0/1 column among the snapshot's model columns."""
    snap, _ = model_rows(spark, root)
    return P.flag_counts(snap, C.MODEL_MEASURES + C.CHANNEL_DUMMIES)


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct non-missing values of each model measure."""
    snap, _ = model_rows(spark, root)
    return P.distinct_values(snap, C.MODEL_MEASURES)


VALUE_COUNT_COLUMNS = ("brand_id", "channel") + C.REPORT_TEXT


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per exact level of brand, channel and the text household attributes."""
    return P.value_counts(read_table(spark, root, CURRENT), VALUE_COUNT_COLUMNS)


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of each numeric snapshot column."""
    snap, _ = model_rows(spark, root)
    return P.describe(snap, NUMERIC_SNAPSHOT_COLUMNS)


def approx_describe(spark: SparkSession, root: str) -> DataFrame:
    """describe_features with approximate, memory-bounded quartiles for very large extracts."""
    snap, _ = model_rows(spark, root)
    return P.describe(snap, NUMERIC_SNAPSHOT_COLUMNS, exact=False, names=("feature", "stddev"))


def min_max_mean(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and mean of each model measure."""
    snap, _ = model_rows(spark, root)
    return P.min_max_mean(snap, C.MODEL_MEASURES)


def feature_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width 20-bin histogram of each model measure that is not a 0/1 flag."""
    snap, _ = model_rows(spark, root)
    return P.histogram(snap, C.MODEL_MEASURES, bins=20)


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns of the enriched snapshot."""
    enriched = _enriched(spark, root)
    return P.correlation_matrix(enriched, _numeric_columns(enriched))


def trait_association(spark: SparkSession, root: str) -> DataFrame:
    """Strength of association between every two categorical traits of the extract."""
    return P.trait_association(read_table(spark, root, CURRENT), ("channel", *C.EDM_ATTRIBUTES))


def segment_correlations(spark: SparkSession, root: str, segment: str = DRILLDOWN_SEGMENT) -> DataFrame:
    """Correlations of the numeric columns within one tenure segment of the enriched snapshot."""
    enriched = _enriched(spark, root, bands=True)
    cols = [c for c in _numeric_columns(enriched)]
    return P.correlation_matrix(enriched.where(F.col("tenure_band") == segment), cols)


def _brand_rows(spark: SparkSession, root: str, brand: str) -> DataFrame:
    return _enriched(spark, root).where(F.col("brand_id") == brand)


def brand_value_counts(spark: SparkSession, root: str, brand: str = REPORT_BRAND) -> DataFrame:
    """Distribution report, text part: rows per level of each text attribute for one brand."""
    return P.value_counts(_brand_rows(spark, root, brand), C.REPORT_TEXT, group_name="feature")


def brand_density_bins(spark: SparkSession, root: str, brand: str = REPORT_BRAND) -> DataFrame:
    """Distribution report, numeric part: automatically binned histogram per trait for one brand."""
    table, _ = P.density_bins(_brand_rows(spark, root, brand), C.REPORT_NUMERIC)
    return table


def brand_density_curve(spark: SparkSession, root: str, brand: str = REPORT_BRAND) -> DataFrame:
    """Gaussian kernel density curve of each numeric trait, scaled onto its histogram."""
    rows = _brand_rows(spark, root, brand)
    _, layout = P.density_bins(rows, C.REPORT_NUMERIC)
    return P.density_curve(rows, layout)


TOP_LEVEL_EXCLUDE = ("account_note",)


def approx_top_levels(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Most frequent levels of each text column with bounded-memory count estimates."""
    raw = read_table(spark, root, CURRENT)
    return P.approx_top_levels(raw, P.text_columns(raw, TOP_LEVEL_EXCLUDE), k=k)


# Theta sketch size: exact up to 2^16 values, then a relative standard error of about 0.4 %.
SKETCH_LG_K = 16


def approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers and households per brand, in one pass with bounded memory."""
    def distinct(column: str):
        return F.theta_sketch_estimate(F.theta_sketch_agg(column, SKETCH_LG_K)).cast("bigint")

    return read_table(spark, root, CURRENT).groupBy("brand_id").agg(
        distinct("customer_number").alias("customers"), distinct("household_id").alias("households"))
