"""Segment explanation jobs.

The passport family runs on the enriched snapshot with the tenure band as
the segment label, so its results are fixed by the data; the same
operators run unchanged on k-means cluster labels (see ``plans.model``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from segmentkit import columns as C
from segmentkit.functions.parsing import to_double
from segmentkit.operators import segments as S
from segmentkit.operators.features import (
    impute_category,
    impute_group_mean,
    median_fit,
    medians_to_fill,
    vocabulary_frame,
)
from segmentkit.operators.fitting import fit_all
from segmentkit.plans.base import CURRENT, enriched_rows, model_rows, unfilled_rows
from segmentkit.session import durable
from segmentkit.sources.tables import read_table

SEGMENT = "tenure_band"
CHOSEN_SEGMENT = "Net klant"
TYPICAL_FEATURES = C.PASSPORT_FLAGS + C.EDM_ATTRIBUTES


def _segment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows carrying the tenure band as ``segment``."""
    snap, _ = model_rows(spark, root, bands=True)
    return enriched_rows(spark, root, snap).withColumn("segment", F.col(SEGMENT))


def _filled_flags(rows: DataFrame, exact: bool = True) -> DataFrame:
    (medians,) = fit_all(rows, median_fit(rows, C.PASSPORT_FLAGS, exact))
    return medians_to_fill(medians).transform(rows)


def _traits(rows: DataFrame) -> DataFrame:
    """Segment and traits of enriched rows, stored: every statistic reads them, and the join above runs once."""
    return durable(rows.select("segment", *TYPICAL_FEATURES))


def prepare_segment_rows(rows: DataFrame) -> tuple[DataFrame, S.Segments]:
    """Rows carrying ``segment``: flags median-filled, attributes as text ('Onbekend' when missing)."""
    prepared = impute_category(_filled_flags(_traits(rows)), C.EDM_ATTRIBUTES)
    return prepared, S.Segments.of(prepared, "segment")


def passport_of(rows: DataFrame) -> tuple[DataFrame, S.Segments]:
    """Passport (segment, feature, score, heat) of enriched rows carrying ``segment``."""
    prepared, seg = prepare_segment_rows(rows)
    numeric = S.zscore_wide(prepared, seg, C.PASSPORT_FLAGS)
    categorical = S.lift_wide(prepared, seg, C.EDM_ATTRIBUTES)
    return S.passport(numeric, categorical, seg), seg


def _prepared(spark: SparkSession, root: str) -> tuple[DataFrame, S.Segments]:
    return prepare_segment_rows(_segment_rows(spark, root))


def median_impute(spark: SparkSession, root: str) -> DataFrame:
    """The four passport flags as double, nulls set to each column's median."""
    rows = enriched_rows(spark, root, unfilled_rows(spark, root))
    return _filled_flags(rows).select(*C.KEYS, C.LOADED_AT, *C.PASSPORT_FLAGS)


def approx_median_impute(spark: SparkSession, root: str) -> DataFrame:
    """median_impute with approximate, memory-bounded medians for very large extracts."""
    rows = enriched_rows(spark, root, unfilled_rows(spark, root))
    return _filled_flags(rows, exact=False).select(*C.KEYS, *C.PASSPORT_FLAGS)


def category_impute(spark: SparkSession, root: str) -> DataFrame:
    """The 15 household attributes as text levels, missing values labelled 'Onbekend'."""
    rows = enriched_rows(spark, root, unfilled_rows(spark, root))
    return impute_category(rows, C.EDM_ATTRIBUTES).select(*C.KEYS, C.LOADED_AT, *C.EDM_ATTRIBUTES)


def edm_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """One-hot vocabulary of the household attributes: every level and its indicator name."""
    rows = impute_category(enriched_rows(spark, root, unfilled_rows(spark, root)), C.EDM_ATTRIBUTES)
    return vocabulary_frame(rows, C.EDM_ATTRIBUTES).select("feature", "level", "position", "column")


def cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and percentage share per segment, in label order."""
    snap, _ = model_rows(spark, root, bands=True)
    return S.sizes(snap, SEGMENT)


def cluster_personas(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each model feature per segment in original units."""
    snap, _ = model_rows(spark, root, bands=True)
    seg = S.Segments.of(snap, SEGMENT)
    return S.personas(snap, seg, C.MODEL_FEATURES)


def cluster_age_impute(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing age with the mean age of the row's own segment."""
    raw = read_table(spark, root, CURRENT)
    _, fit = model_rows(spark, root, bands=True)
    labelled = raw.select(*C.KEYS, C.LOADED_AT, to_double(raw, "age").alias("age"),
                          fit.tenure.expr(to_double(raw, "tenure_months")).alias("segment"))
    filled = impute_group_mean(labelled, "age", "segment", "age_filled")
    return filled.select(*C.KEYS, C.LOADED_AT, "segment", "age_filled")


def cluster_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Each segment's mean of the four flags against the overall mean, in population deviations."""
    rows, seg = _prepared(spark, root)
    return S.zscores(rows, seg, C.PASSPORT_FLAGS)


def cluster_lift(spark: SparkSession, root: str) -> DataFrame:
    """Prevalence, lift and log-lift of each household-attribute level in each segment."""
    rows, seg = _prepared(spark, root)
    return S.lift(rows, seg, C.EDM_ATTRIBUTES)


def _passport(spark: SparkSession, root: str) -> tuple[DataFrame, S.Segments]:
    return passport_of(_segment_rows(spark, root))


def tenure_passport(spark: SparkSession, root: str) -> DataFrame:
    """Segment passport: z-score or log-lift per segment and trait, with min-max heat across segments."""
    passport, _ = _passport(spark, root)
    return passport.select("segment", "feature", "score", "heat")


def passport_top_features(spark: SparkSession, root: str, chosen: str = CHOSEN_SEGMENT, n: int = 20) -> DataFrame:
    """The top n passport traits of one segment, with every segment's score and heat."""
    passport, seg = _passport(spark, root)
    return S.top_features(passport, seg, chosen, n)


def cluster_activation(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each transformed trait per segment: standardised flags and one-hot levels."""
    rows, seg = _prepared(spark, root)
    numeric = S.zscore_wide(rows, seg, C.PASSPORT_FLAGS, zero_when_constant=True)
    categorical = S.lift_wide(rows, seg, C.EDM_ATTRIBUTES)
    return S.activation(numeric, categorical, seg)


def cluster_typical_values(spark: SparkSession, root: str) -> DataFrame:
    """Per segment, the most common value of each text trait and the mean of each numeric one."""
    rows = _traits(_segment_rows(spark, root))
    seg = S.Segments.of(rows, "segment")
    text = [c for c in TYPICAL_FEATURES if isinstance(rows.schema[c].dataType, StringType)]
    numeric = [c for c in TYPICAL_FEATURES if isinstance(rows.schema[c].dataType, NumericType)]
    return S.typical_values(rows, seg, text, numeric)
