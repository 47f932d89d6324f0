"""The model snapshot and what every later stage builds on.

``prepare`` turns the raw extract into the model snapshot's columns row by
row: measures read as numbers (text strictly, see ``functions.parsing``),
the channel replaced by six exact-match dummies. ``fit_base`` then learns,
in a single aggregation over those rows, whatever a job needs: the age mean
that fills missing ages, the tenure and signing cut points, and the
standardisation statistics of the 17 clustering features.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit import columns as C
from segmentkit.functions.parsing import parse_number, to_double
from segmentkit.operators.features import (
    QuantileBands,
    Standardizer,
    bands_fit,
    mean_fit,
    standardizer_fit,
)
from segmentkit.operators.fitting import fit_all
from segmentkit.operators.quality import latest_versions
from segmentkit.operators.relational import enrich_join
from segmentkit.session import job_folder
from segmentkit.sources.snapshots import read_snapshot, write_snapshot
from segmentkit.sources.tables import read_table

CURRENT = "retention_base"
PRIOR = "retention_base_prior"
BRANDS = "brands"

# Date of the current extract; jobs take ``as_of`` and default to it.
DEFAULT_AS_OF = dt.date(2026, 2, 28)

MODEL_SNAPSHOT = "model"
SOURCE_SNAPSHOT = "source"
ENRICHED_SNAPSHOT = "enriched"
CLUSTER_SNAPSHOT = "clusters"


def snapshot_root(spark: SparkSession, root: str) -> str:
    return job_folder(spark, root, "snapshots")


def prepare(raw: DataFrame, keep: Sequence[str] = C.KEYS) -> DataFrame:
    """Columns ``keep`` and the model snapshot's measures before the age fill, one row per extract row."""
    out = [F.col(k) for k in keep]
    for m in C.SNAPSHOT_MEASURES:
        if m in ("tenure_months", "age", "days_to_sign"):
            out.append(to_double(raw, m).alias(m))
        elif m == "orientation_score":
            dtype = raw.schema[m].dataType.simpleString()
            col = parse_number(F.col(m)) if dtype == "string" else to_double(raw, m)
            out.append(col.alias(m))
        else:
            out.append(F.col(m))
    for level, name in zip(C.CHANNEL_LEVELS, C.CHANNEL_DUMMIES):
        out.append(F.coalesce(F.col("channel") == F.lit(level), F.lit(False)).cast("int").alias(name))
    return raw.select(*out)


@dataclass(frozen=True)
class BaseFit:
    """What the later stages learn from the snapshot rows."""

    age_mean: float | None
    tenure: QuantileBands | None = None
    signing: QuantileBands | None = None
    scaler: Standardizer | None = None

    def snapshot(self, pre: DataFrame) -> DataFrame:
        """Fill missing ages with the fitted mean."""
        if self.age_mean is None:
            return pre
        return pre.withColumn("age", F.coalesce(F.col("age"), F.lit(self.age_mean).cast("double")))

    def with_bands(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            "tenure_band": self.tenure.expr(F.col("tenure_months")),
            "signing_band": self.signing.expr(F.col("days_to_sign")),
        })


def fit_base(pre: DataFrame, bands: bool = True, scaler: bool = False, exact: bool = True) -> BaseFit:
    """Learn the age mean, band cut points and (optionally) scaling in one job.

    The scaling statistics of age are those of the mean-filled column, which
    follow from the raw moments (see ``Standardizer.from_moments``).
    """
    fits = [mean_fit(pre, ["age"])]
    if bands:
        fits.append(bands_fit(pre, ["tenure_months", "days_to_sign"], exact=exact))
    if scaler:
        fits.append(standardizer_fit(pre, C.MODEL_FEATURES))
    results = fit_all(pre, *fits)
    age_mean = results[0]["age"]
    tenure = signing = std = None
    if bands:
        q = results[1]
        tenure = QuantileBands("tenure_months", *q["tenure_months"], C.TENURE_BAND_LABELS)
        signing = QuantileBands("days_to_sign", *q["days_to_sign"], C.SIGNING_BAND_LABELS)
    if scaler:
        std = Standardizer.from_moments(results[-1])
    return BaseFit(age_mean, tenure, signing, std)


def model_rows(spark: SparkSession, root: str, table: str = CURRENT, bands: bool = False,
               scaler: bool = False, exact: bool = True) -> tuple[DataFrame, BaseFit]:
    """The model snapshot rows of ``table`` (lazy) and the fitted base state."""
    pre = prepare(read_table(spark, root, table))
    fit = fit_base(pre, bands=bands, scaler=scaler, exact=exact)
    snap = fit.snapshot(pre)
    if bands:
        snap = fit.with_bands(snap)
    return snap, fit


def latest_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Each key's latest version as model snapshot columns before the age fill, with its load time.

    Rows are reduced to these columns first, so that no others are shuffled.
    """
    return latest_versions(prepare(read_table(spark, root, table), keep=(*C.KEYS, C.LOADED_AT)), count_versions=None)


def unfilled_rows(spark: SparkSession, root: str, table: str = CURRENT) -> DataFrame:
    """The model snapshot rows before the age fill, for jobs that don't use age: nothing is fitted."""
    return prepare(read_table(spark, root, table))


def enriched_rows(spark: SparkSession, root: str, left: DataFrame) -> DataFrame:
    """Model rows joined to the stored extract on customer number and brand."""
    return enrich_join(left, read_table(spark, root, CURRENT), C.KEYS)


# ------------------------------------------------------------------------ queries

def clean_base_snapshot(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Clean the current extract into the dated model snapshot and read it back.

    Mean-filled age, the kept model columns, six channel dummies, numbers
    read strictly. A rerun for the same date replaces the snapshot.
    """
    snap, _ = model_rows(spark, root)
    out = snapshot_root(spark, root)
    write_snapshot(snap, out, MODEL_SNAPSHOT, as_of)
    return read_snapshot(spark, out, MODEL_SNAPSHOT, as_of)


def source_snapshot(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Persist the whole current extract unchanged as a dated snapshot and read it back."""
    out = snapshot_root(spark, root)
    write_snapshot(read_table(spark, root, CURRENT), out, SOURCE_SNAPSHOT, as_of)
    return read_snapshot(spark, out, SOURCE_SNAPSHOT, as_of)


def read_model_snapshot(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The model snapshot written for ``as_of``; fails naming the date if there is none."""
    return read_snapshot(spark, snapshot_root(spark, root), MODEL_SNAPSHOT, as_of)


def snapshot_read_back(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Later stages start here: read the model snapshot that was published for ``as_of``.

    Fails naming the date if there is none; it never recomputes and never
    falls back to another date.
    """
    return read_model_snapshot(spark, root, as_of)


def enrich_published(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Join the model and source snapshots published for ``as_of``; write the enriched snapshot."""
    out = snapshot_root(spark, root)
    model, source = (read_snapshot(spark, out, name, as_of) for name in (MODEL_SNAPSHOT, SOURCE_SNAPSHOT))
    write_snapshot(enrich_join(model, source, C.KEYS), out, ENRICHED_SNAPSHOT, as_of)
    return read_snapshot(spark, out, ENRICHED_SNAPSHOT, as_of)


def enrich_snapshot(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Publish the source and model snapshots of ``as_of`` and, joined, the enriched one."""
    source_snapshot(spark, root, as_of)
    clean_base_snapshot(spark, root, as_of)
    return enrich_published(spark, root, as_of)


def age_mean_impute(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing ages with the mean age of all rows (repeated rows count)."""
    raw = read_table(spark, root, CURRENT)
    (means,) = fit_all(raw, mean_fit(raw, ["age"]))
    age = to_double(raw, "age")
    filled = F.coalesce(age, F.lit(means["age"]).cast("double")) if means["age"] is not None else age
    return raw.select(*C.KEYS, C.LOADED_AT, filled.alias("age_filled"))


def quantile_bands(spark: SparkSession, root: str, exact: bool = True) -> DataFrame:
    """Tenure and signing bands at the 25th and 50th percentile, per snapshot row."""
    snap, _ = model_rows(spark, root, bands=True, exact=exact)
    return snap.select(*C.KEYS, "tenure_months", "days_to_sign", "tenure_band", "signing_band")


def band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per tenure band and per signing band."""
    snap, _ = model_rows(spark, root, bands=True)
    kinds = F.array(F.struct(F.lit("tenure").alias("band"), F.col("tenure_band").alias("label")),
                    F.struct(F.lit("signing").alias("band"), F.col("signing_band").alias("label")))
    return (snap.select(F.inline(kinds)).groupBy("band", "label")
                .agg(F.count(F.lit(1)).alias("n")))


NUMERIC_SNAPSHOT_COLUMNS = ("customer_number",) + C.MODEL_MEASURES + C.CHANNEL_DUMMIES


def band_group_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of every numeric snapshot column per tenure band and per signing band (long form)."""
    snap, _ = model_rows(spark, root, bands=True)
    kinds = F.array(F.struct(F.lit("tenure").alias("band"), F.col("tenure_band").alias("label")),
                    F.struct(F.lit("signing").alias("band"), F.col("signing_band").alias("label")))
    per_band = (snap.select(F.explode(kinds).alias("k"), *NUMERIC_SNAPSHOT_COLUMNS)
                    .groupBy(F.col("k.band").alias("band"), F.col("k.label").alias("label"))
                    .agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in NUMERIC_SNAPSHOT_COLUMNS]))
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("mean"))
                     for c in NUMERIC_SNAPSHOT_COLUMNS])
    return per_band.select("band", "label", F.inline(rows))


def standardized_rows(spark: SparkSession, root: str, table: str = CURRENT) -> tuple[DataFrame, BaseFit]:
    """The 17 standardised clustering features per snapshot row, with the fitted state."""
    snap, fit = model_rows(spark, root, table, scaler=True)
    return fit.scaler.transform(snap, keep=C.KEYS), fit


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """The 17 standardised model features per row, as they enter clustering and projection."""
    z, _ = standardized_rows(spark, root)
    return z


def scaling_check(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of each standardised feature (about 0 and sqrt(n/(n-1)))."""
    z, fit = standardized_rows(spark, root)
    names = [fit.scaler.prefix + f for f in fit.scaler.features]
    agg = z.agg(*[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
                *[F.stddev_samp(n).alias(f"s_{i}") for i, n in enumerate(names)])
    rows = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"m_{i}").alias("mean"),
                              F.col(f"s_{i}").alias("std")) for i, n in enumerate(names)])
    return agg.select(F.inline(rows))


MODEL_COLUMN_LIST = C.KEYS + C.MODEL_MEASURES


def select_model_columns(spark: SparkSession, root: str, cols: Sequence[str] = MODEL_COLUMN_LIST) -> DataFrame:
    """The listed model columns in list order; an unknown name fails the job."""
    from segmentkit.operators.relational import select_columns
    return select_columns(read_table(spark, root, CURRENT), cols)


def numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Only the numeric-typed columns of the extract; fails when there are none."""
    from segmentkit.operators.relational import select_numeric
    return select_numeric(read_table(spark, root, CURRENT))


def strict_cast_check(spark: SparkSession, root: str) -> DataFrame:
    """Strict numeric reading of the 11 measures; any unreadable present value fails the job."""
    from segmentkit.operators.relational import strict_numeric
    return strict_numeric(read_table(spark, root, CURRENT), C.MODEL_MEASURES, keep=C.KEYS)


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First five model snapshot rows in key order, then the other columns, nulls first."""
    from segmentkit.operators.relational import preview
    snap, _ = model_rows(spark, root)
    return preview(snap, n)


def approx_quantile_bands(spark: SparkSession, root: str) -> DataFrame:
    """Tenure and signing bands with approximate, memory-bounded percentiles for very large extracts."""
    return quantile_bands(spark, root, exact=False).select(*C.KEYS, "tenure_band", "signing_band")


def channel_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Channel as one 0/1 indicator per distinct stored text, in long form (row, column, value)."""
    from segmentkit.operators.features import one_hot_long
    raw = read_table(spark, root, CURRENT)
    return one_hot_long(raw, [*C.KEYS, C.LOADED_AT], "channel", prefix="channel_")
