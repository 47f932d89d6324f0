"""Data quality of extracts: latest versions, duplicate keys, validation rules,
unknown levels and household consistency.

All of these are aggregations keyed by customer-brand or household. They
use ``groupBy`` with map-side partial aggregation, so a key or household
holding a large share of the rows is combined inside each task before the
shuffle instead of landing whole in one task (which a window would do).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit import columns as C
from segmentkit.functions.parsing import SCORE_TEXT, trim_ws


def latest_versions(df: DataFrame, keys: Sequence[str] = C.KEYS, ts: str = C.LOADED_AT,
                    count_versions: str | None = "n_versions") -> DataFrame:
    """One row per key: all columns of the row with the greatest ``ts``, unchanged.

    Rows equal in key and ``ts`` are copies, so which copy wins does not
    matter. ``count_versions`` adds the number of distinct ``ts`` of the key
    (null for a key that is null).
    """
    others = [c for c in df.columns if c not in keys]
    grouped = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(ts)).alias("_latest"))
    if count_versions:  # counted on narrow rows: a distinct count beside max_by would shuffle whole rows twice
        grouped = grouped.join(df.groupBy(*keys).agg(F.count_distinct(ts).alias(count_versions)), list(keys), "left")
    out = [F.col(k) for k in keys] + [F.col(f"_latest.{c}").alias(c) for c in others]
    ordered = grouped.select(*out, *([count_versions] if count_versions else []))
    return ordered.select(*df.columns, *([count_versions] if count_versions else []))


def key_duplicates(df: DataFrame, keys: Sequence[str] = C.KEYS, ts: str = C.LOADED_AT) -> DataFrame:
    """Keys held by more than one row: rows, distinct rows (null equals null), first/last load."""
    exact = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = exact.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.min(ts).alias("first_loaded"), F.max(ts).alias("last_loaded"))
    return per_key.where(F.col("n_rows") > 1)


def unknown_levels(df: DataFrame, col: str, known: Sequence[str]) -> DataFrame:
    """Distinct present values of ``col`` outside ``known`` (exact match), with row counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*known))
              .groupBy(col).agg(F.count(F.lit(1)).alias("n")))


def household_conflicts(df: DataFrame, household: str = C.HOUSEHOLD, attrs: Sequence[str] = C.EDM_ATTRIBUTES,
                        exclude: int | None = C.NO_HOUSEHOLD_MATCH, customer: str = "customer_number") -> DataFrame:
    """Households whose rows disagree on an attribute, with the disagreeing attributes.

    Two or more distinct non-null values means the minimum differs from the
    maximum, so each attribute needs only a min and a max per household:
    plain partial aggregates, no per-attribute distinct counting.
    """
    rows = df.where(F.col(household) != F.lit(exclude)) if exclude is not None else df
    aggs = [F.count_distinct(customer).alias("customers"), F.count(F.lit(1)).alias("rows")]
    for i, a in enumerate(attrs):
        aggs += [F.min(a).alias(f"lo{i}"), F.max(a).alias(f"hi{i}")]
    grouped = rows.groupBy(household).agg(*aggs)
    flags = [F.when(F.col(f"lo{i}") != F.col(f"hi{i}"), F.lit(a)) for i, a in enumerate(attrs)]
    conflicts = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (grouped.select(household, "customers", "rows", conflicts.alias("conflicts"))
                   .where(F.size("conflicts") > 0))


def _score_ok(c: Column) -> Column:
    t = trim_ws(c)
    value = F.regexp_replace(t, ",", ".").try_cast("double")
    lo, hi = C.ORIENTATION_RANGE
    return t.rlike(SCORE_TEXT) & (value >= F.lit(lo)) & (value <= F.lit(hi))


def quarantine_reasons(df: DataFrame, known_brand: Column) -> Column:
    """Array of failed rule names, in rule order; empty when the row passes.

    ``known_brand`` is a boolean column telling whether brand_id exists in
    the brands table. Nulls pass every rule.
    """
    lo, hi = C.PLAUSIBLE_AGE
    age, tenure, days = F.col("age"), F.col("tenure_months"), F.col("days_to_sign")
    score = F.col("orientation_score")
    trimmed = trim_ws(score)
    rules = [
        ("unknown_brand", F.col("brand_id").isNotNull() & ~F.coalesce(known_brand, F.lit(False))),
        ("age_range", age.isNotNull() & ((age < lo) | (age > hi))),
        ("negative_tenure", tenure.isNotNull() & (tenure < 0)),
        ("negative_days_to_sign", days.isNotNull() & (days < 0)),
        ("bad_orientation_score", score.isNotNull() & (trimmed != "") & ~F.coalesce(_score_ok(score), F.lit(False))),
        ("unknown_channel", F.col("channel").isNotNull() & ~F.col("channel").isin(*C.CHANNEL_LEVELS)),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def validate(df: DataFrame, brands: DataFrame) -> DataFrame:
    """Every row with ``reasons`` (failed rules) and ``quarantined``.

    brands is a dimension of a few rows; it is reduced to its distinct ids
    and joined with a left join, which adaptive execution broadcasts when
    small and shuffles otherwise.
    """
    ids = brands.select(F.col("brand_id").alias("_brand"), F.lit(True).alias("_known")).distinct()
    joined = df.join(ids, df["brand_id"] == ids["_brand"], "left")
    reasons = quarantine_reasons(joined, F.col("_known"))
    return (joined.select(*[df[c] for c in df.columns], reasons.alias("reasons"))
                  .withColumn("quarantined", F.size("reasons") > 0))
