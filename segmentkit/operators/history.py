"""Comparing extracts over time: changes per customer-brand, churn per brand,
brand overlap and a customer-brand master table maintained by merges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentkit import columns as C
from segmentkit.functions.stats import unpivot
from segmentkit.operators.quality import latest_versions

# Columns whose change marks a customer-brand as 'changed', in reporting order.
CHANGE_COLUMNS = (
    "times_customer",
    "tenure_months",
    "channel",
    "age",
    "has_feed_in",
    "live_contacts",
    "profile_filled",
    "online_visits",
    "consent",
    "loyalty",
    "orientation_score",
    "days_to_sign",
)


def extract_changes(prior: DataFrame, current: DataFrame, keys: Sequence[str] = C.KEYS,
                    compare: Sequence[str] = CHANGE_COLUMNS, delta: str = "tenure_months") -> DataFrame:
    """Per key in either extract: new, left, changed or unchanged, with changed columns.

    Each extract is first reduced to its latest version per key. Values
    compare as stored, null equal to null.
    """
    p = latest_versions(prior, keys, count_versions=None).select(
        *keys, *[F.col(c).alias(f"p_{c}") for c in compare], F.lit(True).alias("_in_p"))
    c = latest_versions(current, keys, count_versions=None).select(
        *keys, *[F.col(x).alias(f"c_{x}") for x in compare], F.lit(True).alias("_in_c"))
    j = p.join(c, list(keys), "full")
    both = F.col("_in_p").isNotNull() & F.col("_in_c").isNotNull()
    diffs = F.filter(F.array(*[F.when(~F.col(f"p_{x}").eqNullSafe(F.col(f"c_{x}")), F.lit(x)) for x in compare]),
                     lambda v: v.isNotNull())
    changed = F.when(both, diffs).otherwise(F.array().cast("array<string>"))
    change = (F.when(F.col("_in_p").isNull(), "new").when(F.col("_in_c").isNull(), "left")
               .when(F.size(changed) > 0, "changed").otherwise("unchanged"))
    return j.select(*keys, change.alias("change"), changed.alias("changed_columns"),
                    F.when(both, F.col(f"c_{delta}") - F.col(f"p_{delta}")).alias(f"{delta.split('_')[0]}_delta"))


def churn_summary(prior: DataFrame, current: DataFrame, brands: DataFrame,
                  keys: Sequence[str] = C.KEYS) -> DataFrame:
    """Customer-brands kept, gained and lost per brand, retired brands included.

    Both extracts are tagged and unioned, reduced to one row per key in a
    single aggregation, then counted per brand; brands are attached last.
    """
    tagged = (prior.select(*keys, F.lit(1).alias("_p"), F.lit(0).alias("_c"))
              .unionByName(current.select(*keys, F.lit(0).alias("_p"), F.lit(1).alias("_c"))))
    per_key = tagged.groupBy(*keys).agg(F.max("_p").alias("in_p"), F.max("_c").alias("in_c"))
    per_brand = per_key.groupBy("brand_id").agg(
        F.sum("in_p").alias("prior_keys"), F.sum("in_c").alias("current_keys"),
        F.count_if((F.col("in_p") == 1) & (F.col("in_c") == 1)).alias("kept"),
        F.count_if((F.col("in_p") == 0) & (F.col("in_c") == 1)).alias("gained"),
        F.count_if((F.col("in_p") == 1) & (F.col("in_c") == 0)).alias("lost"))
    out = brands.select("brand_id", "brand_name").join(per_brand, "brand_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "brand_id", "brand_name",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("prior_keys", "current_keys", "kept",
                                                                         "gained", "lost")],
    ).withColumn("churn_rate", F.when(F.col("prior_keys") > 0, F.col("lost") / F.col("prior_keys")))


def churn_by_trait(prior: DataFrame, current: DataFrame, traits: Sequence[str], keys: Sequence[str] = C.KEYS) -> DataFrame:
    """Keys of ``prior`` (one row each) and those missing from ``current``, per level of each text trait.

    ``lift`` compares a level's churn rate with that of all keys.
    """
    still = current.select(*keys).distinct().withColumn("_still", F.lit(True))
    tagged = prior.select(*keys, *traits).join(still, list(keys), "left").withColumn("_lost", F.col("_still").isNull().cast("long"))
    levels = unpivot(tagged, ["_lost"], traits, "feature", "level", "string")
    counts = levels.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("customers"), F.sum("_lost").alias("lost"))
    every = Window.partitionBy("feature")
    rate = F.col("lost") / F.col("customers")
    overall = F.sum("lost").over(every) / F.sum("customers").over(every)
    return counts.select("feature", "level", "customers", "lost", rate.alias("churn_rate"),
                         F.when(overall > 0, rate / overall).alias("lift"))


def brand_overlap(df: DataFrame, customer: str = "customer_number", brand: str = "brand_id") -> DataFrame:
    """Customers per distinct brand set (sorted brand ids held)."""
    sets = df.groupBy(customer).agg(F.array_sort(F.collect_set(brand)).alias("brand_set"))
    return sets.groupBy("brand_set").agg(F.count(F.lit(1)).alias("customers"))


MASTER_EXTRA = ("status", "first_seen", "last_seen")


def merge_master(master: DataFrame | None, extract: DataFrame, extract_time, keys: Sequence[str] = C.KEYS,
                 ts: str = C.LOADED_AT) -> DataFrame:
    """Merge one extract into the customer-brand master table.

    The extract is reduced to each key's latest version. A new key is
    inserted; a present key takes the new version only when its load time is
    later, so merging an older extract afterwards never overwrites newer
    data, and merging the same extract twice changes nothing. first_seen is
    the earliest load time seen; ``_last_extract`` records the latest extract
    (by ``extract_time``) holding the key, from which status follows:
    'active' when that is the newest extract merged, else 'left'.
    """
    data_cols = [c for c in extract.columns]
    others = [c for c in data_cols if c not in keys]
    latest = extract.groupBy(*keys).agg(F.max_by(F.struct(*others), ts).alias("_row"), F.min(ts).alias("_first"))
    incoming = latest.select(*keys, "_row.*", "_first", F.lit(extract_time).cast("timestamp").alias("_extract"))
    if master is None:
        merged = incoming.select(*data_cols, F.col("_first").alias("first_seen"),
                                 F.col("_extract").alias("_last_extract"))
    else:
        m = master.select(*keys, F.struct(*others).alias("_m"), F.col("first_seen").alias("_m_first"),
                          F.col("_last_extract").alias("_m_last"))
        n = incoming.select(*keys, F.struct(*others).alias("_n"), "_first", "_extract")
        j = m.join(n, list(keys), "full")
        take_new = F.col("_m").isNull() | (F.col("_n").isNotNull() & (F.col(f"_n.{ts}") > F.col(f"_m.{ts}")))
        row = F.when(take_new, F.col("_n")).otherwise(F.col("_m"))
        merged = j.select(*keys, row.alias("_row"),
                          F.least("_m_first", "_first").alias("first_seen"),
                          F.greatest("_m_last", "_extract").alias("_last_extract"))
        merged = merged.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others], "first_seen",
                               "_last_extract").select(*data_cols, "first_seen", "_last_extract")
    return merged


def master_view(master: DataFrame, ts: str = C.LOADED_AT) -> DataFrame:
    """The master table as users read it: data columns, status, first_seen, last_seen."""
    newest = master.agg(F.max("_last_extract")).first()[0]
    data_cols = [c for c in master.columns if c not in ("first_seen", "_last_extract")]
    status = F.when(F.col("_last_extract") == F.lit(newest), "active").otherwise("left")
    return master.select(*data_cols, status.alias("status"), "first_seen", F.col(ts).alias("last_seen"))


def merge_history(history: DataFrame | None, extract: DataFrame, keys: Sequence[str] = C.KEYS, ts: str = C.LOADED_AT) -> DataFrame:
    """All versions seen so far, each with ``valid_to``: when the next one, or the key's departure, replaced it.

    A version is a key with a load time; of copies the extract's counts. The
    last version of a key that ``extract`` holds is open (null). A key missing
    from it has left: when the extract began to load, or with its last version
    if that is later. Merging the same extract again changes nothing. Whole
    rows are dealt by key once, which serves every later step.
    """
    names = extract.columns
    versions = extract.select(*names, F.lit(None).cast("timestamp").alias("valid_to"), F.lit(1).alias("_new"))
    if history is not None:
        versions = versions.union(history.select(*names, "valid_to", F.lit(0).alias("_new")))
    copies = Window.partitionBy(*keys, ts).orderBy(F.desc("_new"))
    one = versions.repartition(*keys).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    began = extract.agg(F.min(ts)).first()[0]
    later, key = F.lead(ts).over(Window.partitionBy(*keys).orderBy(ts)), Window.partitionBy(*keys)
    left = F.coalesce("valid_to", F.greatest(F.lit(began).cast("timestamp"), F.col(ts)))
    marked = one.withColumn("_next", later).withColumn("_held", F.max("_new").over(key))
    return marked.select(*names, F.coalesce("_next", F.when(F.col("_held") == 0, left)).alias("valid_to"))
