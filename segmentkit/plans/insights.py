"""Jobs that explain segments and follow customers over time: survival, household data as of each load,
trait combinations, cluster rules and the model-ready feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit import columns as C
from segmentkit.operators.as_of import fill_as_of
from segmentkit.operators.combinations import trait_combinations
from segmentkit.operators.features import category_text, feature_matrix, quantile_band
from segmentkit.operators.quality import latest_versions
from segmentkit.operators.rules import rules_for
from segmentkit.operators.survival import survival_curves
from segmentkit.plans.base import CURRENT, PRIOR, latest_rows, model_rows, standardized_rows
from segmentkit.plans.model import fit_kmeans, kmeans_segment_rows
from segmentkit.session import durable, job_folder
from segmentkit.sources.snapshots import write_table
from segmentkit.sources.tables import read_table


def tenure_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers still there after each month of tenure, per brand and k-means segment.

    Customers of the prior extract are followed up to the current one, where
    those missing have left. 'all' stands for all segments together.
    """
    z, fit = standardized_rows(spark, root, PRIOR)
    model = fit_kmeans(z, spark=spark, root=root, table=PRIOR)
    snap = fit.snapshot(latest_rows(spark, root, PRIOR))
    raw = [F.col("tenure_months").alias("start")]
    labelled = model.assign(fit.scaler.transform(snap, keep=[*C.KEYS, *raw])).select(*C.KEYS, "start", F.col("cluster").cast("string").alias("segment"))
    now = latest_versions(read_table(spark, root, CURRENT).select(*C.KEYS, C.LOADED_AT, "tenure_months"), count_versions=None)
    followed = labelled.join(now.select(*C.KEYS, F.col("tenure_months").alias("end"), F.lit(True).alias("_still")), list(C.KEYS), "left")
    lost = F.col("_still").isNull()
    spells = followed.select("brand_id", F.explode(F.array(F.lit("all"), "segment")).alias("segment"), F.col("start").cast("int").alias("start"),
                             F.when(lost, F.col("start") + 1).otherwise(F.col("end")).cast("int").alias("end"), lost.alias("lost"))
    return survival_curves(spells, ["brand_id", "segment"])


def household_as_of_load(spark: SparkSession, root: str) -> DataFrame:
    """Every customer version of both extracts with the household attributes known when it was loaded."""
    columns = (*C.KEYS, C.LOADED_AT, C.HOUSEHOLD, *C.EDM_ATTRIBUTES)
    both = [read_table(spark, root, table).select(F.lit(name).alias("extract"), *columns) for table, name in ((PRIOR, "prior"), (CURRENT, "current"))]
    return fill_as_of(both[0].unionByName(both[1]), C.HOUSEHOLD, C.LOADED_AT, C.EDM_ATTRIBUTES, no_group=C.NO_HOUSEHOLD_MATCH)


def segment_trait_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Combinations of traits that at least a tenth of a tenure segment's customers share, with their lift."""
    latest = latest_versions(read_table(spark, root, CURRENT), count_versions=None)
    banded = quantile_band(latest, "tenure_months", C.TENURE_BAND_LABELS, "segment")
    traits = (*C.PASSPORT_FLAGS, *C.EDM_ATTRIBUTES)
    return trait_combinations(durable(banded.select("segment", *[category_text(banded, t).alias(t) for t in traits])), "segment", traits)


def cluster_rules(spark: SparkSession, root: str, depth: int = 4) -> DataFrame:
    """Rules on the model measures that describe the k-means clusters, with how well each fits.

    Missing measures count as the column's mean, as they do in clustering.
    """
    snap, fit = model_rows(spark, root, scaler=True)
    model = fit_kmeans(fit.scaler.transform(snap, keep=C.KEYS), spark=spark, root=root)
    labelled = model.assign(fit.scaler.transform(snap, keep=C.MODEL_FEATURES))
    means = {f: F.lit(fit.scaler.means[f] or 0.0) for f in C.MODEL_FEATURES}
    rows = durable(labelled.select(*[F.coalesce(F.col(f).cast("double"), means[f]).alias(f) for f in C.MODEL_FEATURES], "cluster"))
    groups = rules_for(rows, C.MODEL_FEATURES, "cluster", depth)
    sizes = [sum(g.counts[j] for g in groups) for j in range(model.k)]
    out = []
    for number, g in enumerate(groups, 1):
        hits = max(g.counts)
        cluster = g.counts.index(hits)
        out.append((number, cluster + 1, g.conditions, sum(g.counts), hits, hits / sum(g.counts), hits / sizes[cluster]))
    return spark.createDataFrame(out, "rule int, cluster int, conditions array<struct<feature:string,op:string,value:double>>, "
                                      "n long, hits long, precision double, coverage double")


def passport_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Passport traits of every enriched row as one array of numbers, beside the row's cluster.

    The flags come first, then one indicator per household level. Their names
    are saved in the same order as table ``feature_names``.
    """
    rows = durable(kmeans_segment_rows(spark, root).select(*C.KEYS, C.LOADED_AT, "cluster", *C.PASSPORT_FLAGS, *C.EDM_ATTRIBUTES))
    matrix, vocabulary = feature_matrix(rows, C.PASSPORT_FLAGS, C.EDM_ATTRIBUTES, keep=(*C.KEYS, C.LOADED_AT, "cluster"))
    names = [*C.PASSPORT_FLAGS, *(name for *_, name in vocabulary.columns)]
    write_table(spark.createDataFrame(list(enumerate(names, 1)), "position int, feature string"), job_folder(spark, root, "models"), "feature_names.parquet")
    return matrix.select(*C.KEYS, C.LOADED_AT, "cluster", F.array(*[F.col(f"`{n}`").cast("double") for n in names]).alias("features"))
