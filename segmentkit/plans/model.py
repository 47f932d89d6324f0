"""Segmentation model jobs: k-means, elbow curve, PCA, the cluster snapshot,
the segment export and drill-down, and models fitted on the prior extract
and applied to the current one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit import columns as C
from segmentkit.operators import kmeans as KM
from segmentkit.operators import pca as PCA
from segmentkit.operators import profiling as P
from segmentkit.operators import segments as S
from segmentkit.operators.features import Standardizer
from segmentkit.operators.relational import enrich_join
from segmentkit.plans.base import (
    CLUSTER_SNAPSHOT,
    CURRENT,
    DEFAULT_AS_OF,
    PRIOR,
    BaseFit,
    fit_base,
    model_rows,
    prepare,
    snapshot_root,
    source_snapshot,
    standardized_rows,
)
from segmentkit.session import job_folder
from segmentkit.sources.snapshots import current_version, read_snapshot, write_snapshot, write_table
from segmentkit.sources.snapshots import segment_export as export_segment
from segmentkit.sources.tables import read_table, table_fingerprint

K = 4
SEED = 42
N_INIT = 10
ELBOW_KS = tuple(range(1, 11))
EXPORT_SEGMENT = 1

Z_FEATURES = tuple("z_" + f for f in C.MODEL_FEATURES)


def fit_kmeans(z: DataFrame, k: int = K, spark: SparkSession | None = None, root: str | None = None,
                table: str = CURRENT, blocks: DataFrame | None = None) -> KM.KMeansModel:
    """Fit k-means, or reuse the model already fitted on the same source files.

    Fitted models are saved in the workspace under a name derived from the
    source files' identity and the parameters, so every later job on the
    same extract (centroids, snapshot, export, drill-down) reuses one fit.
    """
    if spark is None or root is None:
        return KM.fit(z, Z_FEATURES, C.KEYS, k=k, seed=SEED, n_init=N_INIT, blocks=blocks)
    tag = hashlib.sha1(f"{table_fingerprint(spark, root, table)}|{k}|{SEED}|{N_INIT}|{Z_FEATURES}".encode()).hexdigest()[:16]
    folder = job_folder(spark, root, "models")
    leaf = f"kmeans_{table}_{tag}.parquet"
    path = current_version(spark, folder, leaf)
    if path is not None:
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["cluster"])
        return KM.KMeansModel(tuple(rows[0]["features"]), tuple(tuple(r["center"]) for r in rows),
                              tuple(r["size"] for r in rows), rows[0]["wcss"], rows[0]["iterations"])
    model = KM.fit(z, Z_FEATURES, C.KEYS, k=k, seed=SEED, n_init=N_INIT, blocks=blocks)
    table_rows = [(j + 1, int(n), float(model.wcss), int(model.iterations), list(c), list(model.features))
                  for j, (c, n) in enumerate(zip(model.centers, model.sizes))]
    saved = spark.createDataFrame(table_rows, "cluster int, size bigint, wcss double, iterations int, "
                                              "center array<double>, features array<string>")
    write_table(saved, folder, leaf)
    return model


def kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """k-means (k = 4, k-means++ seeded, best of 10) on the 17 standardised features; label 1..4 by size."""
    z, _ = standardized_rows(spark, root)
    model = fit_kmeans(z, spark=spark, root=root)
    return model.assign(z).select(*C.KEYS, "cluster", "dist2")


def cluster_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Centre of each cluster in standardised units and in original units, with its size."""
    z, fit = standardized_rows(spark, root)
    model = fit_kmeans(z, spark=spark, root=root)
    scaler = fit.scaler
    rows = []
    for label, (center, size) in enumerate(zip(model.centers, model.sizes), start=1):
        for f, value in zip(C.MODEL_FEATURES, center):
            mean, std = scaler.means[f], scaler.stds[f] or 0.0
            rows.append((label, f, int(size), float(value), float(mean + value * std) if mean is not None else None))
    return spark.createDataFrame(rows, "cluster int, feature string, n bigint, center_z double, center double")


def elbow_curve(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster sum of squares of the best k-means fit for k = 1..10.

    The curve is for choosing k, so each k stops once all its restarts have
    settled (centre shift within tolerance) instead of running its winner to
    an exact fixed point; the value is the winner's sum of squares to its
    own cluster means.
    """
    z, _ = standardized_rows(spark, root)
    models = KM.fit_many(z, Z_FEATURES, C.KEYS, ELBOW_KS, seed=SEED, n_init=N_INIT, finish=False)
    rows = [(k, float(models[k].wcss)) for k in ELBOW_KS]
    return spark.createDataFrame(rows, "k int, wcss double")


def _pca(z: DataFrame) -> PCA.PCAModel:
    return PCA.fit(z, Z_FEATURES, n_components=2)


def pca_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of each row on the first two principal components of the standardised features."""
    z, _ = standardized_rows(spark, root)
    return _pca(z).transform(z).select(*C.KEYS, "pc1", "pc2")


def pca_loadings(spark: SparkSession, root: str) -> DataFrame:
    """Loadings of the 17 standardised features on the first two components."""
    z, _ = standardized_rows(spark, root)
    return spark.createDataFrame(_pca(z).loadings(), "component int, feature string, loading double")


def pca_explained_variance(spark: SparkSession, root: str) -> DataFrame:
    """Eigenvalue and share of total variance of the first two components."""
    z, _ = standardized_rows(spark, root)
    return spark.createDataFrame(_pca(z).explained(), "component int, eigenvalue double, ratio double")


CLUSTER_COLUMNS = ("tenure_band", "signing_band", "cluster", "pc1", "pc2")


def clustered(snap: DataFrame, fit: BaseFit, spark: SparkSession | None = None, root: str | None = None) -> DataFrame:
    """Snapshot rows (with bands) and their cluster and PC scores; the model is saved and reused given a root."""
    z = fit.scaler.transform(snap, keep=C.SNAPSHOT_COLUMNS + ("tenure_band", "signing_band"))
    with KM.stored_blocks(z, Z_FEATURES, C.KEYS) as blocks:
        model = fit_kmeans(z, spark=spark, root=root, blocks=blocks)
        components = PCA.fit(z, Z_FEATURES, n_components=2, blocks=blocks)
    return components.transform(model.assign(z)).select(*C.SNAPSHOT_COLUMNS, *CLUSTER_COLUMNS)


def _cluster_rows(spark: SparkSession, root: str) -> DataFrame:
    snap, fit = model_rows(spark, root, bands=True, scaler=True)
    return clustered(snap, fit, spark, root)


def cluster_snapshot(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Segment customers and write the dated cluster snapshot: bands, cluster 1..4, two PC scores."""
    rows = _cluster_rows(spark, root).select(*C.KEYS, *CLUSTER_COLUMNS)
    out = snapshot_root(spark, root)
    write_snapshot(rows, out, CLUSTER_SNAPSHOT, as_of)
    return read_snapshot(spark, out, CLUSTER_SNAPSHOT, as_of)


def cluster_band_crosstab(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rows per k-means cluster and tenure band, combinations without rows included."""
    counts = cluster_snapshot(spark, root, as_of).groupBy("tenure_band", "cluster").agg(F.count(F.lit(1)).alias("n"))
    bands = counts.groupBy("tenure_band").agg(
        F.sum("n").alias("band_n"), F.map_from_entries(F.collect_list(F.struct("cluster", "n"))).alias("by_cluster"))
    full = bands.withColumn("cluster", F.explode(F.sequence(F.lit(1), F.lit(K))))
    full = full.withColumn("n", F.coalesce(F.try_element_at("by_cluster", "cluster"), F.lit(0).cast("bigint")))
    return full.select(F.col("cluster").cast("int").alias("cluster"), "tenure_band", "n",
                       F.sum("n").over(Window.partitionBy("cluster")).alias("cluster_n"), "band_n")


def export_path(spark: SparkSession, root: str, segment: int = EXPORT_SEGMENT) -> str:
    return job_folder(spark, root, "exports") + f"/cluster_{segment}.parquet"


def segment_export(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                   segment: int = EXPORT_SEGMENT) -> DataFrame:
    """Export one cluster of the cluster snapshot to a fixed location and read it back."""
    snapshot = cluster_snapshot(spark, root, as_of)
    return export_segment(snapshot, "cluster", segment, export_path(spark, root, segment))


def segment_export_enriched(spark: SparkSession, root: str, segment: int = EXPORT_SEGMENT) -> DataFrame:
    """Export one cluster's rows with all snapshot columns and household attributes, and read them back.

    The labelled rows are written first: a filter on a cluster not yet stored
    would be evaluated as the whole distance expression once more.
    """
    labelled = spark.read.parquet(write_table(_cluster_rows(spark, root), job_folder(spark, root, "tables"), "labelled.parquet"))
    rows = enrich_join(labelled, read_table(spark, root, CURRENT), C.KEYS)
    return export_segment(rows, "cluster", segment, f"{job_folder(spark, root, 'exports')}/cluster_{segment}_enriched.parquet")


def segment_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """How firmly each row sits in its k-means cluster compared with the next nearest one (-1 to 1)."""
    pre = prepare(read_table(spark, root, CURRENT), keep=(*C.KEYS, C.LOADED_AT))
    fit = fit_base(pre, bands=False, scaler=True)
    z = fit.scaler.transform(fit.snapshot(pre), keep=(*C.KEYS, C.LOADED_AT))
    labelled = fit_kmeans(z, spark=spark, root=root).assign(z)
    return KM.silhouette(labelled, Z_FEATURES).select(*C.KEYS, C.LOADED_AT, "cluster", "next_cluster", "silhouette")


def segment_drilldown_correlation(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Correlations of all numeric columns of the exported cluster, enriched with household data."""
    exported = segment_export(spark, root, as_of)
    enriched = enrich_join(exported, source_snapshot(spark, root, as_of), C.KEYS)
    return P.correlation_matrix(enriched)


# ------------------------------------------------------------ prior-fitted models

def _prior_fit(spark: SparkSession, root: str):
    """Scaling fitted on the prior extract's snapshot rows."""
    pre = prepare(read_table(spark, root, PRIOR))
    fit = fit_base(pre, bands=False, scaler=True)
    return fit, fit.snapshot(pre)


def _current_rows(spark: SparkSession, root: str) -> DataFrame:
    snap, _ = model_rows(spark, root)
    return snap


def _save_scaler(spark: SparkSession, root: str, scaler: Standardizer) -> str:
    table = spark.createDataFrame(scaler.as_rows(), "feature string, mean double, std double")
    return write_table(table, job_folder(spark, root, "models"), "prior_scaling.parquet")


def prior_fitted_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Standardise the current extract with means and deviations fitted on the prior extract.

    The fitted means and deviations are saved as a table beside the models.
    """
    fit, _ = _prior_fit(spark, root)
    _save_scaler(spark, root, fit.scaler)
    return fit.scaler.transform(_current_rows(spark, root), keep=C.KEYS)


def prior_fitted_pca(spark: SparkSession, root: str) -> DataFrame:
    """Score the current extract on principal components fitted on the prior extract."""
    fit, prior_snap = _prior_fit(spark, root)
    prior_z = fit.scaler.transform(prior_snap, keep=C.KEYS)
    model = _pca(prior_z)
    comps = spark.createDataFrame(
        [(c, f, w, model.means[model.features.index(f)]) for c, f, w in model.loadings()],
        "component int, feature string, loading double, mean double")
    write_table(comps, job_folder(spark, root, "models"), "prior_pca.parquet")
    current_z = fit.scaler.transform(_current_rows(spark, root), keep=C.KEYS)
    return model.transform(current_z).select(*C.KEYS, "pc1", "pc2")


def prior_kmeans(spark: SparkSession, root: str) -> tuple[BaseFit, KM.KMeansModel]:
    """Scaling and clusters fitted on the prior extract."""
    fit, prior_snap = _prior_fit(spark, root)
    prior_z = fit.scaler.transform(prior_snap, keep=C.KEYS)
    return fit, fit_kmeans(prior_z, spark=spark, root=root, table=PRIOR)


def assign_to_segments(spark: SparkSession, root: str) -> DataFrame:
    """Assign every current row to the nearest centre of k-means fitted on the prior extract."""
    fit, model = prior_kmeans(spark, root)
    current_z = fit.scaler.transform(_current_rows(spark, root), keep=C.KEYS)
    return model.assign(current_z).select(*C.KEYS, "cluster", "dist2")


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """Customer-brands per (prior segment, current segment), one prior-fitted model for both.

    Every version is scaled and labelled with the same prior-fitted model, so
    segment numbers mean the same in both extracts; the latest version of each
    customer-brand counts. A null segment means absent from that extract.
    """
    fit, model = prior_kmeans(spark, root)

    def labels(table: str, name: str) -> DataFrame:
        names = (*C.KEYS, C.LOADED_AT)
        snap = fit.snapshot(prepare(read_table(spark, root, table), keep=names))
        versions = model.assign(fit.scaler.transform(snap, keep=names))
        return versions.groupBy(*C.KEYS).agg(F.max_by("cluster", C.LOADED_AT).alias(name))

    joined = labels(PRIOR, "prior_segment").join(labels(CURRENT, "current_segment"), list(C.KEYS), "full")
    return joined.groupBy("prior_segment", "current_segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_drift(spark: SparkSession, root: str) -> DataFrame:
    """Segment sizes and personas of k-means refitted on each extract, matched and compared.

    Current clusters are matched to prior clusters by the assignment of
    centres (in original units, scaled by the prior deviations) with the
    smallest total squared distance. One row per prior cluster and measure:
    rows, share_pct and the 17 model features' means in original units.
    """
    results = {}
    for table in (PRIOR, CURRENT):
        z, fit = standardized_rows(spark, root, table)
        model = fit_kmeans(z, spark=spark, root=root, table=table)
        snap = fit.snapshot(prepare(read_table(spark, root, table)))
        labelled = model.assign(fit.scaler.transform(snap, keep=C.KEYS + C.MODEL_FEATURES)
                                .select(*C.KEYS, *C.MODEL_FEATURES, *[F.col(f"z_{f}") for f in C.MODEL_FEATURES]))
        seg = S.Segments("cluster", tuple(range(1, model.k + 1)), model.sizes)
        personas = {(r["segment"], r["feature"]): r["mean"]
                    for r in S.personas(labelled, seg, C.MODEL_FEATURES).collect()}
        results[table] = (fit.scaler, model, personas, seg)
    prior_scaler, prior_model, prior_personas, prior_seg = results[PRIOR]
    _, cur_model, cur_personas, cur_seg = results[CURRENT]
    k = prior_model.k
    stds = np.array([prior_scaler.stds[f] or 1.0 for f in C.MODEL_FEATURES])

    def original(personas, label):
        return np.array([personas.get((label, f)) or 0.0 for f in C.MODEL_FEATURES]) / stds

    best = min(itertools.permutations(range(1, k + 1)),
               key=lambda perm: sum(float(np.sum((original(prior_personas, p) - original(cur_personas, c)) ** 2))
                                    for p, c in zip(range(1, k + 1), perm)))
    rows = []
    for p, c in zip(range(1, k + 1), best):
        p_n = prior_seg.sizes[prior_seg.labels.index(p)]
        c_n = cur_seg.sizes[cur_seg.labels.index(c)]
        measures = [("rows", float(p_n), float(c_n)),
                    ("share_pct", 100.0 * p_n / prior_seg.total, 100.0 * c_n / cur_seg.total)]
        measures += [(f, prior_personas.get((p, f)), cur_personas.get((c, f))) for f in C.MODEL_FEATURES]
        for name, a, b in measures:
            delta = (b - a) if a is not None and b is not None else None
            rows.append((p, c, name, a, b, delta))
    return spark.createDataFrame(
        rows, "prior_cluster int, current_cluster int, measure string, prior double, current double, delta double")


def kmeans_segment_rows(spark: SparkSession, root: str) -> DataFrame:
    """Enriched snapshot rows carrying their k-means cluster as ``segment``."""
    snap, fit = model_rows(spark, root, scaler=True)
    z = fit.scaler.transform(snap, keep=C.SNAPSHOT_COLUMNS)
    labelled = fit_kmeans(z, spark=spark, root=root).assign(z).select(*C.SNAPSHOT_COLUMNS, "cluster")
    return enrich_join(labelled, read_table(spark, root, CURRENT), C.KEYS).withColumn("segment", F.col("cluster"))


def kmeans_passport(spark: SparkSession, root: str) -> DataFrame:
    """Segment passport on the k-means clusters: z-scores of the flags, log-lift of household levels, heat."""
    from segmentkit.plans.segments import passport_of

    passport, _ = passport_of(kmeans_segment_rows(spark, root))
    return passport.select("segment", "feature", "score", "heat")


def kmeans_top_features(spark: SparkSession, root: str, chosen: int = 1, n: int = 20) -> DataFrame:
    """The top n passport traits of one k-means cluster, with every cluster's score and heat."""
    from segmentkit.plans.segments import passport_of

    passport, seg = passport_of(kmeans_segment_rows(spark, root))
    return S.top_features(passport, seg, chosen, n)
