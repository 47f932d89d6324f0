"""Model, report and learned jobs against figures computed apart from them, with pandas and numpy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from segmentkit import columns as C
from segmentkit.operators import kmeans as KM
from segmentkit.plans import base, model, prior, profiles, refresh, segments
from segmentkit.sources.tables import read_table


@pytest.fixture(scope="module")
def root(tables):
    return tables["odd"]


@pytest.fixture(scope="module")
def extract(root):
    return pd.read_parquet(f"{root}/retention_base.parquet")


@pytest.fixture(scope="module")
def z(spark, root):
    return base.standardized_features(spark, root).toPandas()[list(model.Z_FEATURES)].to_numpy()


def test_migration_reads_only_the_columns_of_the_model(spark, root):
    assert "account_note" not in model.segment_migration(spark, root)._jdf.queryExecution().executedPlan().toString()


def test_clusters_are_nearest_and_numbered_by_size(spark, root, z):
    got = model.kmeans_segments(spark, root).toPandas()
    centers = model.cluster_centroids(spark, root).toPandas().pivot(index="cluster", columns="feature", values="center_z")
    centers = centers[list(C.MODEL_FEATURES)].to_numpy()
    distances = ((z[:, None, :] - centers[None]) ** 2).sum(2)
    assert np.allclose(np.sort(distances.min(1)), np.sort(got["dist2"]), atol=1e-9)
    sizes = got["cluster"].value_counts().sort_index()
    assert list(sizes.index) == [1, 2, 3, 4] and list(sizes) == sorted(sizes, reverse=True)


def test_elbow_falls_from_the_total(spark, root, z):
    curve = [r["wcss"] for r in model.elbow_curve(spark, root).orderBy("k").collect()]
    assert math.isclose(curve[0], ((z - z.mean(0)) ** 2).sum(), rel_tol=1e-9)
    assert len(curve) == 10 and curve == sorted(curve, reverse=True)


def test_components_match_the_covariance(spark, root, z):
    values = np.linalg.eigvalsh(np.cov(z.T))[::-1]
    explained = model.pca_explained_variance(spark, root).orderBy("component").toPandas()
    assert np.allclose(explained["eigenvalue"], values[:2]) and np.allclose(explained["ratio"], values[:2] / values.sum())
    loadings = model.pca_loadings(spark, root).toPandas().pivot(index="feature", columns="component", values="loading")
    scores = model.pca_scores(spark, root).toPandas()[["pc1", "pc2"]].to_numpy()
    want = (z - z.mean(0)) @ loadings.loc[list(model.Z_FEATURES)].to_numpy()
    assert np.allclose(np.sort(scores, 0), np.sort(want, 0), atol=1e-8)


def test_correlations_match_pandas(spark, root):
    snap = base.enrich_snapshot(spark, root).toPandas()
    rows = profiles.correlation_matrix(spark, root).collect()
    numbers = snap[sorted({r["feature_a"] for r in rows})].astype(float)
    want = numbers.corr(min_periods=2)
    for r in rows:
        a, b = r["feature_a"], r["feature_b"]
        assert r["n"] == (numbers[a].notna() & numbers[b].notna()).sum()
        both = numbers[numbers[a].notna() & numbers[b].notna()]
        if both[a].nunique() < 2 or both[b].nunique() < 2:
            assert r["corr"] is None
        else:
            assert math.isclose(r["corr"], want.loc[a, b], abs_tol=1e-7), (a, b)


def test_missing_values_and_profile(spark, root, extract):
    missing = {r["column"]: r["n_null"] for r in profiles.missing_values(spark, root).collect()}
    assert missing == extract.isna().sum().to_dict()
    profile = {r["column"]: r for r in profiles.column_profile(spark, root).collect()}
    assert list(profile) == list(extract.columns)
    assert profile["consent"]["is_flag"] and not profile["age"]["is_flag"]
    assert profile["edm_hh_koopkr"]["role"] == "categorical" and profile["age"]["role"] == "numeric"


def test_approximate_statistics_stay_near_exact_ranks(spark, root):
    snap = base.clean_base_snapshot(spark, root).toPandas()
    for r in profiles.approx_describe(spark, root).collect():
        values = snap[r["feature"]].dropna().astype(float)
        assert r["count"] == len(values)
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            slack = 0.001 * len(values) + 1
            assert (values < r[name]).sum() - slack <= p * len(values) <= (values <= r[name]).sum() + slack
    filled = segments.approx_median_impute(spark, root)
    assert filled.where(" or ".join(f"{f} is null" for f in C.PASSPORT_FLAGS)).count() == 0


def test_density_report_counts_every_value(spark, root):
    rows = base.enrich_snapshot(spark, root).where(F.col("brand_id") == profiles.REPORT_BRAND).toPandas()
    bins = profiles.brand_density_bins(spark, root).toPandas()
    for feature, part in bins.groupby("feature"):
        assert part["n"].sum() == rows[feature].notna().sum()
        edges = np.histogram_bin_edges(rows[feature].dropna().astype(float), bins=len(part))
        assert np.allclose(np.sort(part["lo"]), edges[:-1])
    curve = profiles.brand_density_curve(spark, root).toPandas()
    assert (curve.groupby("feature").size() == 200).all() and (curve["curve"] >= 0).all()


def test_exports_hold_one_cluster(spark, root):
    n = model.kmeans_segments(spark, root).where("cluster = 1").count()
    assert model.segment_export(spark, root).count() == n
    enriched = model.segment_export_enriched(spark, root)
    labelled = model.kmeans_segments(spark, root).where("cluster = 1").select(*C.KEYS)
    assert enriched.count() == labelled.join(read_table(spark, root, base.CURRENT), list(C.KEYS)).count()
    assert enriched.where("cluster <> 1").count() == 0


def test_prior_model_assigns_and_counts_every_customer(spark, root):
    current = read_table(spark, root, base.CURRENT)
    assert model.assign_to_segments(spark, root).count() == current.count()
    moves = model.segment_migration(spark, root)
    keys = current.select(*C.KEYS).union(read_table(spark, root, base.PRIOR).select(*C.KEYS)).distinct().count()
    assert moves.agg(F.sum("customers")).first()[0] == keys


def test_silhouette_by_brute_force(spark):
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(c, 1, (n, 2)) for c, n in ((0, 30), (3, 20), (9, 1))])
    labels = np.repeat([1, 2, 3], [30, 20, 1])
    rows = [(i, int(k), *map(float, p)) for i, (k, p) in enumerate(zip(labels, points))]
    got = KM.silhouette(spark.createDataFrame(rows, "id int, cluster int, x double, y double"), ["x", "y"]).orderBy("id").collect()
    distances = ((points[:, None] - points[None]) ** 2).sum(2)
    for i, r in enumerate(got):
        means = {k: distances[i, labels == k].sum() / max((labels == k).sum() - (k == labels[i]), 1) for k in (1, 2, 3)}
        own = means.pop(labels[i])
        near = min(means, key=lambda k: (means[k], k))
        assert r["next_cluster"] == near
        want = 0 if labels[i] == 3 else (means[near] - own) / max(means[near], own)
        assert math.isclose(r["silhouette"], want, abs_tol=1e-9)


def test_silhouette_job_covers_every_row(spark, root, extract):
    rows = model.segment_silhouette(spark, root).toPandas()
    assert len(rows) == len(extract) and rows["silhouette"].between(-1, 1).all()
    assert (rows["cluster"] != rows["next_cluster"]).all()


def test_churn_risk_is_the_optimum(spark, root):
    scores = prior.churn_risk_scores(spark, root)
    assert scores.count() == read_table(spark, root, base.CURRENT).select(*C.KEYS).distinct().count()
    before = pd.read_parquet(f"{root}/retention_base_prior.parquet").sort_values("loaded_at").drop_duplicates(list(C.KEYS), keep="last")
    now = pd.read_parquet(f"{root}/retention_base.parquet")
    left = ~pd.MultiIndex.from_frame(before[list(C.KEYS)]).isin(pd.MultiIndex.from_frame(now[list(C.KEYS)]))
    saved = spark.read.parquet(model.current_version(spark, model.job_folder(spark, root, "models"), "churn_risk.parquet")).toPandas()
    saved = saved.set_index("feature")
    rows = base.prepare(spark.createDataFrame(before)).toPandas()
    x = rows[list(C.MODEL_FEATURES)].astype(float)
    x = ((x.fillna(x.mean()) - x.mean()) / x.fillna(x.mean()).std(ddof=0)).fillna(0).to_numpy()
    w = saved.loc[list(C.MODEL_FEATURES), "weight"].to_numpy()
    error = 1 / (1 + np.exp(-(saved.loc["intercept", "weight"] + x @ w))) - left
    assert abs(error.mean()) < 1e-6
    assert np.abs(x.T @ error / len(x) + 2 * prior.PENALTY * w).max() < 1e-6


def test_encoding_lists_each_attribute_once(spark, root, extract):
    before = pd.read_parquet(f"{root}/retention_base_prior.parquet")
    rows = prior.prior_fitted_encoding(spark, root).collect()
    assert len(rows) == len(extract)
    provinces = set(before["edm_prov"].fillna(C.UNKNOWN_LEVEL))
    seen = sum(x.startswith("edm_prov=") for r in rows for x in r["levels"])
    assert seen == extract["edm_prov"].fillna(C.UNKNOWN_LEVEL).isin(provinces).sum()
    for r in rows:
        assert sorted([x.split("=")[0] for x in r["levels"]] + r["unseen"], key=("channel", *C.EDM_ATTRIBUTES).index)[-15:] == list(C.EDM_ATTRIBUTES)
    fill = before["consent"].astype(float).median()
    assert sum(r["consent"] for r in rows) == extract["consent"].astype(float).fillna(fill).sum()


def test_refresh_publishes_one_clustering(spark, root, extract):
    with pytest.raises(AnalysisException):
        refresh.segmentation_refresh(spark, root, "no_such_table")
    read_table(spark, root, base.CURRENT).createOrReplaceTempView("customers_today")
    rows = {r["name"]: r["rows"] for r in refresh.segmentation_refresh(spark, root, "customers_today").collect()}
    enriched = refresh.read_refreshed(spark, root, "enriched")
    assert rows["model"] == rows["clusters"] == len(extract)
    assert rows["export"] == enriched.where("cluster = 1").count() and rows["enriched"] == enriched.count()
    passport = refresh.read_refreshed(spark, root, "passport")
    assert rows["passport"] == 4 * passport.select("feature").distinct().count()
