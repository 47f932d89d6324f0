"""Checks of extracts, models and segments, against plain computations with pandas and numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from segmentkit import columns as C
from segmentkit.operators.history import merge_history
from segmentkit.operators.kmeans import packed
from segmentkit.operators.mixed import _lowest, costs, mixed_clusters
from segmentkit.operators.stability import adjusted_rand
from segmentkit.operators.sums import running_totals
from segmentkit.plans import base, prior, quality, scorecard, streams
from segmentkit.plans.model import prior_kmeans
from segmentkit.plans.prior import prior_customers
from segmentkit.session import job_folder
from segmentkit.sources.tables import read_table


@pytest.fixture(scope="module")
def root(tables):
    return tables["odd"]


@pytest.fixture(scope="module")
def extracts(root):
    read = [pd.read_parquet(f"{root}/{t}.parquet") for t in (base.PRIOR, base.CURRENT)]
    return [e.assign(loaded_at=e["loaded_at"].dt.tz_convert(None) if e["loaded_at"].dt.tz else e["loaded_at"]) for e in read]


def test_running_totals_across_partitions(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 5003).alias("x"), (F.col("id") % 11).alias("n"))
    got = running_totals(rows.repartition(7), "g", ["x"], ["n"]).toPandas().sort_values(["g", "x"])
    assert len(got) == 5000 and (got.groupby("g")["n"].cumsum() == got["upto_n"]).all()


def _plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def test_history_shuffles_whole_rows_once(spark, root):
    extract = read_table(spark, root, base.CURRENT)
    history = read_table(spark, root, base.PRIOR).withColumn("valid_to", F.lit(None).cast("timestamp"))
    assert _plan(merge_history(history, extract)).count("Exchange hashpartitioning") == 1


def test_leave_model_reads_only_its_own_columns(spark, root):
    assert "account_note" not in _plan(prior_customers(spark, root))


def test_history_holds_every_version_without_gaps(spark, root, extracts):
    prior, current = extracts
    key = [*C.KEYS]
    got = quality.customer_history(spark, root).toPandas().sort_values([*key, C.LOADED_AT])
    both = pd.concat([prior, current]).drop_duplicates([*key, C.LOADED_AT], keep="last").sort_values([*key, C.LOADED_AT])
    assert len(got) == len(both)
    following = got.groupby(key)[C.LOADED_AT].shift(-1)
    assert (got["valid_to"][following.notna()] == following[following.notna()]).all()
    last = got[following.isna()].set_index(key)
    stays = last.index.isin(current.set_index(key).index)
    assert last["valid_to"][stays].isna().all()
    assert (last["valid_to"][~stays] == last[C.LOADED_AT][~stays].clip(lower=current[C.LOADED_AT].min())).all() and (~stays).any()
    again = quality.merge_into_history(spark, job_folder(spark, root, "history"), read_table(spark, root, base.CURRENT))
    merged = spark.read.parquet(again)
    pd.testing.assert_series_equal(merged.toPandas().sort_values([*key, C.LOADED_AT])["valid_to"].reset_index(drop=True), got["valid_to"].reset_index(drop=True))


def test_agreement_of_labellings():
    assert adjusted_rand(np.diag([5, 7, 1])) == 1 and adjusted_rand(np.array([[0, 5], [7, 0]])) == 1
    assert abs(adjusted_rand(np.full((4, 4), 1000))) < 1e-3
    assert adjusted_rand(np.array([[2, 1], [0, 3]])) == pytest.approx(0.3243, abs=1e-4)


def test_mixed_clusters_are_settled(spark):
    rnd = np.random.default_rng(1)
    rows = [(i, float(rnd.normal(g)), None if i % 9 == 0 else float(g % 3), "abcd"[g] if i % 7 else None, int(rnd.integers(3)))
            for i, g in enumerate(rnd.integers(0, 4, 600))]
    df = spark.createDataFrame(rows, "id long, x double, y double, t string, u int").fillna(0.0, ["y"])
    got = mixed_clusters(df.repartition(3), ["x", "y"], ["t", "u"], ["id"], 4).toPandas()
    X, T = got[["x", "y"]].to_numpy(), np.stack([got["t"].map({None: 0, "a": 1, "b": 2, "c": 3, "d": 4}).fillna(0), got["u"] + 1], 1).astype(int)
    own = [got["cluster"].to_numpy() == j for j in (1, 2, 3, 4)]
    centers = np.array([X[o].mean(0) for o in own])
    modes = np.array([[np.bincount(T[o][:, q], minlength=6)[1:].argmax() + 1 for q in (0, 1)] for o in own])
    cost = costs(X, T, centers, modes)
    assert (cost.argmin(1) + 1 == got["cluster"]).all() and np.allclose(cost.min(1), got["cost"])
    assert np.all(np.diff([o.sum() for o in own]) <= 0)


def test_sample_of_lowest_hashes_does_not_depend_on_blocks(spark):
    rows = spark.range(20_000).selectExpr("id", "id * 1.0 a", "id % 13 b")
    one, many = (packed(rows.repartition(n), ["a", "b"], F.xxhash64("id")) for n in (1, 9))
    want = rows.orderBy(F.xxhash64("id")).limit(40).select("a", "b").toPandas().to_numpy(float)
    assert (_lowest(one, ["a", "b"], 40) == want).all() and (_lowest(many, ["a", "b"], 40) == want).all()


def test_alerts_follow_each_customer(spark, root):
    got = streams.segment_change_alerts(spark, root).toPandas()
    fit, model = prior_kmeans(spark, root)
    names = (*C.KEYS, C.LOADED_AT)

    def labels(table):
        rows = fit.snapshot(base.prepare(read_table(spark, root, table), keep=names))
        return model.assign(fit.scaler.transform(rows, keep=names)).select(*names, "cluster").toPandas().drop_duplicates([*names])

    last = labels(base.PRIOR).sort_values(C.LOADED_AT).drop_duplicates([*C.KEYS], keep="last")
    state, want = {(r.customer_number, r.brand_id): r.cluster for r in last.itertuples()}, set()
    for r in labels(base.CURRENT).sort_values(C.LOADED_AT).itertuples():
        before = state.get((r.customer_number, r.brand_id), r.cluster)
        if before != r.cluster:
            want.add((r.customer_number, r.brand_id, r.loaded_at, before, r.cluster))
        state[(r.customer_number, r.brand_id)] = r.cluster
    assert want and set(got.itertuples(index=False, name=None)) == want and len(got) == len(want)
    assert streams.segment_change_alerts(spark, root).count() == len(want)


def test_scorecard_of_valid_versions(spark, root):
    got = scorecard.retention_scorecard(spark, root)
    valid = quality.quarantine_invalid_rows(spark, root).where("not quarantined")
    want = valid.groupBy(*C.KEYS).agg(F.max(C.LOADED_AT).alias(C.LOADED_AT), F.max_by("consent", C.LOADED_AT).alias("consent"))
    assert got.count() == want.count() and got.select(want.columns).exceptAll(want).isEmpty()
    risk = {r[:2]: r[2] for r in prior.churn_risk_scores(spark, root).collect()}
    latest = {(r["customer_number"], r["brand_id"]): r[C.LOADED_AT] for r in read_table(spark, root, base.CURRENT).groupBy(*C.KEYS).agg(
        F.max(C.LOADED_AT).alias(C.LOADED_AT)).collect()}
    rows = got.toPandas()
    same = [r for r in rows.itertuples() if latest[(r.customer_number, r.brand_id)] == r.loaded_at.to_pydatetime()]
    assert same and all(r.p_leave == pytest.approx(risk[(r.customer_number, r.brand_id)]) for r in same)
    sizes = rows["cluster"].value_counts().sort_index()
    assert list(sizes.index) == [1, 2, 3, 4] and (sizes.diff().dropna() <= 0).all()
