"""Jobs over the table sets: invariants of the models, bounds of the approximate
jobs, idempotent merges, all-or-nothing snapshots and stream restarts."""

from __future__ import annotations

import datetime as dt
import math
import shutil
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentkit import columns as C
from segmentkit.operators import kmeans as KM
from segmentkit.operators import pca as PCA
from segmentkit.operators import segments as S
from segmentkit.operators.history import master_view, merge_master
from segmentkit.operators.quality import latest_versions, validate
from segmentkit.plans import base, jobs, model, profiles, quality, segments, streams
from segmentkit.session import job_folder
from segmentkit.sources.snapshots import current_version, read_snapshot, write_snapshot, write_table
from segmentkit.sources.tables import read_table
from segmentkit.streaming.latest_state import fold_latest_state, read_latest_state, start_latest_state
from segmentkit.streaming.load_monitor import read_load_monitor, start_load_monitor


@pytest.fixture(scope="module")
def odd_z(spark, tables):
    z, fit = base.standardized_rows(spark, tables["odd"])
    return z.cache(), fit


def test_kmeans_labelling_is_a_fixed_point(spark, odd_z):
    z, _ = odd_z
    feats = model.Z_FEATURES
    fitted = KM.fit(z, feats, C.KEYS, k=4, n_init=2)
    labelled = fitted.assign(z).cache()
    sizes = {r.cluster: r.n for r in labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sorted(sizes) == [1, 2, 3, 4]
    assert [sizes[j] for j in (1, 2, 3, 4)] == sorted(sizes.values(), reverse=True)
    means = labelled.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in feats]).orderBy("cluster").collect()
    centers = [tuple(r[f] for f in feats) for r in means]
    for got, want in zip(centers, fitted.centers):
        assert np.allclose(got, want, atol=1e-9)
    again = KM.KMeansModel(fitted.features, tuple(centers), fitted.sizes, fitted.wcss, 0).assign(z, "again")
    moved = again.join(labelled.select(*C.KEYS, *feats, "cluster"), [*C.KEYS, *feats]).where("again <> cluster")
    assert moved.count() == 0
    wcss = labelled.agg(F.sum("dist2")).first()[0]
    assert math.isclose(wcss, fitted.wcss, rel_tol=1e-9)


def test_kmeans_does_not_depend_on_partitioning(spark, odd_z):
    z, _ = odd_z
    a = KM.fit(z.repartition(1), model.Z_FEATURES, C.KEYS, k=3, n_init=1)
    b = KM.fit(z.repartition(7), model.Z_FEATURES, C.KEYS, k=3, n_init=1)
    assert a.sizes == b.sizes
    assert np.allclose(a.centers, b.centers, atol=1e-9)


def test_pca_scores_are_centred_and_uncorrelated(spark, odd_z):
    z, _ = odd_z
    fitted = PCA.fit(z, model.Z_FEATURES)
    for comp in fitted.components:
        assert math.isclose(sum(w * w for w in comp), 1.0, rel_tol=1e-12)
        assert max(comp, key=abs) > 0
    scores = fitted.transform(z)
    row = scores.agg(F.avg("pc1"), F.avg("pc2"), F.covar_samp("pc1", "pc2"), F.var_samp("pc1")).first()
    assert abs(row[0]) < 1e-9 and abs(row[1]) < 1e-9 and abs(row[2]) < 1e-9
    assert math.isclose(row[3], fitted.eigenvalues[0], rel_tol=1e-9)


def test_segment_drift_accounts_for_every_row(spark, tables):
    root = tables["odd"]
    rows = model.segment_drift(spark, root).collect()
    by = {}
    for r in rows:
        by.setdefault(r.measure, []).append(r)
    prior_n = read_table(spark, root, base.PRIOR).count()
    current_n = read_table(spark, root, base.CURRENT).count()
    assert sum(r.prior for r in by["rows"]) == prior_n
    assert sum(r.current for r in by["rows"]) == current_n
    assert math.isclose(sum(r.prior for r in by["share_pct"]), 100.0)
    assert math.isclose(sum(r.current for r in by["share_pct"]), 100.0)
    pairs = {(r.prior_cluster, r.current_cluster) for r in rows}
    assert sorted(p for p, _ in pairs) == sorted(c for _, c in pairs) == list(range(1, model.K + 1))
    for r in rows:
        if r.prior is not None and r.current is not None:
            assert math.isclose(r.delta, r.current - r.prior, rel_tol=1e-12, abs_tol=1e-9)
    assert set(by) == {"rows", "share_pct", *C.MODEL_FEATURES}


def test_scaling_check_reports_sample_deviation(spark, tables):
    rows = base.scaling_check(spark, tables["odd"]).collect()
    n = read_table(spark, tables["odd"], base.CURRENT).count()
    for r in rows:
        assert abs(r["mean"]) < 1e-9
        assert r["std"] == 0 or math.isclose(r["std"], math.sqrt(n / (n - 1)), rel_tol=1e-9)


def test_zscores_weighted_by_size_add_up_to_zero(spark, tables):
    rows = segments.cluster_zscores(spark, tables["odd"]).collect()
    seg = S.Segments.of(segments._segment_rows(spark, tables["odd"]), "segment")
    sizes = dict(zip(seg.labels, seg.sizes))
    for flag in C.PASSPORT_FLAGS:
        total = sum(r.zscore * sizes[r.segment] for r in rows if r.feature == flag and r.zscore is not None)
        assert abs(total) < 1e-6


def test_approx_top_levels_bounds(spark, tables):
    raw = read_table(spark, tables["odd"], base.CURRENT)
    got = {(r.column, r.level): r.est_count for r in profiles.approx_top_levels(spark, tables["odd"]).collect()}
    for col in ("channel", "edm_prov", "orientation_score"):
        exact = {r[col]: r["n"] for r in raw.where(F.col(col).isNotNull()).groupBy(col)
                 .agg(F.count(F.lit(1)).alias("n")).collect()}
        n = sum(exact.values())
        for level, count in exact.items():
            if count > n / 10:
                assert (col, level) in got
            if (col, level) in got:
                assert abs(got[(col, level)] - count) <= 0.001 * n


def test_approx_distinct_counts_bounds(spark, tables):
    raw = read_table(spark, tables["odd"], base.CURRENT)
    exact = {r.brand_id: (r.c, r.h) for r in raw.groupBy("brand_id").agg(
        F.count_distinct("customer_number").alias("c"), F.count_distinct("household_id").alias("h")).collect()}
    for r in profiles.approx_distinct_counts(spark, tables["odd"]).collect():
        c, h = exact[r.brand_id]
        assert abs(r.customers - c) <= 0.02 * c and abs(r.households - h) <= 0.02 * h
        if c <= 1000:
            assert r.customers == c


def test_approx_bands_agree_with_exact_bands_almost_everywhere(spark, tables):
    exact = base.quantile_bands(spark, tables["odd"]).select("tenure_band", "signing_band")
    approx = base.approx_quantile_bands(spark, tables["odd"]).select("tenure_band", "signing_band")
    n = exact.count()
    assert approx.count() == n
    for col in ("tenure_band", "signing_band"):
        a = dict(map(tuple, exact.groupBy(col).count().collect()))
        b = dict(map(tuple, approx.groupBy(col).count().collect()))
        assert set(a) == set(b)
        assert sum(abs(a[k] - b[k]) for k in a) <= 0.05 * n


def test_latest_dedup_is_idempotent(spark, tables):
    once = latest_versions(read_table(spark, tables["odd"], base.CURRENT), count_versions=None)
    twice = latest_versions(once, count_versions="n_versions")
    assert twice.where("n_versions <> 1").count() == 0
    assert once.exceptAll(twice.drop("n_versions")).count() == 0


def test_master_merge_is_idempotent_and_order_safe(spark, tables):
    prior = read_table(spark, tables["odd"], base.PRIOR)
    current = read_table(spark, tables["odd"], base.CURRENT)
    t_prior = prior.agg(F.max("loaded_at")).first()[0]
    t_current = current.agg(F.max("loaded_at")).first()[0]
    in_order = merge_master(merge_master(None, prior, t_prior).cache(), current, t_current).cache()
    again = merge_master(in_order, current, t_current)
    out_of_order = merge_master(merge_master(None, current, t_current).cache(), prior, t_prior)
    a, b, c = (master_view(m) for m in (in_order, again, out_of_order))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(c).count() == 0 and c.exceptAll(a).count() == 0
    assert a.count() == a.select(*C.KEYS).distinct().count()


def test_quarantine_union_is_the_input(spark, tables):
    out = quality.quarantine_invalid_rows(spark, tables["odd"])
    raw = read_table(spark, tables["odd"], base.CURRENT)
    accepted = quality.read_accepted(spark, tables["odd"])
    quarantined = quality.read_quarantined(spark, tables["odd"]).drop("reasons")
    assert accepted.count() + quarantined.count() == raw.count() == out.count()
    assert accepted.drop("reasons").unionByName(quarantined).exceptAll(raw).count() == 0


def test_snapshot_missing_date_fails_and_rerun_replaces(spark, tables):
    root = tables["odd"]
    with pytest.raises(FileNotFoundError, match="1999-01-01"):
        base.read_model_snapshot(spark, root, dt.date(1999, 1, 1))
    day = dt.date(2026, 3, 1)
    out = base.snapshot_root(spark, root)
    write_snapshot(spark.range(3), out, "probe", day)
    write_snapshot(spark.range(5), out, "probe", day)
    assert read_snapshot(spark, out, "probe", day).count() == 5


def test_clusters_against_bands(spark, tables):
    rows = model.cluster_band_crosstab(spark, tables["odd"]).collect()
    bands = {r["label"]: r["n"] for r in base.band_counts(spark, tables["odd"]).collect() if r["band"] == "tenure"}
    assert len(rows) == 4 * len(bands)
    for r in rows:
        assert r["band_n"] == bands[r["tenure_band"]] == sum(x["n"] for x in rows if x["tenure_band"] == r["tenure_band"])
        assert r["cluster_n"] == sum(x["n"] for x in rows if x["cluster"] == r["cluster"]) > 0


def test_a_stopped_replacement_leaves_the_old_version_and_old_results(spark, tables, tmp_path, monkeypatch):
    from segmentkit.sources import snapshots

    root = str(tmp_path)
    first = spark.read.parquet(write_table(spark.range(3), root, "t"))
    with monkeypatch.context() as stopped:
        stopped.setattr(snapshots, "switch_version", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            write_table(spark.range(9), root, "t")
    assert spark.read.parquet(current_version(spark, root, "t")).count() == 3
    write_table(spark.range(5), root, "t")
    assert spark.read.parquet(current_version(spark, root, "t")).count() == 5
    assert first.count() == 3


def test_a_missing_master_is_an_error(spark, tables, tmp_path):
    extract = read_table(spark, tables["odd"], base.CURRENT)
    with pytest.raises(FileNotFoundError, match="customer_master"):
        quality.merge_into_master(spark, str(tmp_path), extract)


def _changed_tables(spark, tables, tmp_path, change):
    """A copy of the tables whose current extract ``change`` has altered."""
    root = tmp_path / "tables"
    change(read_table(spark, tables["odd"], base.CURRENT)).write.parquet(str(root / "retention_base.parquet"))
    shutil.copy(f"{tables['odd']}/brands.parquet", root / "brands.parquet")
    return str(root)


def test_one_hot_without_any_channel_has_no_rows(spark, tables, tmp_path):
    root = _changed_tables(spark, tables, tmp_path, lambda t: t.withColumn("channel", F.lit(None).cast("string")))
    assert base.channel_one_hot(spark, root).collect() == []


def test_quarantine_is_a_table_even_when_empty(spark, tables, tmp_path):
    valid = validate(read_table(spark, tables["odd"], base.CURRENT), read_table(spark, tables["odd"], base.BRANDS))
    root = _changed_tables(spark, tables, tmp_path, lambda t: valid.where("not quarantined").select(t.columns))
    out = quality.quarantine_invalid_rows(spark, root)
    assert out.count() == quality.read_accepted(spark, root).count() > 0
    assert quality.read_quarantined(spark, root).count() == 0


def test_streaming_job_reads_only_files_that_arrived_since(spark, tables, tmp_path):
    landing, release = _landing(tmp_path, spark, tables, 3)
    root = str(landing.parent)
    release(0)
    streams.streaming_latest_state(spark, root).count()
    release(1)
    release(2)
    got = streams.streaming_latest_state(spark, root)
    log = spark.read.parquet(streams.stream_folder(spark, root, "latest_state") + "/table")
    per_batch = {r["batch_id"]: r["count"] for r in log.groupBy("batch_id").count().collect()}
    keys = [spark.read.parquet(str(landing / f"load-{i}.parquet")).select(*C.KEYS).distinct().count() for i in range(3)]
    assert len(per_batch) == 2 and per_batch[min(per_batch)] == keys[0] and per_batch[max(per_batch)] == keys[1] + keys[2]
    want = latest_versions(read_table(spark, tables["odd"], base.CURRENT), count_versions=None)
    assert got.count() == want.count() and got.exceptAll(want.select(got.columns)).count() == 0


def test_streams_start_over_when_a_file_is_replaced(spark, tables, tmp_path):
    landing, release = _landing(tmp_path, spark, tables, 3)
    root, whole = str(landing.parent), read_table(spark, tables["odd"], base.CURRENT)
    read_table(spark, tables["odd"], base.BRANDS).write.parquet(f"{root}/{base.BRANDS}.parquet")
    release(0)
    release(1)
    for job in (streams.streaming_latest_state, streams.streaming_load_monitor):
        job(spark, root).count()
    release(2)
    shutil.copy(landing / "load-2.parquet", landing / "load-1.parquet")
    now = read_table(spark, root, base.CURRENT)
    assert 0 < now.count() != whole.count()
    want = latest_versions(now, count_versions=None)
    got = streams.streaming_latest_state(spark, root)
    assert got.count() == want.count() and got.exceptAll(want.select(got.columns)).count() == 0
    assert streams.streaming_load_monitor(spark, root).agg(F.sum("rows")).first()[0] == now.count()


def test_folded_state_reads_the_same(spark, tables, tmp_path):
    landing, release = _landing(tmp_path, spark, tables, 4)
    out, want = str(tmp_path / "state"), latest_versions(read_table(spark, tables["odd"], base.CURRENT), count_versions=None)
    stream = spark.readStream.schema(want.schema).option("maxFilesPerTrigger", "1").parquet(str(landing))
    for parts, folds in (((0, 1), True), ((2,), False), ((3,), True)):
        for i in parts:
            release(i)
        start_latest_state(stream, f"{out}/table", f"{out}/ckpt").awaitTermination()
        before = read_latest_state(spark, f"{out}/table", stream.columns)
        count = before.count()
        assert fold_latest_state(spark, f"{out}/table", stream.columns, batches=2) == folds
        after = read_latest_state(spark, f"{out}/table", stream.columns)
        assert after.count() == count and after.exceptAll(before).count() == 0
    assert after.count() == want.count() and after.exceptAll(want).count() == 0


def test_snapshot_job_counts(spark, tables):
    rows = {r.name: r.rows for r in jobs.snapshot_job_restart(spark, tables["odd"]).collect()}
    n = read_table(spark, tables["odd"], base.CURRENT).count()
    assert rows["source"] == rows["model"] == n
    rows_again = {r.name: r.rows for r in jobs.snapshot_job_restart(spark, tables["odd"]).collect()}
    assert rows_again == rows


def test_strict_cast_check_fails_on_the_extract(spark, tables):
    with pytest.raises(ValueError, match="orientation_score"):
        base.strict_cast_check(spark, tables["odd"])


def _landing(tmp_path, spark, tables, parts: int):
    """Split the extract into load files; returns (landing folder, file writer)."""
    raw = read_table(spark, tables["odd"], base.CURRENT).withColumn("_part", F.abs(F.xxhash64(*C.KEYS)) % parts)
    staged = tmp_path / f"staged-{uuid.uuid4().hex}"
    raw.write.partitionBy("_part").parquet(str(staged))
    landing = tmp_path / f"landing-{uuid.uuid4().hex}" / "retention_base.parquet"
    landing.mkdir(parents=True)

    def release(i: int) -> None:
        src = next((staged / f"_part={i}").glob("*.parquet"))
        shutil.copy(src, landing / f"load-{i}.parquet")

    return landing, release


def test_stream_latest_state_survives_a_restart(spark, tables, tmp_path):
    landing, release = _landing(tmp_path, spark, tables, 4)
    out = tmp_path / "state"
    for i in (0, 1):
        release(i)
    stream = spark.readStream.schema(read_table(spark, tables["odd"], base.CURRENT).schema) \
        .option("maxFilesPerTrigger", "1").parquet(str(landing))
    start_latest_state(stream, str(out / "table"), str(out / "ckpt")).awaitTermination()
    for i in (2, 3):
        release(i)
    start_latest_state(stream, str(out / "table"), str(out / "ckpt")).awaitTermination()
    got = read_latest_state(spark, str(out / "table"), stream.columns)
    want = latest_versions(read_table(spark, tables["odd"], base.CURRENT), count_versions=None)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_stream_load_monitor_survives_a_restart(spark, tables, tmp_path):
    landing, release = _landing(tmp_path, spark, tables, 3)
    out = tmp_path / "monitor"
    brands = read_table(spark, tables["odd"], base.BRANDS)
    schema = read_table(spark, tables["odd"], base.CURRENT).schema
    release(0)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(str(landing))
    start_load_monitor(stream, brands, str(out / "log"), str(out / "ckpt")).awaitTermination()
    release(1)
    release(2)
    start_load_monitor(stream, brands, str(out / "log"), str(out / "ckpt")).awaitTermination()
    got = read_load_monitor(spark, str(out / "log"))
    raw = read_table(spark, tables["odd"], base.CURRENT)
    assert got.agg(F.sum("rows")).first()[0] == raw.count()
    want_keys = raw.groupBy("brand_id", F.window("loaded_at", "1 hour").start.alias("w")) \
        .agg(F.count_distinct("customer_number").alias("k")).agg(F.sum("k")).first()[0]
    assert got.agg(F.sum("distinct_keys")).first()[0] == want_keys
