"""Operators on small hand-built frames with known answers, including the traps:
lenient number text, interpolated medians, empty groups, name quoting,
closed band edges, constant columns and null keys."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from segmentkit.functions.parsing import parse_number
from segmentkit.operators import features as FE
from segmentkit.operators import kmeans as KM
from segmentkit.operators import pca as PCA
from segmentkit.operators import profiling as P
from segmentkit.operators import segments as S
from segmentkit.operators.relational import enrich_join, select_columns, select_numeric, strict_numeric


def test_number_text_is_read_strictly(spark):
    df = spark.createDataFrame([(" 1 ",), ("1e3",), ("NaN",), ("1d",), ("1,5",), ("",), ("-2.5",), (None,)], "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"))).collect()]
    assert got == [1.0, 1000.0, None, None, None, None, -2.5, None]


def test_median_fill_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    got = [r.v for r in FE.impute_median(df, ["v"]).collect()]
    assert got == [1.0, 2.0, 3.0, 4.0, 2.5]


def test_group_mean_fill_leaves_empty_group_missing(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 20.0), (1, None), (2, None)], "g int, v double")
    got = sorted((r.g, r.v) for r in FE.impute_group_mean(df, "v", "g").collect())
    assert got == [(1, 10.0), (1, 15.0), (1, 20.0), (2, None)]


def test_one_hot_sorts_levels_quotes_dots_and_zeroes_nulls(spark):
    df = spark.createDataFrame([("b",), ("a.x",), (None,)], "c string")
    out = FE.one_hot(df, "c")
    assert out.columns == ["c_a.x", "c_b"]
    rows = [tuple(r) for r in out.collect()]
    assert rows == [(0, 1), (1, 0), (0, 0)]


def test_bands_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (5.0,), (None,)], "v double")
    out = FE.quantile_band(df, "v", ("missing", "low", "middle", "high"), "band")
    assert [r.band for r in out.collect()] == ["low", "low", "middle", "high", "high", "missing"]


def test_standardise_uses_population_deviation_and_zero_for_constants(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = FE.standardize(df, ["a", "b"]).collect()
    assert [round(r.z_a, 6) for r in rows] == [-1.224745, 0.0, 1.224745]
    assert [r.z_b for r in rows] == [0.0, 0.0, 0.0]


def test_enrich_join_multiplies_matches_and_never_matches_null_keys(spark):
    left = spark.createDataFrame([(1, "040", 7), (1, "050", 8), (None, "040", 9)], "id bigint, brand string, v int")
    right = spark.createDataFrame([(1, "040", 0), (1, "040", 0), (None, "040", 0)], "id bigint, brand string, w int")
    out = enrich_join(left, right, ["id", "brand"])
    assert out.columns == ["id", "brand", "v", "w"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "040", 7, 0), (1, "040", 7, 0)]


def test_enrich_join_refuses_floating_point_keys(spark):
    left = spark.createDataFrame([(1.0, 1)], "id double, v int")
    with pytest.raises(TypeError):
        enrich_join(left, left.withColumnRenamed("v", "w"), ["id"])


def test_flag_with_no_zeros_reports_both_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "v int")
    assert [tuple(r) for r in P.flag_counts(df, ["v"]).collect()] == [("v", 0, 2)]


def test_fixed_histogram_edges_and_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (10.0,), (None,)], "v double")
    rows = {r.bin: r.n for r in P.histogram(df, ["v"], bins=20).collect()}
    assert len(rows) == 20 and sum(rows.values()) == 3
    assert rows[0] == 1 and rows[1] == 1 and rows[19] == 1


def test_constant_histogram_spans_half_a_unit_each_side(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    rows = {r.bin: r for r in P.histogram(df, ["v"], bins=20).collect()}
    assert rows[0].bin_lo == 4.5 and math.isclose(rows[19].bin_hi, 5.5)
    assert rows[10].n == 2


def test_density_bins_and_bandwidth(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    table, layout = P.density_bins(df, ["v"])
    assert [r.n for r in table.orderBy("bin").collect()] == [1, 1, 2]
    bins, lo, hi, n, std = layout["v"]
    assert round(std * n ** -0.2, 6) == 0.978391


def test_density_curve_matches_direct_sum(spark):
    import numpy as np

    values = [1.0, 2.0, 2.0, 3.5, 7.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    _, layout = P.density_bins(df, ["v"])
    got = {r.point: r.curve for r in P.density_curve(df, layout).collect()}
    x = np.array([v for v in values if v is not None])
    n, s = len(x), x.std(ddof=1)
    bw = s * n ** -0.2
    bins, lo, hi, _, _ = layout["v"]
    width = (hi - lo) / bins
    for point in (0, 57, 199):
        t = lo + point * (hi - lo) / 199
        f = np.exp(-((t - x) ** 2) / (2 * bw * bw)).sum() / (n * bw * math.sqrt(2 * math.pi))
        assert math.isclose(got[point], f * n * width, rel_tol=1e-9)


def test_correlation_is_pairwise_complete(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, None), (None, 9.0)], "a double, b double")
    rows = {(r.feature_a, r.feature_b): r for r in P.correlation_matrix(df).collect()}
    assert rows[("a", "b")].n == 3 and round(rows[("a", "b")].corr, 6) == 0.654654
    assert rows[("b", "a")].corr == rows[("a", "b")].corr
    assert rows[("a", "a")].n == 4


def test_constant_correlation_is_null_not_an_error(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "a double, b double")
    rows = {(r.feature_a, r.feature_b): r.corr for r in P.correlation_matrix(df).collect()}
    assert rows[("a", "b")] is None and rows[("a", "a")] is None and rows[("b", "b")] is not None


def test_correlation_matches_numpy_on_large_values(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    a = rng.normal(size=300) * 1e6 + 7e18
    b = a * 3e-12 + rng.normal(size=300)
    data = [(float(x), float(y) if i % 7 else None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(data, "a double, b double")
    got = {(r.feature_a, r.feature_b): r.corr for r in P.correlation_matrix(df).collect()}
    keep = [(x, y) for x, y in data if y is not None]
    want = np.corrcoef(np.array(keep).T)[0, 1]
    assert math.isclose(got[("a", "b")], want, rel_tol=1e-6)


FOUR_POINTS = [(1, "a", 0.0, 0.0), (2, "a", 0.0, 1.0), (3, "a", 10.0, 0.0), (4, "a", 10.0, 1.0)]


def test_elbow_on_four_points(spark):
    df = spark.createDataFrame(FOUR_POINTS, "id int, b string, x double, y double")
    models = KM.fit_many(df, ["x", "y"], ["id", "b"], [1, 2], n_init=3)
    assert math.isclose(models[1].wcss, 101.0)
    assert math.isclose(models[2].wcss, 1.0)
    assert math.isclose(KM.total_sum_of_squares(df, ["x", "y"]), 101.0)
    quick = KM.fit_many(df, ["x", "y"], ["id", "b"], [1, 2], n_init=3, finish=False)
    assert math.isclose(quick[1].wcss, 101.0) and math.isclose(quick[2].wcss, 1.0)


def test_unfinished_elbow_stops_at_settled_means(spark):
    import random

    import numpy as np

    rng = random.Random(5)
    rows = []
    for i in range(300):
        cx, cy = [(0.0, 0.0), (6.0, 1.0), (2.0, 7.0)][i % 3]
        rows.append((i, "a", cx + rng.gauss(0, 1.5), cy + rng.gauss(0, 1.5)))
    rows += [(1000 + i, "b", 0.5, 0.5) for i in range(20)]  # repeated feature vectors
    df = spark.createDataFrame(rows, "id int, b string, x double, y double")
    ks = [1, 2, 3, 4]
    quick = KM.fit_many(df, ["x", "y"], ["id", "b"], ks, n_init=3, finish=False)
    exact = KM.fit_many(df, ["x", "y"], ["id", "b"], ks, n_init=3)
    X = np.array([(r[2], r[3]) for r in rows])
    for k in ks:
        C = np.array(quick[k].centers)
        nearest = ((X[:, None, :] - C[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum()
        # Lloyd never raises the sum of squares: relabelling to the nearest
        # centre and the exact finish can only lower it.
        assert nearest <= quick[k].wcss + 1e-6
        assert exact[k].wcss <= quick[k].wcss + 1e-6
        assert quick[k].wcss <= exact[k].wcss * 1.01
        assert sum(quick[k].sizes) == len(rows)
    assert math.isclose(quick[1].wcss, exact[1].wcss)


def test_correlations_read_the_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 1000, 1, 4).selectExpr("7e11 + id a", "if(id < 300, null, 7e11 - 2 * id) b").mapInArrow(counted, "a double, b double")
    found = {(r.feature_a, r.feature_b): r for r in P.correlation_matrix(rows).collect()}
    assert read.value == 1000
    assert found["a", "b"].n == 700 and math.isclose(found["a", "b"].corr, -1.0)


def test_pca_on_four_points(spark):
    df = spark.createDataFrame(FOUR_POINTS, "id int, b string, x double, y double")
    out = PCA.fit(df, ["x", "y"]).transform(df).orderBy("id").collect()
    assert [round(r.pc1, 9) for r in out] == [-5.0, -5.0, 5.0, 5.0]
    assert [round(r.pc2, 9) for r in out] == [-0.5, 0.5, -0.5, 0.5]


def test_covariance_is_one_matrix_not_a_sum_for_each_pair(spark, monkeypatch):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, None), (5.0, 9.0)], "x double, y double")
    sums = []
    monkeypatch.setattr(PCA.F, "sum", lambda c, real=F.sum: sums.append(c) or real(c))
    covariance, means, n = PCA.covariance(df, ["x", "y"])
    assert len(sums) <= 1 and n == 3 and means.tolist() == [3.0, 5.5]
    assert covariance.tolist() == [[4.0, 7.0], [7.0, 12.25]]


def test_mode_ties_go_to_the_smallest_value(spark):
    df = spark.createDataFrame([(1, v) for v in ["b", "a", "b", "a", None, None, None]], "g int, v string")
    seg = S.Segments.of(df, "g")
    rows = S.typical_values(df, seg, ["v"], []).collect()
    assert rows[0].mode == "a"


def test_worked_passport(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 1, "a"), (2, 0, "a"), (2, 1, "b"), (3, 0, "b"), (3, 0, None)],
        "cluster int, flag int, cat string")
    prepared = FE.impute_category(df, ["cat"], "Unknown")
    seg = S.Segments.of(prepared, "cluster")
    passport = S.passport(S.zscore_wide(prepared, seg, ["flag"]), S.lift_wide(prepared, seg, ["cat"]), seg)
    got = {(r.feature, r.segment): (round(r.score, 6), round(r.heat, 6)) for r in passport.collect()}
    want = {
        "flag": [(1.0, 1.0), (0.0, 0.5), (-1.0, 0.0)],
        "cat=a": [(0.693147, 1.0), (0.0, 0.967635), (-20.723266, 0.0)],
        "cat=Unknown": [(-20.723266, 0.0), (-20.723266, 0.0), (1.098612, 1.0)],
        "cat=b": [(-20.723266, 0.0), (0.405465, 1.0), (0.405465, 1.0)],
    }
    for feature, per_segment in want.items():
        for cluster, value in zip((1, 2, 3), per_segment):
            assert got[(feature, cluster)] == value, (feature, cluster)
    top = S.top_features(passport, seg, 1, n=4).where("segment = 1").orderBy("rank").collect()
    assert [r.feature for r in top] == ["flag", "cat=a", "cat=Unknown", "cat=b"]


def test_top_features_fail_on_unknown_segment(spark):
    df = spark.createDataFrame([(1, 1)], "cluster int, flag int")
    seg = S.Segments.of(df, "cluster")
    with pytest.raises(ValueError):
        S.top_features(df, seg, 9)


def test_sizes_round_half_to_even(spark):
    df = spark.createDataFrame([(1,)] * 1 + [(2,)] * 2 + [(3,)] * 5, "g int")
    got = {r.segment: r.pct for r in S.sizes(df, "g").collect()}
    assert got == {1: 12.5, 2: 25.0, 3: 62.5}


def test_unknown_column_and_no_numeric_column_fail(spark):
    df = spark.createDataFrame([("x",)], "s string")
    with pytest.raises(ValueError):
        select_columns(df, ["s", "nope"])
    with pytest.raises(ValueError):
        select_numeric(df)


def test_strict_numeric_names_column_and_count(spark):
    df = spark.createDataFrame([("1",), ("n/a",), ("6,5",), (None,)], "s string")
    with pytest.raises(ValueError, match=r"s: 2 row"):
        strict_numeric(df, ["s"])
    ok = spark.createDataFrame([(" 7 ",), (None,)], "s string")
    assert [r.s for r in strict_numeric(ok, ["s"]).collect()] == [7.0, None]


def test_feature_matrix_fills_encodes_and_ignores_unseen_levels(spark):
    train = spark.createDataFrame([(1.0, "a", 1), (None, "b", 1), (3.0, None, 2)], "x double, c string, g int")
    matrix, vocab = FE.feature_matrix(train, ["x"], ["c"], by="g")
    assert matrix.columns == ["x", "c=Onbekend", "c=a", "c=b", "g"]
    assert [tuple(r) for r in matrix.collect()] == [(1.0, 0, 1, 0, 1), (2.0, 0, 0, 1, 1), (3.0, 1, 0, 0, 2)]
    other = spark.createDataFrame([(5.0, "z", 3)], "x double, c string, g int")
    again, _ = FE.feature_matrix(other, ["x"], ["c"], by="g", vocabulary=vocab)
    assert [tuple(r) for r in again.collect()] == [(5.0, 0, 0, 0, 3)]


def test_lenient_and_strict_casts(spark):
    from segmentkit.operators.relational import cast_columns, coerce_numeric, drop_missing, filter_segment

    df = spark.createDataFrame([("1.5", 1), ("x", 2), (None, 2)], "s string, g int")
    assert [r.s for r in coerce_numeric(df, ["s", "absent"]).collect()] == [1.5, None, None]
    assert drop_missing(df, "s").count() == 2
    assert filter_segment(df, "g", 2).count() == 2
    with pytest.raises(Exception):
        cast_columns(df, {"s": "double"}).collect()


def test_snapshot_names_use_day_month_year():
    import datetime as dt

    from segmentkit.sources.snapshots import snapshot_path

    assert snapshot_path("/w/", "model", dt.date(2026, 2, 28)) == "/w/model_280226.parquet"
