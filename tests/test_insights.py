"""Jobs on segments and customers over time, against plain computations with pandas."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from segmentkit import columns as C
from segmentkit.operators import as_of
from segmentkit.operators.as_of import fill_as_of
from segmentkit.operators.profiling import level_pairs
from segmentkit.operators.rules import rules_for
from segmentkit.operators.survival import survival_curves
from segmentkit.plans import base, insights, segments
from segmentkit.session import job_folder
from segmentkit.sources.snapshots import current_version


@pytest.fixture(scope="module")
def root(tables):
    return tables["odd"]


@pytest.fixture(scope="module")
def extracts(root):
    return {t: pd.read_parquet(f"{root}/{t}.parquet") for t in (base.PRIOR, base.CURRENT)}


def latest(extract):
    return extract.sort_values(C.LOADED_AT).drop_duplicates(list(C.KEYS), keep="last")


def plain_curve(spells):
    """month: at_risk, lost, survival, by going through all months of all spells."""
    at_risk, lost = Counter(), Counter()
    for start, end, left in spells:
        at_risk.update(range(start + 1, end + 1))
        lost.update([end] if left and end > start else [])
    out, share = {}, 1.0
    for m in sorted(at_risk):
        share *= 1 - lost[m] / at_risk[m]
        out[m] = (at_risk[m], lost[m], pytest.approx(share))
    return out


def test_survival_of_the_extracts(spark, root, extracts):
    rows = insights.tenure_survival(spark, root).toPandas()
    now = {(r.customer_number, r.brand_id): r.tenure_months for r in latest(extracts[base.CURRENT]).itertuples()}
    spells = {}
    for r in latest(extracts[base.PRIOR]).itertuples():
        key = (r.customer_number, r.brand_id)
        end = now[key] if key in now else None if r.tenure_months is None else r.tenure_months + 1
        if r.tenure_months is not None and end is not None:
            spells.setdefault(r.brand_id, []).append((int(r.tenure_months), int(end), key not in now))
    for brand, own in spells.items():
        got = rows[(rows["brand_id"] == brand) & (rows["segment"] == "all")]
        assert {r.month: (r.at_risk, r.lost, r.survival) for r in got.itertuples()} == plain_curve(own)
    parts = rows[rows["segment"] != "all"].groupby(["brand_id", "month"])[["at_risk", "lost"]].sum()
    whole = rows[rows["segment"] == "all"].set_index(["brand_id", "month"])[["at_risk", "lost"]]
    assert parts.sort_index().equals(whole.sort_index()) and set(rows["segment"]) == {"all", "1", "2", "3", "4"}


def test_survival_with_gaps_and_total_loss(spark):
    spells = [("a", 0, 3, True), ("a", 1, 3, False), ("a", 7, 9, True), ("a", 5, 5, True), ("b", 2, 1, False)]
    got = survival_curves(spark.createDataFrame(spells, "g string, start int, end int, lost boolean"), ["g"]).collect()
    assert {r["month"]: (r["at_risk"], r["lost"], r["survival"]) for r in got} == plain_curve([s[1:] for s in spells])


def plain_fill(rows, column):
    """Each row's value, or the latest of its household at that moment."""
    out, housemates = [], {}
    records = rows[["extract", *C.KEYS, C.LOADED_AT, C.HOUSEHOLD, column]].to_dict("records")
    for r in records:
        housemates.setdefault(r[C.HOUSEHOLD], []).append(r)
    for r in records:
        value = r[column]
        if pd.isna(value) and r[C.HOUSEHOLD] != C.NO_HOUSEHOLD_MATCH:
            known = [(-o[C.LOADED_AT].value, o[column]) for o in housemates[r[C.HOUSEHOLD]] if not pd.isna(o[column]) and o[C.LOADED_AT] <= r[C.LOADED_AT]]
            value = min(known)[1] if known else None
        out.append((r["extract"], r["customer_number"], r["brand_id"], r[C.LOADED_AT], None if pd.isna(value) else value))
    return Counter(out)


def test_household_data_as_of_each_load(spark, root, extracts):
    both = pd.concat([extracts[base.PRIOR].assign(extract="prior"), extracts[base.CURRENT].assign(extract="current")])
    both[C.LOADED_AT] = pd.to_datetime(both[C.LOADED_AT], utc=True).dt.tz_localize(None)
    got = insights.household_as_of_load(spark, root).toPandas()
    assert len(got) == len(both)
    for column in ("edm_prov", "edm_hh_koopkr", "edm_hh_e_type"):
        mine = Counter((r["extract"], r["customer_number"], r["brand_id"], r[C.LOADED_AT], None if pd.isna(r[column]) else r[column]) for r in got.to_dict("records"))
        assert mine == plain_fill(both, column)


def test_a_large_group_is_filled_across_minutes(spark):
    rnd = np.random.default_rng(1)
    rows = [(1, int(t), None if rnd.random() < 0.7 else int(rnd.integers(5))) for t in rnd.integers(0, 900, 800)] + [(2, 5, None), (None, 5, None)]
    frame = spark.createDataFrame(rows, "g int, s long, x int").withColumn("ts", F.timestamp_seconds("s"))
    got = Counter((r["g"], r["s"], r["x"]) for r in fill_as_of(frame, "g", "ts", ["x"], no_group=9).collect())
    want = Counter()
    for g, t, x in rows:
        known = [(-s, v) for h, s, v in rows if h == g and v is not None and s <= t]
        want[g, t, x if x is not None or not known else min(known)[1]] += 1
    assert got == want


def test_groups_of_any_size_are_filled_alike(spark, monkeypatch):
    rows = [(None if i % 11 == 0 else i % 7 * (i % 2), i * 13 % 50, None if i % 3 else i) for i in range(200)]
    frame = spark.createDataFrame(rows, "g int, s int, x int").selectExpr("g", "s", "timestamp_seconds(s * 20) ts", "x")
    want = Counter()
    for g, s, x in rows:
        known = [(-t, v) for h, t, v in rows if g is not None and h == g and v is not None and t <= s]
        want[g, s, x if x is not None or not known else min(known)[1]] += 1
    for many in (0, 20, 1000):
        monkeypatch.setattr(as_of, "MANY", many)
        assert Counter((r["g"], r["s"], r["x"]) for r in fill_as_of(frame, "g", "ts", ["x"]).collect()) == want


def test_level_pairs_are_counted_before_they_leave_a_task(spark):
    rows = spark.range(8000).selectExpr("if(id % 10 = 0, null, id % 3) a", "cast(id % 4 as string) b", "cast(id as string) c").coalesce(1)
    assert level_pairs(rows.select("a", "b"), ["a", "b"]).count() <= 12
    got = {tuple(r)[:4]: r["o"] for r in level_pairs(rows, ["a", "b", "c"]).groupBy("trait_a", "trait_b", "level_a", "level_b").agg(F.sum("o").alias("o")).collect()}
    want = Counter()
    for i in range(8000):
        levels = {"a": None if i % 10 == 0 else str(i % 3), "b": str(i % 4), "c": str(i)}
        want.update((x, y, levels[x], levels[y]) for x, y in combinations("abc", 2) if levels[x] is not None)
    assert got == want


def test_trait_combinations_match_a_plain_count(spark, root, extracts):
    got = {(r["segment"], tuple(r["traits"])): (r["n"], r["share"], r["lift"]) for r in insights.segment_trait_combinations(spark, root).collect()}
    now = latest(extracts[base.CURRENT])
    tenure = now["tenure_months"].astype(float)
    low, high = tenure.quantile([0.25, 0.5])
    band = np.select([tenure.isna(), tenure <= low, tenure <= high], C.TENURE_BAND_LABELS[:3], C.TENURE_BAND_LABELS[3])
    names = (*C.PASSPORT_FLAGS, *C.EDM_ATTRIBUTES)
    text = {c: [None if pd.isna(v) else str(int(v)) if isinstance(v, (int, float)) else v for v in now[c]] for c in names}
    held = [[f"{c}={text[c][i]}" for c in names if text[c][i] is not None] for i in range(len(now))]
    count, overall = Counter(), Counter()
    for b, traits in zip(band, held):
        for pair in [*combinations(traits, 2), *combinations(traits, 3)]:
            count[b, pair] += 1
            overall[pair] += 1
    sizes = Counter(band)
    want = {k: (n, pytest.approx(n / sizes[k[0]]), pytest.approx(n / sizes[k[0]] * len(now) / overall[k[1]]))
            for k, n in count.items() if n >= 10 and 10 * n >= sizes[k[0]]}
    assert want and {k: v for k, v in got.items() if len(k[1]) <= 3} == want
    assert all(got[s, part][0] >= n for (s, traits), (n, *_) in got.items() if len(traits) > 2 for part in combinations(traits, len(traits) - 1))


def test_rules_cover_every_row_once(spark, root):
    rules = insights.cluster_rules(spark, root).orderBy("rule").collect()
    total = base.clean_base_snapshot(spark, root).count()
    assert sum(r["n"] for r in rules) == total and [r["n"] for r in rules] == sorted((r["n"] for r in rules), reverse=True)
    assert all(len(r["conditions"]) <= 4 and r["precision"] == r["hits"] / r["n"] for r in rules)
    assert sum(r["hits"] for r in rules) > 0.7 * total


def test_each_split_is_the_purest(spark):
    rnd = np.random.default_rng(2)
    data = pd.DataFrame({"a": rnd.integers(0, 9, 300).astype(float), "b": rnd.normal(size=300).round(1)})
    data["label"] = np.where(data["a"] > 5, 1, np.where(data["b"] > 0.3, 2, 3)) * (rnd.random(300) < 0.9) + 0
    groups = rules_for(spark.createDataFrame(data), ["a", "b"], "label", 1)

    def impurity(labels):
        return len(labels) - (labels.value_counts() ** 2).sum() / len(labels)

    best = min(impurity(data["label"][data[f] <= v]) + impurity(data["label"][data[f] > v]) for f in "ab" for v in data[f].unique() if (data[f] > v).any())
    (feature, _, value), = groups[0].conditions
    assert impurity(data["label"][data[feature] <= value]) + impurity(data["label"][data[feature] > value]) == pytest.approx(best)
    assert len(rules_for(spark.createDataFrame([(1.0, 1), (1.0, 2)], "a double, label int"), ["a"], "label")) == 1


def test_feature_matrix_rows(spark, root):
    got = insights.passport_feature_matrix(spark, root)
    vocabulary = segments.edm_vocabulary(spark, root).collect()
    names = [r["feature"] for r in spark.read.parquet(current_version(spark, job_folder(spark, root, "models"), "feature_names.parquet")).orderBy("position").collect()]
    order = {c: i for i, c in enumerate(C.EDM_ATTRIBUTES)}
    assert names == [*C.PASSPORT_FLAGS, *(r["column"] for r in sorted(vocabulary, key=lambda r: (order[r["feature"]], r["position"])))]
    rows = got.collect()
    assert len(rows) == base.enrich_snapshot(spark, root).count()
    assert all(len(r["features"]) == len(names) and sum(r["features"][4:]) == 15 and r["cluster"] in (1, 2, 3, 4) for r in rows)
    flags = Counter(tuple(r[c] for c in (*C.KEYS, C.LOADED_AT, *C.PASSPORT_FLAGS)) for r in segments.median_impute(spark, root).collect())
    assert Counter((r["customer_number"], r["brand_id"], r[C.LOADED_AT], *r["features"][:4]) for r in rows) == flags
