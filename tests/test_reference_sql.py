"""Each job that has reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import importlib
import pathlib

import duckdb
import pytest

from tests.compare import assert_same_rows

PLANS = pathlib.Path(__file__).resolve().parents[1] / "segmentkit" / "plans"
MODULES = ["base", "profiles", "quality", "segments", "model", "jobs", "streams"]
TABLES = ["retention_base", "retention_base_prior", "brands"]
NAMES = sorted(p.stem for p in PLANS.glob("*.sql"))


def job(name):
    for m in MODULES:
        mod = importlib.import_module(f"segmentkit.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise LookupError(name)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables, name, table_set):
    from segmentkit.plans import reference_sql

    folder = tables[table_set]
    if name == "snapshot_read_back":
        job("clean_base_snapshot")(spark, folder)
    df = job(name)(spark, folder)
    want_cols, want_rows = duck(folder, reference_sql(name))
    assert_same_rows(df.columns, df.collect(), want_cols, want_rows)
