"""Every report that has DuckDB SQL, run by Spark and by DuckDB on the same
tables and compared row for row (as multisets)."""

import os

import pytest

from compare import diff, duck, spark_rows, sql_rows
from logpulse.plans import collector, delivery, logs, metrics, pipelines, store
from logpulse.plans.sql import oracle_queries

PLAN_MODULES = (delivery, logs, collector, store, metrics, pipelines)
SQL = oracle_queries()
QUIET = {"syslog_to_collection", "stream_fan_out"}


def plan(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, folder, con, name):
    job = plan(name)
    df = job(spark, folder, show=False) if name in QUIET else job(spark, folder)
    got, want = spark_rows(df), sql_rows(con, SQL[name])
    assert got == want, diff(got, want)


def test_every_sql_has_a_job():
    for name in SQL:
        assert callable(plan(name))


def test_delivery_bundle_matches_single_reports(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    bundle = delivery.delivery_bundle(spark, base, str(tmp_path / "bundle"))
    con = duck(base)
    for name, df in bundle.items():
        if name in SQL:
            got, want = spark_rows(df), sql_rows(con, SQL[name])
            assert got == want, (name, diff(got, want))
