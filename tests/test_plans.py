"""Physical plan shape: pushed filters, pruned reads, no Python in the log path
and no nested-loop join in probe matching."""

import os

import pytest

from logpulse.plans import delivery, logs, metrics


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_is_a_codegen_projection(spark, data_root):
    df = logs.structured_syslog(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,syslog)]" in text


def test_volume_report_reads_only_needed_columns(spark, data_root):
    text = plan_text(logs.host_log_volume(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp,value:binary>" in text
    assert "key:binary" not in text


def test_probe_matching_is_an_equi_join(spark, data_root):
    text = plan_text(delivery.match_probes(spark, os.path.join(data_root, "sf0.001")))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "HashJoin" in text or "SortMergeJoin" in text
    assert text.count("stored_logs") == 1, "document text is read once"
    assert "ReadSchema: struct<series:string,content:string,stored_at:timestamp>" in text


@pytest.fixture
def fixed_plans(spark):
    """Plans as Spark would run them, shared exchanges included, without waiting for run-time figures."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("name", ["resample_metrics_on_grid", "cross_series_aggregates", "scrape_gaps", "exporter_restarts", "hourly_metric_rollup"])
def test_ordered_metric_reports_scan_their_table_once(spark, data_root, fixed_plans, name):
    text = plan_text(getattr(metrics, name)(spark, os.path.join(data_root, "sf0.001")))
    assert text.count("FileScan") == 1


def test_dashboard_range_is_applied_by_the_scan(spark, data_root, fixed_plans):
    lines = plan_text(metrics.cross_series_aggregates(spark, os.path.join(data_root, "sf0.001"))).splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line)
    assert any("Filter" in line and "(ts#" in line for line in lines[scan - 3:scan])


@pytest.mark.parametrize("name", ["collection_field_census", "parser_loss_summary", "host_log_volume"])
def test_record_text_is_never_shuffled(spark, data_root, fixed_plans, name):
    """What is shuffled first is grouped by small columns, not by the text of the records."""
    plan = getattr(logs, name)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    first = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line][-1]
    assert "value#" not in first and "line#" not in first


BATCH_MODULES = ("delivery", "logs", "collector", "store", "metrics")


def batch_reports():
    import importlib

    found = []
    for name in BATCH_MODULES:
        module = importlib.import_module(f"logpulse.plans.{name}")
        for attr in dir(module):
            job = getattr(module, attr)
            if (callable(job) and not attr.startswith("_") and getattr(job, "__module__", "") == module.__name__
                    and attr not in ("outcomes", "search_messages", "preview", "delivery_bundle")):
                found.append(attr)
    return sorted(found)


@pytest.mark.parametrize("name", batch_reports())
def test_batch_plan_has_no_python_or_nested_loops(spark, data_root, name):
    import importlib

    for module_name in BATCH_MODULES:
        module = importlib.import_module(f"logpulse.plans.{module_name}")
        if hasattr(module, name):
            df = getattr(module, name)(spark, os.path.join(data_root, "sf0.001"))
            break
    text = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "NestedLoopJoin", "CartesianProduct"):
        assert bad not in text, (name, bad)
