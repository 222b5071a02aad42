"""Reports on a few rows with results worked out by hand.  All log lines, events and samples are made up for the tests."""

import datetime as dt

import pytest

from logpulse.operators import delivery, events, hops, metrics
from logpulse.plans import pipelines as plans
from logpulse.sources.sinks import read_batched
from logpulse.sources.tables import SCHEMAS
from logpulse.streaming import pipelines as streams

T0 = dt.datetime(2026, 2, 2, 12)
OUTCOME = "probe_id string, series string, sent_at timestamp, observed_at timestamp, latency_us long"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def rows(df, *order):
    return [tuple(row) for row in (df.orderBy(*order) if order else df).collect()]


def outcome(number, second, latency):
    return f"p{number}", "a", at(second), None if latency is None else at(second + latency), None if latency is None else latency * 1_000_000


def test_outages_are_unbroken_runs_of_lost_probes(spark):
    lost = {1, 2, 5, 8, 9}
    given = spark.createDataFrame([outcome(i, 86_400 * i // 3, None if i in lost else 1) for i in range(10)], OUTCOME)
    assert rows(delivery.delivery_outages(given), "started_at") == [
        ("a", "p1", at(28_800), at(86_400), 2), ("a", "p5", at(144_000), at(172_800), 1), ("a", "p8", at(230_400), None, 2)]


def test_message_kinds_mask_numbers(spark):
    docs = spark.createDataFrame([("1", "a", "", "h1", "took 15 ms", at(0)), ("2", "a", "", "h2", " took 7 ms ", at(9)), ("3", "a", "", "h1", "took it", None),
                                  ("4", "a", "", "h1", None, at(1))], SCHEMAS["stored_logs"])
    assert rows(delivery.message_kinds(docs), "kind") == [("took # ms", 2, 2, at(0), at(9)), ("took it", 1, 1, None, None)]


def test_lost_probes_are_placed_before_or_after_the_topic(spark):
    given = spark.createDataFrame([outcome(1, 0, None) + (None,), outcome(2, 20, None) + (None,), outcome(3, 40, None) + (at(60),), outcome(4, 80, 1) + (None,)],
                                  OUTCOME + ", first_late_at timestamp")
    records = spark.createDataFrame([("a", 0, 0, at(21), b"T h unique id p2  "), ("b", 0, 0, at(1), b"T h unique id p1  "), ("a", 0, 1, at(41), b"T h unique id p3  ")],
                                    SCHEMAS["pipeline_records"])
    assert [(r["probe_id"], r["topic_at"], r["stage"]) for r in hops.lost_probe_hops(given, records).orderBy("probe_id").collect()] == [
        ("p1", None, "before_topic"), ("p2", at(21), "after_topic"), ("p3", at(41), "stored_late")]


def test_stage_lag_splits_at_the_broker(spark):
    # Only the first record has a header, a broker and a store time.
    records = [("a", 0, 0, at(2), b"2026-02-02T12:00:00+00:00 h x"), ("a", 0, 1, at(9), b"2026-02-02T12:00:05+00:00 h y"), ("a", 0, 2, at(9), b"no time")]
    sources = spark.createDataFrame([("d0", 0, 0), ("d0b", 0, 0), ("d1", 0, 1)], "doc_id string, partition int, offset long")
    docs = spark.createDataFrame([("d0", "a", at(3)), ("d0b", "a", at(30)), ("d1", "a", None)], "doc_id string, series string, stored_at timestamp")
    found = hops.stage_lag(spark.createDataFrame(records + records[:1], SCHEMAS["pipeline_records"]), sources, docs)
    assert rows(found, "stage") == [("a", "broker_to_store", 1, 1.0, 1.0, 1.0, 1.0), ("a", "header_to_broker", 1, 2.0, 2.0, 2.0, 2.0)]


def test_audit_names_the_first_problem(spark):
    pipes = spark.createDataFrame([("a", "regex"), ("s", "split")], "series string, parser string")
    records = spark.createDataFrame([("a", 0, 0, at(0), b"T1 h one"), ("a", 0, 1, at(0), b"T2 h \xff two"), ("s", 0, 0, at(0), b"T3 h a, b"), ("a", 0, 2, at(0), None),
                                     ("a", 0, 3, at(0), b"T4")], SCHEMAS["pipeline_records"])
    docs = [("ok", "a", "T1", "h", "one"), ("changed", "a", "T2", "h", "two"), ("comma", "s", "T3", "h", "a, b"), ("empty", "a", "", "", ""), ("lost", "a", "T9", "h", "x"),
            ("stray", "z", "T1", "h", "one"), ("short", "a", "T4", None, None)]
    sources = spark.createDataFrame([("ok", 0, 0), ("changed", 0, 1), ("comma", 0, 0), ("empty", 0, 2), ("stray", 0, 0), ("short", 0, 3)],
                                    "doc_id string, partition int, offset long")
    given = spark.createDataFrame([(*doc, None) for doc in docs], SCHEMAS["stored_logs"])
    assert rows(hops.audit(given, sources, records.unionByName(records), pipes), "doc_id") == [
        ("changed", "a", "altered", "T2", "h", "� two"), ("comma", "s", "dropped_line", None, None, None), ("empty", "a", "no_source", None, None, None),
        ("lost", "a", "no_source", None, None, None), ("stray", "z", "no_parser", None, None, None)]


def test_windows_events_in_both_forms(spark):
    tabs = "\t".join(["time", "77", "source", "x", "x", "Warning", "pc", "x", "x", "said \"\"hi\"\"", "x"])
    contents = [' "{""EventID"":4624,""EventTime"":""t\\n"",""eventid"":1,""Message"":{""a"":null}}" ', f'"{tabs}"', '"{""EventID"":""12x""}"', '"only quoted"', '"', '""',
                '{"EventID":1}', None, '"{""EventID"":99999999999999999999}"']
    docs = spark.createDataFrame([(str(i), "a", "", "", text, None) for i, text in enumerate(contents)], SCHEMAS["stored_logs"])
    none = (None,) * 6
    assert rows(events.windows_events(docs), "doc_id") == [
        ("0", "json", "t\n", 4624, None, None, None, '{"a":null}'), ("1", "tabs", "time", 77, "source", "Warning", "pc", 'said "hi"'), ("2", "json", *none), ("8", "json", *none)]


def test_increases_of_all_hours_survive_a_restart(spark):
    values = [(0, 5.0), (1800, 9.0), (1800, 8.0), (3600, 2.0), (200_000, 4.0)]
    samples = spark.createDataFrame([(name, "a", "i", None, at(t), v) for name in ("sent_total", "gauge") for t, v in values], SCHEMAS["metric_samples"])
    found = metrics.hourly_rollup(samples)
    assert [(r["samples"], r["min_value"], r["mean_value"], r["last_value"], r["increase"]) for r in found.where("metric = 'sent_total'").orderBy("hour").collect()] == [
        (2, 5.0, 7.0, 9.0, 4.0), (1, 2.0, 2.0, 2.0, 2.0), (1, 4.0, 4.0, 4.0, 2.0)]
    assert {r["increase"] for r in found.where("metric = 'gauge'").collect()} == {None}


def test_typed_table_resumes_and_sets_undatable_lines_aside(spark, tmp_path):
    lines = [b"2026-02-02T23:30:00-01:00 h1 kernel: [7.1] up", b" 2026-02-02T12:00:00+00:00 h2 cron[12]:", b"2026-02-02T12:00:00+00:00 h3 a b: c ", b"Feb  2 12:00:00 h4 x: y",
             None, b"2026-02-30T12:00:00+00:00 h5 x: y", b"2026-02-02T12:00:00+00:00 h\xff6 app[x]: z", b"2026-02-02T12:00:00+00:00"]
    records = [("syslog", 0, i, T0, None, line) for i, line in enumerate(lines)]
    landing, table, undated, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "undated", "checkpoint"))
    for part in (records[:3], records[2:]):      # stopped in between; one record lands twice
        spark.createDataFrame(part, SCHEMAS["topic_records"]).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMAS["topic_records"]).parquet(landing)
        streams.start_typed_log_table(stream, table, undated, checkpoint).awaitTermination()
    assert rows(read_batched(spark, table, streams.TYPED_COLUMNS[1:]), "offset") == [
        (0, dt.datetime(2026, 2, 3, 0, 30), "h1", "kernel", None, "[7.1] up"), (1, T0, "h2", "cron", "12", ""), (2, T0, "h3", None, None, "a b: c"),
        (6, T0, "h�6", None, None, "app[x]: z"), (7, T0, "", None, None, "")]
    assert {str(r["date"]) for r in spark.read.parquet(table).select("date").distinct().collect()} == {"2026-02-02", "2026-02-03"}
    assert [r["offset"] for r in read_batched(spark, undated, streams.TOPIC_COLUMNS).orderBy("offset").collect()] == [3, 4, 5]


@pytest.mark.parametrize("start,offsets", [("earliest", [0, 1, 2]), ("2026-02-02 12:00:10", [1, 2]), ("latest", [])])
def test_processed_topic_is_read_from_a_chosen_start(spark, tmp_path, start, offsets):
    records = [("SyslogProcessed", 0, i, at(10 * i), None, b'{"HOSTNAME":"h"}') for i in range(3)]
    spark.createDataFrame(records, SCHEMAS["topic_records"]).write.parquet(str(tmp_path / "topic_records.parquet"))
    assert [r["offset"] for r in plans.json_topic_to_collection(spark, str(tmp_path), start=start).orderBy("offset").collect()] == offsets
