"""Direct tests of the public building blocks (inputs are made up)."""

import datetime as dt

import pytest

from logpulse.operators.collector import merge_sources, split_by_transport, stamped_lines
from logpulse.operators.metrics import last_values, window_select
from logpulse.operators.records import parse_line, select_log_fields, validate_json, without_delimiter
from logpulse.plans.store import preview, search_messages
from logpulse.sources.files import read_log_lines
from logpulse.sources.tables import SCHEMAS
from logpulse.sources.topics import decode_envelope

T0 = dt.datetime(2026, 2, 2)


def test_decode_envelope_and_parse(spark):
    rows = [("syslog", 0, 1, T0, b"web-01", b"2026-02-02T00:00:00+00:00 web-01 hello, world"),
            ("syslog", 0, 2, T0, None, b"\xff\xfe broken bytes"), ("syslog", 1, 3, T0, None, None)]
    df = spark.createDataFrame(rows, SCHEMAS["topic_records"])
    decoded = decode_envelope(df).orderBy("offset").collect()
    assert decoded[0]["key"] == "web-01" and decoded[1]["value"] is None and decoded[2]["value"] is None
    assert decode_envelope(df, keep_metadata=False).columns == ["key", "value"]
    parsed = select_log_fields(parse_line(decode_envelope(df).withColumnRenamed("value", "line"),
                                          parser="trim_regex", naming="upper"), naming="upper")
    assert parsed.columns == ["TIMESTAMP", "HOSTNAME", "MESSAGE"]
    assert parsed.first()["MESSAGE"] == "hello, world"
    kept = without_delimiter(decode_envelope(df).withColumnRenamed("value", "line"))
    assert sorted(r["offset"] for r in kept.collect()) == [2, 3]


def test_validate_json_split_and_fail(spark):
    values = [b'{"TIMESTAMP":"t","HOSTNAME":"h","MESSAGE":"m"}', b",{}", b'{"MESSAGE":1}']
    df = spark.createDataFrame([("SyslogProcessed", 0, i, T0, None, v) for i, v in enumerate(values)],
                               SCHEMAS["topic_records"])
    good, bad = validate_json(df)
    assert sorted(tuple(r) for r in good.collect()) == [(0, 0, "t", "h", "m"), (0, 2, None, None, "1")]
    assert [r["offset"] for r in bad.collect()] == [1]
    with pytest.raises(ValueError):
        validate_json(df, on_error="fail")


def test_read_log_lines(spark, tmp_path):
    (tmp_path / "a.log").write_text("2026-02-02T00:00:00+00:00 h one\n2026-02-02T00:00:01+00:00 h two\n")
    assert [r["value"] for r in read_log_lines(spark, str(tmp_path)).collect()] == [
        "2026-02-02T00:00:00+00:00 h one", "2026-02-02T00:00:01+00:00 h two"]
    assert read_log_lines(spark, str(tmp_path), streaming=True).isStreaming


def test_merge_sources_keeps_every_message(spark):
    rows = [(T0, "a", "udp", "x", None), (T0, "a", "udp", "x", None), (T0, None, "tcp", None, None),
            (T0, "c", "internal", "-- MARK --", None), (T0, "d", "relp", "other transport", None)]
    wire = spark.createDataFrame(rows, SCHEMAS["wire_messages"])
    merged = merge_sources(*split_by_transport(wire))
    assert merged.count() == 5
    assert sorted(r["value"] for r in stamped_lines(merged).collect()) == [
        "2026-02-02T00:00:00+00:00", "2026-02-02T00:00:00+00:00 a x", "2026-02-02T00:00:00+00:00 a x",
        "2026-02-02T00:00:00+00:00 c -- MARK --", "2026-02-02T00:00:00+00:00 d other transport"]


def test_window_pick_last_values_search_and_preview(spark):
    rows = [("g", "s", "i", None, T0 + dt.timedelta(minutes=m), float(m)) for m in range(0, 40, 5)]
    rows.append(("g", "s", "i", None, T0 + dt.timedelta(minutes=35), 99.0))
    df = spark.createDataFrame(rows, SCHEMAS["metric_samples"])
    picked = window_select(df, "g", T0 + dt.timedelta(minutes=20), span_seconds=600)
    assert sorted(r["value"] for r in picked.collect()) == [10.0, 15.0, 20.0]
    # Without an end the range is the last 15 minutes up to the latest sample, both ends included.
    assert sorted(r["value"] for r in window_select(df, "g").collect()) == [20.0, 25.0, 30.0, 35.0, 99.0]
    last = last_values(df).first()
    assert (last["ts"], last["value"]) == (T0 + dt.timedelta(minutes=35), 99.0)
    docs = spark.createDataFrame([(f"d{i}", "s", "", "", f"Failed password {i}" if i % 2 else "ok", T0)
                                  for i in range(30)], SCHEMAS["stored_logs"])
    assert search_messages(docs, "Failed password").count() == 15
    assert search_messages(docs, "failed password").count() == 0
    assert [r["doc_id"] for r in preview(docs, 3, order_by=["doc_id"]).collect()] == ["d0", "d1", "d10"]
    assert preview(docs).count() == 10
