"""Streaming jobs against batch results, restarts, retries and upserts.

All log lines and records here are made up for the tests."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from logpulse.operators.exporter import running_probe_metrics
from logpulse.operators.records import structure_syslog, syslog_to_json
from logpulse.sources.sinks import keyed_batch_writer, latest_per_key, merge_into_collection, read_batched
from logpulse.plans import delivery
from logpulse.sources.tables import SCHEMAS, read_table, stream_table
from logpulse.sources.topics import once_per_record
from logpulse.streaming import pipelines as sp
from logpulse.streaming import probes as spr

T0 = dt.datetime(2026, 2, 2, 0, 0, 0)
LINES = ["2026-02-02T00:00:01+00:00 web-01 sshd[1]: Accepted publickey for ops",
         "2026-02-02T00:00:02+00:00 db-01 -- MARK --  ",
         " 2026-02-02T00:00:03+00:00 lead space",
         "2026-02-02T00:00:04+00:00\tdb-01\ttabbed line",
         "2026-02-02T00:00:05+00:00 web-01 GET /a, /b",
         "Feb  2 00:00:06 edge-1 old style time",
         "2026-02-02T00:00:07+00:00 web-01 line\nbreak",
         "", None]


def topic_rows(n_files=4, copies=True):
    rows = []
    for i in range(40):
        line = LINES[i % len(LINES)]
        value = None if line is None else line.encode()
        rows.append(("syslog", i % 3, i, T0 + dt.timedelta(seconds=i), None, value))
    if copies:
        rows += [rows[5], rows[17], rows[33]]
    return rows


def land(spark, rows, folder, files):
    df = spark.createDataFrame(rows, SCHEMAS["topic_records"])
    df.repartition(files, "offset").write.mode("append").parquet(folder)


def stream(spark, folder, max_files=1):
    return spark.readStream.schema(SCHEMAS["topic_records"]).option("maxFilesPerTrigger", max_files).parquet(folder)


def expected_docs(spark, rows):
    df = spark.createDataFrame(rows, SCHEMAS["topic_records"])
    return sorted(map(tuple, once_per_record(structure_syslog(df)).collect()))


def test_stream_equals_batch(spark, scratch):
    rows = topic_rows()
    land(spark, rows, f"{scratch}/landing", 4)
    q = sp.start_syslog_to_collection(stream(spark, f"{scratch}/landing"), f"{scratch}/logs", f"{scratch}/ck",
                                      show=False)
    q.awaitTermination()
    got = sorted(map(tuple, read_batched(spark, f"{scratch}/logs", sp.COLLECTION_COLUMNS).collect()))
    assert got == expected_docs(spark, rows)
    assert len(got) == 40


def test_restart_neither_loses_nor_repeats(spark, scratch):
    rows = topic_rows()
    land(spark, rows, f"{scratch}/landing", 6)
    for _ in range(2):
        q = sp.start_syslog_to_collection(stream(spark, f"{scratch}/landing"), f"{scratch}/logs", f"{scratch}/ck",
                                          show=False)
        while not q.recentProgress and q.isActive:
            time.sleep(0.05)
        q.stop()
    q = sp.start_syslog_to_collection(stream(spark, f"{scratch}/landing"), f"{scratch}/logs", f"{scratch}/ck",
                                      show=False)
    q.awaitTermination()
    got = sorted(map(tuple, read_batched(spark, f"{scratch}/logs", sp.COLLECTION_COLUMNS).collect()))
    assert got == expected_docs(spark, rows)


def test_retried_batch_adds_nothing(spark, scratch):
    df = structure_syslog(spark.createDataFrame(topic_rows(copies=False), SCHEMAS["topic_records"]))
    write = keyed_batch_writer(f"{scratch}/logs")
    write(df, 0)
    write(df, 0)
    write(df.where("offset < 10"), 1)
    assert spark.read.parquet(f"{scratch}/logs").count() == 40


def test_replay_from_far_back_is_stored_once(spark, scratch):
    df = structure_syslog(spark.createDataFrame(topic_rows(copies=False), SCHEMAS["topic_records"]))
    write = keyed_batch_writer(f"{scratch}/logs")
    for batch in range(4):
        write(df.where(f"offset >= {5 * batch} AND offset < {5 * batch + 5}"), batch)
    write(df.where("offset < 20"), 4)
    got = spark.read.parquet(f"{scratch}/logs")
    assert got.count() == got.select("partition", "offset").distinct().count() == df.where("offset < 20").count()


def test_stream_reads_a_folder_of_files_like_one_file(spark, scratch, data_root):
    table = read_table(spark, f"{data_root}/sf0.001", "probes")
    table.repartition(5).write.parquet(f"{scratch}/probes.parquet")
    for number, base in enumerate((f"{data_root}/sf0.001", scratch)):
        (stream_table(spark, base, "probes", 1).writeStream.format("parquet").trigger(availableNow=True)
         .option("checkpointLocation", f"{scratch}/checkpoint{number}").start(f"{scratch}/out{number}").awaitTermination())
        assert spark.read.parquet(f"{scratch}/out{number}").exceptAll(table).isEmpty()
        assert spark.read.parquet(f"{scratch}/out{number}").count() == table.count()


def test_probe_matching_over_several_batches(spark, scratch, data_root):
    """Inputs in many files, read one at a time in file order, match like the batch job."""
    base = f"{data_root}/sf0.001"
    end = dt.datetime(2100, 1, 1)
    last = {"probes": ("last", "~end", end, ""), "stored_logs": ("last", "~end", "", "", "unique id last", end)}
    for name, closing in last.items():
        table = read_table(spark, base, name).repartitionByRange(5, "sent_at" if name == "probes" else "stored_at")
        table.write.parquet(f"{scratch}/{name}.parquet")
        time.sleep(1)
        spark.createDataFrame([closing], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")
    spr.start_probe_matching(stream_table(spark, scratch, "probes", 1), stream_table(spark, scratch, "stored_logs", 1),
                             f"{scratch}/outcomes", f"{scratch}/checkpoint").awaitTermination()
    got = read_batched(spark, f"{scratch}/outcomes", spr.OUTCOME_COLUMNS).where("series != '~end'")
    want = delivery.match_probes(spark, base)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_merge_replaces_and_inserts(spark, scratch):
    base = spark.createDataFrame(topic_rows(copies=False), SCHEMAS["topic_records"])
    docs = structure_syslog(base)
    coll = f"{scratch}/logs"
    merge_into_collection(docs.where("offset < 25"), coll, f"{scratch}/s0", block_size=10)
    merge_into_collection(docs.where("offset >= 15"), coll, f"{scratch}/s1", block_size=10)
    merge_into_collection(docs.where("offset < 25"), coll, f"{scratch}/s2", block_size=10)
    changed = docs.where("offset = 3").withColumn("content", F.lit("edited"))
    merge_into_collection(changed, coll, f"{scratch}/s3", block_size=10)
    got = spark.read.parquet(coll)
    assert got.count() == 40
    assert got.select("partition", "offset").distinct().count() == 40
    assert got.where("offset = 3").first()["content"] == "edited"
    assert got.where("offset = 4").first()["content"] == docs.where("offset = 4").first()["content"]


def test_merge_computes_a_load_once(spark, scratch):
    docs = structure_syslog(spark.createDataFrame(topic_rows(copies=False), SCHEMAS["topic_records"]))
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    for load in range(2):
        merge_into_collection(docs.mapInArrow(counted, docs.schema), f"{scratch}/logs", f"{scratch}/s{load}", block_size=10)
    assert computed.value == 2 * docs.count()


def test_merge_leaves_files_of_other_blocks(spark, scratch):
    """A load of the first and the last block rewrites neither the block between them nor another partition."""
    schema, coll = "partition int, offset long, content string", f"{scratch}/logs"
    rows = [(partition, offset, "old") for partition in (0, 1) for offset in range(30)]
    merge_into_collection(spark.createDataFrame(rows, schema), coll, f"{scratch}/s0", block_size=10)
    before = set(spark.read.parquet(coll).inputFiles())
    merge_into_collection(spark.createDataFrame([(0, 3, "new"), (0, 25, "new")], schema), coll, f"{scratch}/s1", block_size=10)
    after = spark.read.parquet(coll)
    assert len(before & set(after.inputFiles())) == len(before) - 2
    assert sorted(after.select("partition", "offset", "content").collect()) == sorted(
        (p, o, "new" if (p, o) in ((0, 3), (0, 25)) else c) for p, o, c in rows)


def test_merge_of_empty_loads_and_records_without_offset(spark, scratch):
    schema, coll = "partition int, offset long, content string", f"{scratch}/logs"
    loads = [[(0, 1, None), (0, None, "first"), (None, 2, "a")], [], [(0, 1, "b"), (0, 1, "b")], [(0, None, "second")]]
    for number, rows in enumerate(loads):
        merge_into_collection(spark.createDataFrame(rows, schema), coll, f"{scratch}/s{number}")
    got = {tuple(r) for r in spark.read.parquet(coll).select("partition", "offset", "content").collect()}
    assert got == {(0, 1, "b"), (0, None, "second"), (None, 2, "a")}


def test_json_sink_quarantines_or_fails(spark, scratch):
    # Made-up processed-topic records: two valid, two malformed.
    values = ['{"TIMESTAMP":"t","HOSTNAME":"h","MESSAGE":"m"}', ',{"TIMESTAMP":"t"}',
              '{\n "TIMESTAMP": "t2",\n "HOSTNAME": "h2",\n "X": 1\n}', "plain text"]
    rows = [("SyslogProcessed", 0, i, T0, None, v.encode()) for i, v in enumerate(values)]
    land(spark, rows, f"{scratch}/landing", 1)
    q = sp.start_json_topic_to_collection(stream(spark, f"{scratch}/landing"), f"{scratch}/logs1",
                                          f"{scratch}/quarantine", f"{scratch}/ck")
    q.awaitTermination()
    good = read_batched(spark, f"{scratch}/logs1", sp.PROCESSED_COLUMNS).orderBy("offset").collect()
    assert [(r["offset"], r["HOSTNAME"]) for r in good] == [(0, "h"), (2, "h2")]
    bad = read_batched(spark, f"{scratch}/quarantine", ["offset"]).orderBy("offset").collect()
    assert [r["offset"] for r in bad] == [1, 3]
    q = sp.start_json_topic_to_collection(stream(spark, f"{scratch}/landing"), f"{scratch}/logs1b",
                                          f"{scratch}/quarantineb", f"{scratch}/ckb", on_error="fail")
    with pytest.raises(Exception):
        q.awaitTermination()


def test_split_sql_stream_and_fan_out(spark, scratch):
    rows = topic_rows()
    land(spark, rows, f"{scratch}/landing", 2)
    sp.start_split_sql_stream(stream(spark, f"{scratch}/landing", 2), f"{scratch}/topic3",
                              f"{scratch}/ck3").awaitTermination()
    got = {r["offset"]: r["value"] for r in read_batched(spark, f"{scratch}/topic3", sp.TOPIC_COLUMNS).collect()}
    assert 4 not in got  # the line with a comma is skipped by the delimited read
    # Tabs do not split: the host is the word after the only space.
    assert got[3] == '{"TIMESTAMP":"2026-02-02T00:00:04+00:00\\tdb-01\\ttabbed","HOSTNAME":"line","MESSAGE":""}'
    assert got[8] == "{}"
    sp.start_fan_out(stream(spark, f"{scratch}/landing", 2), f"{scratch}/logs1", f"{scratch}/topic2",
                     f"{scratch}/ck2", show=False).awaitTermination()
    batch = spark.createDataFrame(rows, SCHEMAS["topic_records"])
    want = sorted(map(tuple, once_per_record(syslog_to_json(batch)).collect()))
    assert sorted(map(tuple, read_batched(spark, f"{scratch}/topic2", sp.TOPIC_COLUMNS).collect())) == want
    assert read_batched(spark, f"{scratch}/logs1", sp.PROCESSED_COLUMNS).count() == 40


def test_console_shows_whole_cells(spark, scratch, capfd):
    from logpulse.sources.sinks import write_console

    land(spark, [("syslog", 0, 0, T0, None, ("word " * 30 + "end").encode())], f"{scratch}/landing", 1)
    lines = stream(spark, f"{scratch}/landing").selectExpr("CAST(value AS STRING) AS line")
    write_console(lines, f"{scratch}/checkpoint").awaitTermination()
    assert "word " * 30 + "end" in capfd.readouterr().out


def test_running_state_ignores_arrival_order(spark, scratch):
    lats = [0.6, None, 0.3, 1.5, 0.0, None, 0.5, 2.5, 0.2, 0.9]
    rows = []
    for i, lat in enumerate(lats):
        sent = T0 + dt.timedelta(seconds=20 * i)
        us = None if lat is None else int(lat * 1e6)
        rows.append((f"p{i}", "s1", sent, None if us is None else sent + dt.timedelta(microseconds=us), us))
    schema = "probe_id string, series string, sent_at timestamp, observed_at timestamp, latency_us long"
    outcomes = spark.createDataFrame(rows, schema)
    # Land the outcomes newest first, one file per probe, so batches arrive out of order.
    for i in reversed(range(len(rows))):
        spark.createDataFrame([rows[i]], schema).write.mode("append").parquet(f"{scratch}/outcomes")
        time.sleep(0.01)
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 3).parquet(f"{scratch}/outcomes")
    spr.start_running_metrics(src, f"{scratch}/state", f"{scratch}/ck").awaitTermination()
    got = latest_per_key(spark, f"{scratch}/state", ["series"], spr.STATE_COLUMNS).first()
    want = running_probe_metrics(outcomes).orderBy(F.col("event_at").desc()).first()
    for c in ("sent_total", "stored_total", "not_found_total", "latest_s", "min_s", "max_s", "spread_s"):
        assert got[c] == pytest.approx(want[c]), c


def test_collector_writes_topic_and_archives(spark, data_root):
    import glob

    from logpulse.plans.pipelines import collector_ingest
    from logpulse.sources.tables import read_table

    base = os.path.join(data_root, "sf0.001")
    published = collector_ingest(spark, base)
    assert published.count() == read_table(spark, base, "wire_messages").count()
    topic_folder = published.inputFiles()[0].split("/syslog/")[0].replace("file:", "")
    days = sorted(glob.glob(os.path.join(topic_folder, "messages", "date=*")))
    kv_days = sorted(glob.glob(os.path.join(topic_folder, "messages-kv", "date=*")))
    assert days and [os.path.basename(d) for d in days] == [os.path.basename(d) for d in kv_days]
    archived = spark.read.text(os.path.join(topic_folder, "messages"))
    # Bodies may hold line breaks, so the text archive has at least one line per message.
    assert archived.count() >= published.count()


def test_streaming_collector_fans_out_once(spark, scratch):
    from logpulse.operators.collector import merge_sources
    from logpulse.sources.sinks import read_batched

    # Made-up received messages from the three sources, including a repeated one.
    schema = SCHEMAS["wire_messages"]
    day1, day2 = dt.datetime(2026, 2, 2, 23, 59, 59), dt.datetime(2026, 2, 3, 0, 0, 1)
    internal = [(day1, "collector-01", "internal", "-- MARK --", None)]
    udp = [(day1, "web-01", "udp", "sshd[1]: made-up line", [{"name": "PROGRAM", "value": "sshd"}]),
           (day2, None, "udp", "no sender", [])]
    tcp = [(day2, "db-01", "tcp", "repeat", None), (day2, "db-01", "tcp", "repeat", None)]
    for i, rows in enumerate((internal, udp, tcp)):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/wire/{i}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/wire/*")
    merged = merge_sources(stream.where("transport = 'internal'"), stream.where("transport <> 'internal'"))
    q = sp.start_collector(merged, f"{scratch}/topic", f"{scratch}/messages", f"{scratch}/kv", f"{scratch}/ck")
    q.awaitTermination()
    topic = sorted(r["value"] for r in read_batched(spark, f"{scratch}/topic", ["value"]).collect())
    assert topic == ["2026-02-02T23:59:59+00:00 collector-01 -- MARK --",
                     "2026-02-02T23:59:59+00:00 web-01 sshd[1]: made-up line",
                     "2026-02-03T00:00:01+00:00 db-01 repeat", "2026-02-03T00:00:01+00:00 db-01 repeat",
                     "2026-02-03T00:00:01+00:00 no sender"]
    archived = spark.read.text(f"{scratch}/messages")
    assert sorted(r["value"] for r in archived.collect()) == topic
    assert {str(r["date"]) for r in archived.select("date").distinct().collect()} == {"2026-02-02", "2026-02-03"}
    kv = sorted(r["value"] for r in spark.read.text(f"{scratch}/kv").collect())
    assert "2026-02-02T23:59:59.000+00:00 web-01 PROGRAM=sshd" in kv and len(kv) == 5
