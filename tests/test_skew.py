"""A probe whose document was copied thousands of times (made-up data): the
salted join must give the same outcomes as a plain computation in Python."""

import datetime as dt

from logpulse.operators.delivery import probe_outcomes

T0 = dt.datetime(2026, 2, 2)


def test_hot_probe_split_matches_brute_force(spark):
    probes = [(f"test-id-{i}", "s", T0 + dt.timedelta(seconds=10 * i), "x") for i in range(5)]
    docs = []
    for d in range(3000):
        target = 0 if d < 2400 else d % 5
        stored = T0 + dt.timedelta(milliseconds=500 * (d % 30))
        docs.append((f"d{d}", "s", "", "", f"test message - unique id test-id-{target} - sent at 1  ", stored))
    docs.append(("late", "s", "", "", "test message - unique id test-id-4 - sent at 1", T0 + dt.timedelta(seconds=55)))
    p = spark.createDataFrame(probes, "probe_id string, series string, sent_at timestamp, text string")
    s = spark.createDataFrame(docs, "doc_id string, series string, timestamp string, hostname string, "
                                    "content string, stored_at timestamp")
    want = {}
    for pid, series, sent, _ in probes:
        times = [d[5] for d in docs if d[4].split("unique id ")[1].split()[0] == pid]
        ok = [t for t in times if sent <= t <= sent + dt.timedelta(seconds=10)]
        late = [t for t in times if t > sent + dt.timedelta(seconds=10)]
        want[pid] = (min(ok) if ok else None, min(late) if late else None, len(times))
    for salts in (1, 7, 16):
        got = {r["probe_id"]: (r["observed_at"], r["first_late_at"], r["sightings"])
               for r in probe_outcomes(p, s, salts=salts).collect()}
        assert got == want, salts
    plan = probe_outcomes(p, s, salts=7)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_copies_of_one_probe_are_split_without_repeating_the_probes(spark):
    """9,901 of 10,000 made-up documents carry the same probe ID."""
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2000", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    sent = spark.range(200).selectExpr("concat('test-id-', id) AS probe_id", "'s' AS series", "timestamp'2026-02-02 00:00:00' AS sent_at")
    docs = spark.range(0, 10_000, 1, 8).selectExpr(
        "string(id) AS doc_id", "'s' AS series", "concat('test message - unique id test-id-', if(id % 100 > 0, 7, id div 100), ' - sent at 1') AS content",
        "timestamp_micros(unix_micros(timestamp'2026-02-02 00:00:01') + id) AS stored_at")
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        outcomes = probe_outcomes(sent, docs)
        rows = {r["probe_id"]: (r["latency_us"], r["sightings"]) for r in outcomes.collect()}
        plan = outcomes._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert rows == {f"test-id-{i}": (1_000_000 + 100 * i, 1) if i < 100 else (None, 0) for i in range(200)} | {"test-id-7": (1_000_001, 9_901)}
    assert "skew=true" in plan and "Generate" not in plan
