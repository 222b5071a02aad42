"""Silence of hosts, with rows worked out by hand.  All log lines are made up for the test."""

import datetime as dt

from logpulse.operators.logstats import host_silence_gaps

DAY = dt.datetime(2026, 2, 2)


def test_only_pauses_longer_than_the_limit_count(spark):
    minutes = {"a": [0, 59, 119, 180], "b": [10, 70, 130], "c": [5]}
    rows = [("syslog", 0, 100 * i + m, DAY + dt.timedelta(minutes=m), None, f"2026-02-02T00:00:00+00:00 {host} text".encode())
            for i, (host, own) in enumerate(minutes.items()) for m in own]
    records = spark.createDataFrame(rows + rows[:2], "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    assert [tuple(r) for r in host_silence_gaps(records).collect()] == [
        ("a", DAY + dt.timedelta(minutes=119), DAY + dt.timedelta(minutes=180), 3660.0)]
