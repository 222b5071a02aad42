"""What counts as one JSON object.  All records are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from logpulse.functions.jsonfmt import is_json_object
from logpulse.operators.records import recovered_records
from logpulse.plans import logs
from logpulse.sources.tables import SCHEMAS

GOOD = ['{"a":1}', "{}", ' {"a":{"b":[1,2.50,null]}} \r\n\t', '{"a":1,"a":2}', '{"_corrupt":"x"}', '{"é":"\\u00e9\\n"}']
BAD = ["{'a':1}", '{"a":"x\ny"}', '{"a":"\t"}', '{"a":1} x', '{"a":1}} x', '{"a":1}] x', '{"a":1},{}', '{"a":1}, "b":{}', "[{}]", '"x"', "",
       "  ", '{"a":01}', '{"a":NaN}', '{"a":Infinity}', '{"a":.5}', "{a:1}", '{"a":1,}', ',{"a":1}', '{"a"', '{"a":1}\x0b', '{"a":1}//c', None]


def test_only_one_strict_object_is_valid(spark):
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(GOOD + BAD)], "i int, text string")
    found = {row["text"] for row in rows.where(is_json_object(F.col("text"))).collect()}
    assert found == set(GOOD)
    assert all(isinstance(json.loads(text), dict) for text in GOOD)


@pytest.fixture
def topic(spark, tmp_path):
    values = [b'{"TIMESTAMP":"t","HOSTNAME":"h","MESSAGE":"m"}', b"{'TIMESTAMP':'t'}", b'{"MESSAGE":"a\nb"}', b' ,{"HOSTNAME":"h","MESSAGE":7}',
              b"2026-02-02T00:00:00+00:00 host", b",,{}", b"{} \xe9\xff", None]
    rows = [("SyslogProcessed", 0, i, None, None, value) for i, value in enumerate(values)]
    spark.createDataFrame(rows + rows, SCHEMAS["topic_records"]).write.parquet(str(tmp_path / "topic_records.parquet"))
    return str(tmp_path)


def test_quarantine_keeps_each_record_once_over_two_runs(spark, topic):
    for _ in range(2):
        found = logs.json_quarantine(spark, topic, f"{topic}/quarantine")
        assert sorted(row["offset"] for row in found.collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert [tuple(row) for row in logs.collection_field_census(spark, topic).orderBy("field").collect()] == [
        ("HOSTNAME", 1), ("MESSAGE", 1), ("TIMESTAMP", 1)]


def test_rejected_records_are_repaired_where_they_hold_an_entry(spark, topic):
    found = recovered_records(spark.read.parquet(f"{topic}/topic_records.parquet")).orderBy("offset").drop("partition", "value").collect()
    none = (None, None, None)
    assert [tuple(row) for row in found] == [
        (1, "none", *none), (2, "none", *none), (3, "comma", None, "h", "7"), (4, "line", "2026-02-02T00:00:00+00:00", "host", ""),
        (5, "none", *none), (6, "none", *none), (7, "none", *none)]
