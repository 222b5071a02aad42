"""Golden cases for the column functions: parsers, JSON, header and archive
formats, probe extraction."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logpulse.functions.formats import format_key_values, stamp_header
from logpulse.functions.jsonfmt import decode_record, encode_record, is_json_object
from logpulse.functions.parsing import header_time, regex_fields, split_fields, trimmed_fields
from logpulse.functions.probes import claimed_sent_at, probe_id

E = ""
# line -> (regex, trim then regex, split) results, each (time, host, message).
PARSER_CASES = [
    ("T h a b", ("T", "h", "a b"), ("T", "h", "a b"), ("T", "h", "a b")),
    ("T h a  ", ("T", "h", "a  "), ("T", "h", "a"), ("T", "h", "a")),
    (" T h a", (E, E, E), ("T", "h", "a"), (E, "T", "h a")),
    ("\tT h a", (E, E, E), (E, E, E), ("\tT", "h", "a")),
    ("T  h a", ("T", "h", "a"), ("T", "h", "a"), ("T", E, "h a")),
    ("T\th\ta", ("T", "h", "a"), ("T", "h", "a"), ("T\th\ta", None, None)),
    ("T h", ("T", "h", E), ("T", "h", E), ("T", "h", E)),
    ("T h  ", ("T", "h", " "), ("T", "h", E), ("T", "h", E)),
    ("T", ("T", E, E), ("T", E, E), ("T", None, None)),
    ("", (E, E, E), (E, E, E), (E, None, None)),
    ("T h a\nb", ("T", "h", "a"), ("T", "h", "a"), ("T", "h", "a\nb")),
    ("T h a\rb", ("T", "h", "a"), ("T", "h", "a"), ("T", "h", "a\rb")),
    ("T h a,b", ("T", "h", "a,b"), ("T", "h", "a,b"), ("T", "h", "a,b")),
    (None, (None, None, None), (None, None, None), (None, None, None)),
    ("2026-02-02T00:00:48+00:00 hôst ümlaut — ok", ("2026-02-02T00:00:48+00:00", "hôst", "ümlaut — ok"),
     ("2026-02-02T00:00:48+00:00", "hôst", "ümlaut — ok"), ("2026-02-02T00:00:48+00:00", "hôst", "ümlaut — ok")),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(PARSER_CASES)], "i int, line string")
    cols = []
    for name, parser in (("r", regex_fields), ("t", trimmed_fields), ("s", split_fields)):
        cols += [c.alias(f"{name}{k}") for k, c in enumerate(parser(F.col("line")))]
    return {r["i"]: r for r in df.select("i", *cols).collect()}


@pytest.mark.parametrize("i", range(len(PARSER_CASES)))
def test_parsers(parsed, i):
    _, regex, trimmed, split = PARSER_CASES[i]
    row = parsed[i]
    assert (row["r0"], row["r1"], row["r2"]) == regex
    assert (row["t0"], row["t1"], row["t2"]) == trimmed
    assert (row["s0"], row["s1"], row["s2"]) == split


def test_header_time(spark):
    cases = [("2026-02-03T10:00:00+00:00", dt.datetime(2026, 2, 3, 10)),
             ("2026-02-03T10:00:00+05:30", dt.datetime(2026, 2, 3, 4, 30)),
             ("2026-02-03T10:00:00-01:00", dt.datetime(2026, 2, 3, 11)),
             ("2026-02-30T10:00:00+00:00", None), ("2026-02-03T24:00:00+00:00", None),
             ("2026-02-03T10:00:00Z", None), ("2026-02-03 10:00:00+00:00", None),
             ("Feb", None), ("", None), (None, None), ("2026-02-03T10:00:00+0000", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(header_time(F.col("t"))).collect()]
    assert got == [e for _, e in cases]


def test_json_encoding_and_validation(spark):
    df = spark.createDataFrame([("a", "b", "c"), ("a", None, None), (None, None, None), ("ü \"q\"", "h", "x\ty")],
                               "t string, h string, m string")
    got = [r[0] for r in df.select(encode_record(F.col("t"), F.col("h"), F.col("m"))).collect()]
    assert got == ['{"TIMESTAMP":"a","HOSTNAME":"b","MESSAGE":"c"}', '{"TIMESTAMP":"a"}', "{}",
                   '{"TIMESTAMP":"ü \\"q\\"","HOSTNAME":"h","MESSAGE":"x\\ty"}']
    # Made-up processed-topic records, valid and malformed.
    cases = [('{"TIMESTAMP":"t","HOSTNAME":"h","MESSAGE":"m"}', True), (' {"a":1}\n', True), ("{}", True),
             (',{"TIMESTAMP":"t"}', False), ('{"TIMESTAMP":"t"', False), ("plain text line", False),
             ('{"a":1} x', False), ('{"a":1}{"b":2}', False), ("[1]", False), ('"s"', False), (None, False),
             ('{\n "TIMESTAMP": "t",\n "EXTRA": 1\n}', True)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    assert [r[0] for r in df.select(is_json_object(F.col("v"))).collect()] == [e for _, e in cases]
    dec = spark.createDataFrame([('{"TIMESTAMP":"t","HOSTNAME":null,"MESSAGE":{"k":[1,2]}}',),
                                 ('{"timestamp":"lower","MESSAGE":12}',)], "v string")
    rows = dec.select(decode_record(F.col("v")).alias("d")).select("d.*").collect()
    assert tuple(rows[0]) == ("t", None, '{"k":[1,2]}')
    assert tuple(rows[1]) == (None, None, "12")


def test_header_and_key_values(spark):
    ts = dt.datetime(2026, 2, 3, 4, 5, 6, 789123)
    attrs = [{"name": "PROGRAM", "value": "sshd"}, {"name": "MSG", "value": "two words"},
             {"name": "PID", "value": None}, {"name": "A", "value": "1"}]
    df = spark.createDataFrame([(ts, "web-01", "body  ", attrs), (ts, None, None, None), (ts, "h", "x", [])],
                               "ts timestamp, sender string, body string, attrs array<struct<name:string,value:string>>")
    stamped = [r[0] for r in df.select(stamp_header(F.col("ts"), F.col("sender"), F.col("body"))).collect()]
    assert stamped == ["2026-02-03T04:05:06+00:00 web-01 body  ", "2026-02-03T04:05:06+00:00",
                       "2026-02-03T04:05:06+00:00 h x"]
    kv = [r[0] for r in df.select(format_key_values(F.col("ts"), F.col("sender"), F.col("attrs"))).collect()]
    assert kv == ['2026-02-03T04:05:06.789+00:00 web-01 A=1 MSG="two words" PROGRAM=sshd',
                  "2026-02-03T04:05:06.789+00:00 ", "2026-02-03T04:05:06.789+00:00 h"]


def test_probe_extraction(spark):
    texts = ["test message - unique id test-id-1770439230.4584 - sent at 1770439230.458434  ",
             "unique id test-id-7 - sent at nope", "no probe here", None]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    rows = df.select(probe_id(F.col("c")), claimed_sent_at(F.col("c"))).collect()
    assert rows[0][0] == "test-id-1770439230.4584"
    assert rows[0][1] == dt.datetime(2026, 2, 7, 4, 40, 30, 458434)
    assert tuple(rows[1]) == ("test-id-7", None)
    assert tuple(rows[2]) == (None, None)
    assert tuple(rows[3]) == (None, None)


@pytest.mark.parametrize("text,valid", [
    ('{"a":1}', True), (' {"a":1}\n', True), ('{"a":1,"a":2}', True), ("{}", True), ('{"a":1}] junk', False),
    ('{"a":1}} junk', False), ('{"a":1}],[1', False), ('{"a":1},"b":2', False), ('{"a":1', False), ("[1]", False), (None, False)])
def test_one_json_object_with_nothing_after_it(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(is_json_object(F.col("t")).alias("v")).first()
    assert row["v"] is valid


def test_send_time_outside_the_calendar_is_null(spark):
    df = spark.createDataFrame([("x - sent at 99999999999999999",), ("x - sent at 0.5",)], "t string")
    assert [r[0] is None for r in df.select(claimed_sent_at(F.col("t"))).collect()] == [True, False]
