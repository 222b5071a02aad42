"""Appending to collections and external stores once.  All documents are made up for the test."""

import os

import pytest

from logpulse.plans import delivery
from logpulse.sources import offset_ranges
from logpulse.sources.offset_ranges import Segment, with_batch
from logpulse.sources.sinks import append_to_store, keyed_batch_writer, write_store

DOCUMENT = "doc_id string, content string"


@pytest.fixture
def note_store(spark):
    """A store without a path: every row becomes a note in the room named by its options, at once and for good."""
    from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

    class Reader(DataSourceReader):
        def __init__(self, room):
            self.room = room

        def read(self, partition):
            import json
            import os
            for name in os.listdir(self.room):
                with open(os.path.join(self.room, name)) as note:
                    yield tuple(json.load(note))

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            import json
            import os
            import uuid
            for row in rows:
                if row[0] == self.options.get("breaks_at"):
                    raise OSError("the connection was lost")
                with open(os.path.join(self.options["room"], uuid.uuid4().hex), "w") as note:
                    json.dump(list(row), note)
            return WriterCommitMessage()

    class NoteStore(DataSource):
        @classmethod
        def name(cls):
            return "notes"

        def schema(self):
            return "doc_id string, content string"

        def reader(self, schema):
            return Reader(self.options["room"])

        def writer(self, schema, overwrite):
            return Writer(dict(self.options))

    spark.dataSource.register(NoteStore)
    return "notes"


def test_a_failed_write_is_repeated_without_second_copies(spark, note_store, tmp_path):
    rows = spark.createDataFrame([(f"d{i:02}", "text") for i in range(20)], DOCUMENT).repartition(4, "doc_id")
    options = {"room": str(tmp_path)}
    with pytest.raises(Exception, match="connection was lost"):
        append_to_store(rows, note_store, {**options, "breaks_at": "d07"}, ["doc_id"])
    for _ in range(2):
        append_to_store(rows, note_store, options, ["doc_id"])
        stored = spark.read.format(note_store).options(**options).load()
        assert sorted(row["doc_id"] for row in stored.collect()) == [f"d{i:02}" for i in range(20)]


def test_a_stream_fills_a_store_once(spark, note_store, tmp_path):
    room, landing = tmp_path / "room", str(tmp_path / "landing")
    room.mkdir()
    for _ in range(2):      # the same documents land twice
        spark.createDataFrame([(f"d{i}", "text") for i in range(5)], DOCUMENT).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(DOCUMENT).option("maxFilesPerTrigger", 1).parquet(landing)
    write_store(stream, note_store, {"room": str(room)}, str(tmp_path / "checkpoint"), ["doc_id"]).awaitTermination()
    assert len(os.listdir(room)) == 5


def test_segments_stay_few_and_cover_every_batch():
    segments = []
    for batch in range(5000):
        segments = with_batch(segments, batch, {"0": (10 * batch, 10 * batch + 9)})
    assert len(segments) < 100
    assert sum(s.batches for s in segments) == 5000
    assert not any(s.meets({"0": (50_000, 60_000)}) for s in segments)
    assert not any(s.meets({"1": (0, 60_000)}) for s in segments)
    for low in (0, 777, 49_990):
        assert [s for s in segments if s.meets({"0": (low, low)})] == [s for s in segments if s.first <= low // 10 <= s.last]
    assert Segment(0, 3, 4, None).meets({"9": (1, 1)})


def test_new_offsets_are_stored_without_reading_the_collection(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "logs")
    batch = lambda low: spark.range(low, low + 10).selectExpr("0 AS partition", "id AS offset")
    write = keyed_batch_writer(path)
    for number in range(4):
        write(batch(10 * number), number)
    plans = []
    monkeypatch.setattr("logpulse.sources.sinks.write_batch", lambda rows, *_, **__: plans.append(rows._jdf.queryExecution().toString()))
    write(batch(40), 4)
    write(batch(35), 5)
    assert ["FileScan" in plan for plan in plans] == [False, True]


def test_a_lost_or_broken_range_file_costs_a_read_but_no_copies(spark, tmp_path):
    path = str(tmp_path / "logs")
    rows = spark.range(10).selectExpr("0 AS partition", "id AS offset")
    write = keyed_batch_writer(path)
    write(rows, 0)
    (tmp_path / "logs" / offset_ranges.FILE).write_text('[{"first":')
    os.remove(tmp_path / "logs" / f".{offset_ranges.FILE}.crc")
    write(rows, 1)
    assert spark.read.parquet(path).count() == 10


def test_a_second_repair_finds_nothing(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    folders = str(tmp_path / "collections"), str(tmp_path / "positions")
    first = delivery.missing_document_repair(spark, base, *folders)
    assert first.count() > 0
    assert delivery.missing_document_repair(spark, base, *folders).isEmpty()
    assert spark.read.parquet(folders[0]).count() == spark.read.parquet(folders[1]).count() == first.count()


def test_consolidating_twice_changes_nothing(spark, data_root, tmp_path):
    base, options = os.path.join(data_root, "sf0.001"), {"path": str(tmp_path / "store")}
    runs = [sorted(map(str, delivery.consolidate_collections(spark, base, "parquet", options).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    assert delivery.consolidate_collections(spark, base, "parquet", options).selectExpr("sum(copies)").first()[0] == spark.read.parquet(
        f"{base}/stored_logs.parquet").count()
