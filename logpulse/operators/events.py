"""Fields of log lines that carry structure of their own: program tags and quoted Windows events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.jsonfmt import STRICT, is_json_object
from logpulse.functions.parsing import header_time, trimmed_fields
from logpulse.sources.topics import SYSLOG_TOPIC, record_text, topic_records

# "name:" or "name[123]:" before a space or the end of the text.
TAG_PATTERN = r"^([^:\[\]\s]+)(?:\[([0-9]+)\])?:(?: |\z)"
# Keys of a Windows event in JSON form, and the places of the same fields in its tab-separated form.
EVENT_FIELDS = {"EventTime": 0, "EventID": 1, "SourceName": 2, "Severity": 5, "Hostname": 6, "Message": 9}
EVENT_COLUMNS = ("event_time", "event_id", "provider", "severity", "computer", "message")
TAB_PARTS = 11


def typed_fields(text: Column) -> tuple[Column, Column, Column]:
    """``program, pid, message`` of a message: its tag, the process ID in it, and what follows."""
    part = lambda i: F.nullif(F.regexp_extract(text, TAG_PATTERN, i), F.lit(""))
    rest = F.when(text.rlike(TAG_PATTERN), F.substring(text, F.instr(text, ":") + 1, F.length(text))).otherwise(text)
    return part(1), part(2), F.trim(rest)


def typed_syslog(records: DataFrame) -> DataFrame:
    """``partition, offset, event_time, hostname, program, pid, message, line``, copies included.

    ``event_time`` is null where a line has no valid time; such lines cannot be dated."""
    rows = topic_records(records, SYSLOG_TOPIC).select("partition", "offset", record_text().alias("line"))
    time, host, text = trimmed_fields("line")
    rows = rows.select("partition", "offset", header_time(time).alias("event_time"), host.alias("hostname"), text.alias("_text"), "line")
    program, pid, message = typed_fields(F.col("_text"))
    return rows.select("partition", "offset", "event_time", "hostname", program.alias("program"), pid.alias("pid"), message.alias("message"), "line")


def windows_events(docs: DataFrame) -> DataFrame:
    """``doc_id, form`` and the fields of each document whose whole text is a quoted Windows event.

    ``form`` is ``json`` or ``tabs``.  Quotes inside are doubled.  Event numbers that
    are not plain 64-bit numbers are null."""
    outer = F.trim("content")
    quoted = docs.where((F.length(outer) >= 2) & outer.startswith('"') & outer.endswith('"'))
    inner = F.replace(F.substring(outer, F.lit(2), F.length(outer) - 2), F.lit('""'), F.lit('"'))
    rows = quoted.select("doc_id", inner.alias("_event")).withColumn("_parts", F.split("_event", "\t", -1))
    form = F.when(is_json_object(F.col("_event")), "json").when(F.size("_parts") == TAB_PARTS, "tabs")
    rows = rows.withColumn("form", form).where(F.col("form").isNotNull())
    parsed = F.from_json("_event", ", ".join(f"{name} string" for name in EVENT_FIELDS), {**STRICT, "columnNameOfCorruptRecord": "_unused"})
    rows = rows.withColumn("_json", F.when(F.col("form") == "json", parsed))
    fields = [F.when(F.col("form") == "json", F.col(f"_json.{name}")).otherwise(F.try_element_at("_parts", F.lit(place + 1))).alias(column)
              for (name, place), column in zip(EVENT_FIELDS.items(), EVENT_COLUMNS)]
    number = F.when(F.col("event_id").rlike(r"^[0-9]+\z"), F.col("event_id").try_cast("bigint"))
    return rows.select("doc_id", "form", *fields).withColumn("event_id", number)
