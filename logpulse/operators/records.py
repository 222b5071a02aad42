"""Syslog and processed-topic records: the three pipeline parsers, JSON encoding
and decoding, and record-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.jsonfmt import decode_record, encode_record, is_json_object, object_keys
from logpulse.functions.parsing import header_time, regex_fields, split_fields, trimmed_fields
from logpulse.sources.topics import PROCESSED_TOPIC, SYSLOG_TOPIC, once_per_record, topic_records, value_text

PARSERS = {"regex": regex_fields, "trim_regex": trimmed_fields, "split": split_fields}

# Field names per output naming: the direct store uses lower case, the JSON
# topic upper case.
FIELD_NAMES = {
    "lower": ("timestamp", "hostname", "content"),
    "upper": ("TIMESTAMP", "HOSTNAME", "MESSAGE"),
}


def line_text(value: str = "value"):
    """The record value as UTF-8 text (null when the bytes are not UTF-8)."""
    return value_text(value)


def parse_line(df: DataFrame, line: str = "line", parser: str = "regex", naming: str = "lower") -> DataFrame:
    """Add the three parsed fields of ``line`` using one of the pipeline parsers."""
    names = FIELD_NAMES[naming]
    fields = PARSERS[parser](F.col(line))
    return df.withColumns(dict(zip(names, fields)))


def select_log_fields(df: DataFrame, naming: str = "lower") -> DataFrame:
    """Keep only the parsed fields."""
    return df.select(*FIELD_NAMES[naming])


def syslog_lines(records: DataFrame) -> DataFrame:
    """``partition, offset, timestamp (broker), line`` for each distinct syslog record."""
    rows = topic_records(records, SYSLOG_TOPIC).select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), line_text().alias("line"))
    return once_per_record(rows)


def structure_syslog(records: DataFrame) -> DataFrame:
    """Scenario 1 documents: ``partition, offset, timestamp, hostname, content``."""
    rows = topic_records(records, SYSLOG_TOPIC).select("partition", "offset", line_text().alias("line"))
    return parse_line(rows, parser="regex").select("partition", "offset", "timestamp", "hostname", "content")


def syslog_to_json(records: DataFrame, parser: str = "trim_regex") -> DataFrame:
    """``partition, offset, value``: each syslog line parsed and encoded as
    compact JSON with upper-case keys (scenario 2 by default)."""
    rows = topic_records(records, SYSLOG_TOPIC).select("partition", "offset", line_text().alias("line"))
    ts, host, msg = PARSERS[parser](F.col("line"))
    return rows.select("partition", "offset", encode_record(ts, host, msg).alias("value"))


def without_delimiter(df: DataFrame, line: str = "line") -> DataFrame:
    """The one-column delimited read: a line holding a comma splits into too
    many columns and is skipped."""
    return df.where(F.col(line).isNull() | ~F.col(line).contains(","))


def delimited_rejects(records: DataFrame) -> DataFrame:
    """Syslog records the delimited read skips: ``partition, offset, value``."""
    rows = topic_records(records, SYSLOG_TOPIC).select("partition", "offset", line_text().alias("value"))
    return once_per_record(rows.where(F.col("value").contains(",")))


def parser_disagreements(records: DataFrame) -> DataFrame:
    """Lines on which the regex, trim-then-regex and split parsers disagree.

    Each parser's fields form one struct; a line disagrees when the three
    structs are not all equal.  Comparing them through one ``array_distinct``
    names every parsed field once, so the regular expressions are not
    re-evaluated for each pairwise comparison.  (Only the split parser yields
    null fields, so no two null-holding structs are ever compared.)
    """
    rows = topic_records(records, SYSLOG_TOPIC).select("partition", "offset", line_text().alias("line"))
    rows = rows.where(F.col("line").isNotNull())
    names = ("time", "host", "text")
    structs = [F.struct(*[f.alias(n) for f, n in zip(parser(F.col("line")), names)])
               for parser in (regex_fields, trimmed_fields, split_fields)]
    parsed = rows.select("partition", "offset", F.array(*structs).alias("_p"))
    differ = parsed.where(F.size(F.array_distinct("_p")) > 1)
    fields = [F.col("_p")[i][n].alias(f"{prefix}_{n}") for i, prefix in enumerate("rts") for n in names]
    return once_per_record(differ.select("partition", "offset", *fields))


def invalid_header_times(records: DataFrame) -> DataFrame:
    """Non-null syslog lines whose first token is not an ISO time with offset."""
    rows = topic_records(records, SYSLOG_TOPIC).where(F.col("value").isNotNull())
    rows = parse_line(rows.select("partition", "offset", line_text().alias("line")), parser="regex")
    bad = rows.where(header_time(F.col("timestamp")).isNull())
    return once_per_record(bad.select("partition", "offset", "timestamp", "hostname"))


# Processed-topic (JSON) records ------------------------------------------------

def processed_records(records: DataFrame) -> DataFrame:
    """``partition, offset, value, valid`` for each landed processed record, copies included.

    A record is valid when its value is UTF-8 text holding exactly one JSON
    object with only white space around it.  Callers drop copies from the small
    rows that they derive, so the texts themselves are never shuffled.
    """
    rows = topic_records(records, PROCESSED_TOPIC).select("partition", "offset", line_text().alias("value"))
    valid = F.col("value").isNotNull() & is_json_object(F.col("value"))
    return rows.withColumn("valid", valid)


def validate_json(records: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split processed-topic records into ``(good, bad)``: decoded documents and
    quarantined raw records.  ``on_error="fail"`` raises on the first invalid
    record instead (this runs a job)."""
    checked = processed_records(records)
    bad = once_per_record(quarantined(checked))
    if on_error == "fail":
        first = bad.orderBy("partition", "offset").first()
        if first is not None:
            raise ValueError(f"record {first['partition']}/{first['offset']} is not a JSON object")
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return once_per_record(decode_processed(checked)), bad


def decode_processed(checked: DataFrame) -> DataFrame:
    """Valid records decoded to ``partition, offset, TIMESTAMP, HOSTNAME, MESSAGE``."""
    return (checked.where("valid")
            .select("partition", "offset", decode_record(F.col("value")).alias("doc"))
            .select("partition", "offset", "doc.TIMESTAMP", "doc.HOSTNAME", "doc.MESSAGE"))


def quarantined(checked: DataFrame) -> DataFrame:
    """Invalid records with their position and raw text."""
    return checked.where(~F.col("valid")).select("partition", "offset", "value")


def recovered_records(records: DataFrame) -> DataFrame:
    """``partition, offset, value, repair, TIMESTAMP, HOSTNAME, MESSAGE`` for each invalid processed record.

    ``comma``: one JSON object but for a comma before it.  ``line``: a plain log line
    that starts with a valid time.  ``none``: no log entry can be read."""
    rows = once_per_record(quarantined(processed_records(records)))
    after_comma = F.regexp_replace("value", r"^([ \t\r\n]*),", "$1")
    with_comma = F.col("value").rlike(r"^[ \t\r\n]*,") & is_json_object(after_comma)
    names = FIELD_NAMES["upper"]
    line = F.struct(*(field.alias(name) for name, field in zip(names, trimmed_fields("value"))))
    rows = rows.withColumn("_line", line)
    repair = F.when(with_comma, "comma").when(header_time("_line.TIMESTAMP").isNotNull(), "line").otherwise("none")
    rows = rows.withColumn("repair", repair)
    entry = F.when(F.col("repair") == "comma", decode_record(after_comma)).when(F.col("repair") == "line", F.col("_line"))
    return rows.select("partition", "offset", "value", "repair", entry.alias("_e")).select("partition", "offset", "value", "repair", "_e.*")


def field_census(checked: DataFrame) -> DataFrame:
    """``field, documents``: how many valid records carry each top-level key."""
    found = once_per_record(checked.where("valid").select("partition", "offset", F.array_distinct(object_keys(F.col("value"))).alias("keys")))
    keys = found.select(F.explode("keys").alias("field"))
    return keys.groupBy("field").agg(F.count(F.lit(1)).alias("documents"))


def parser_loss_summary(records: DataFrame) -> DataFrame:
    """``parser, records, kept, empty_time, empty_host, empty_text``: for each
    pipeline parser over the distinct syslog records with readable text, how
    many survive the route's read (the delimited read of the split route skips
    lines with a comma) and how many of those get an empty or missing field."""
    rows = topic_records(records, SYSLOG_TOPIC).select("partition", "offset", line_text().alias("line"))
    blank = lambda c: F.coalesce(c == "", F.lit(True))
    flags, aggs = [], [F.count(F.lit(1)).alias("records")]
    for name, parser in PARSERS.items():
        kept = ~F.col("line").contains(",") if name == "split" else F.lit(True)
        flags.append(kept.alias(f"_{name}_kept"))
        aggs.append(F.count_if(f"_{name}_kept").alias(f"{name}_kept"))
        for part, field in zip(("time", "host", "text"), parser(F.col("line"))):
            flags.append((kept & blank(field)).alias(f"_{name}_{part}"))
            aggs.append(F.count_if(f"_{name}_{part}").alias(f"{name}_{part}"))
    rows = once_per_record(rows.where(F.col("line").isNotNull()).select("partition", "offset", *flags))
    totals = rows.agg(*aggs)
    out = F.array(*[F.struct(F.lit(n).alias("parser"), F.col("records"), F.col(f"{n}_kept").alias("kept"),
                             F.col(f"{n}_time").alias("empty_time"), F.col(f"{n}_host").alias("empty_host"),
                             F.col(f"{n}_text").alias("empty_text")) for n in PARSERS])
    return totals.select(F.inline(out))
