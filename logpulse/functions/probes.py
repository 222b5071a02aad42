"""Probe messages: ``test message - unique id <probe_id> - sent at <epoch seconds>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The probe ID is the first whitespace-free token after this marker.
PROBE_MARKER = "unique id "
PROBE_ID_PATTERN = r"unique id (\S+)"
# The claimed send time, epoch seconds with up to six decimals.
SENT_AT_PATTERN = r" - sent at (\S+)"
PROBE_ID_PREFIX = "test-id-"
# First and last second of a timestamp, from the epoch.
TIMESTAMP_RANGE = (-62_135_596_800, 253_402_300_799)


def may_carry_probe(text: Column) -> Column:
    """Cheap pre-check (a substring search) that every probe message passes;
    filtering on it first keeps ordinary log lines away from the regex."""
    return text.contains(PROBE_MARKER)


def probe_id(text: Column) -> Column:
    """The probe ID carried by a message, or null when it carries none."""
    token = F.regexp_extract(text, PROBE_ID_PATTERN, 1)
    return F.when(token != "", token)


def claimed_sent_at(text: Column) -> Column:
    """The send time written in a probe message, to the microsecond; null if
    absent, not a number or outside the years 1 to 9999."""
    token = F.regexp_extract(text, SENT_AT_PATTERN, 1)
    seconds = F.when(token != "", token).try_cast("decimal(24,6)")
    return F.timestamp_seconds(F.when(seconds.between(*TIMESTAMP_RANGE), seconds))


def probe_message(pid: Column, sent_at: Column) -> Column:
    """The text a probe sender writes for ``pid`` sent at ``sent_at``."""
    seconds = (F.unix_micros(sent_at).cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(24,6)")
    return F.concat(F.lit("test message - unique id "), pid, F.lit(" - sent at "), seconds.cast("string"))
