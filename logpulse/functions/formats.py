"""Text layouts written by the collector: the syslog header and the key-value line.

Both expect the session time zone to be UTC (see ``logpulse.use_utc``), so the
printed offset is always ``+00:00``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssxxx"
KV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSxxx"


def stamp_header(received_at: Column, sender: Column, body: Column) -> Column:
    """``<receive time> <sender> <body>``: the line the collector puts on the topic.

    Seconds are truncated; a null sender or body is left out together with its
    space.  The body is kept exactly, syslog header, line breaks and all.
    """
    return F.concat_ws(" ", F.date_format(received_at, HEADER_TIME_FORMAT), sender, body)


def format_key_values(received_at: Column, sender: Column, attrs: Column) -> Column:
    """``<time with ms> <sender> name=value ...`` for the key-value archive.

    Pairs with a null value are skipped; the rest are sorted by name and then
    value (binary order).  A value with a space is wrapped in double quotes.  A
    null or empty list adds nothing, and a null sender prints as empty text.
    """
    pairs = F.array_sort(F.filter(attrs, lambda a: a["value"].isNotNull()))
    rendered = F.transform(
        pairs,
        lambda a: F.concat(
            F.lit(" "), a["name"], F.lit("="),
            F.when(a["value"].contains(" "), F.concat(F.lit('"'), a["value"], F.lit('"')))
             .otherwise(a["value"])))
    return F.concat(
        F.date_format(received_at, KV_TIME_FORMAT), F.lit(" "), F.coalesce(sender, F.lit("")),
        F.coalesce(F.array_join(rendered, ""), F.lit("")))
