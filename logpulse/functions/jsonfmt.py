"""JSON records on the processed topic: encoding, validation and decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case keys, in this order, of a processed log record.
RECORD_KEYS = ("TIMESTAMP", "HOSTNAME", "MESSAGE")
# Spark also reads single quotes, raw control characters in strings and NaN unless told not to.
STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false",
          "allowUnquotedControlChars": "false", "allowNonNumericNumbers": "false"}
RECORD_SCHEMA = "TIMESTAMP string, HOSTNAME string, MESSAGE string"


def encode_record(time: Column, host: Column, message: Column) -> Column:
    """Compact JSON ``{"TIMESTAMP":..,"HOSTNAME":..,"MESSAGE":..}``.

    Null fields are left out, so a null line becomes ``{}``; non-ASCII text is
    written as itself.
    """
    return F.to_json(
        F.struct(time.alias("TIMESTAMP"), host.alias("HOSTNAME"), message.alias("MESSAGE")),
        {"ignoreNullFields": "true"})


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object with only white space around it.

    The text is parsed strictly, once inside brackets and once as the value of a
    key.  What follows the object breaks at least one of the two, also when it
    starts with a closing bracket.  Objects may repeat a key.  Null text gives false.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<_corrupt string>>", STRICT)
    value = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "struct<_corrupt string>", STRICT)
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & (F.size(elements) == 1) & value["_corrupt"].isNull(), F.lit(False))


def decode_record(text: Column) -> Column:
    """Struct of the exact (case-sensitive) keys TIMESTAMP, HOSTNAME, MESSAGE.

    A missing key or JSON null gives null; a non-string value gives its compact
    JSON text.
    """
    return F.from_json(text, RECORD_SCHEMA)


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object, in document order."""
    return F.json_object_keys(text)
