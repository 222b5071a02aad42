"""Find secrets in texts by fixed patterns and by how random a string looks.

The patterns find assigned passwords, access keys and long hexadecimal strings.
Two character models, of random strings and of ordinary identifiers, then judge
every other long string: its letter pairs are more likely under one or the other,
and the log-likelihood ratio decides.  The random model learns from the values
that the patterns labelled, the other from the ordinary words of all texts.
All steps are column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm import shared

# (kind, pattern, group that holds the value, least characters of that value), in the order used for ties.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Other strings that may be secrets: long, without spaces; those without a digit are dropped later.
OTHER = ("random", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)
ORDINARY = r"[A-Za-z][A-Za-z0-9_-]{5,63}"
PIECE = r".{1,256}"       # longer strings are read in pieces; the pair of characters between two pieces does not count
LEAST_RATIO = 12.0        # natural logarithm by which a string must look more random than ordinary
_SIZE = 96                # printable ASCII characters


def _matches(text: Column, pattern: str, group: int) -> Column:
    """For each match the length of the text since the last one, its own length, and its value."""
    length = lambda parts: F.transform(parts, F.length)
    found = F.arrays_zip(length(F.split(text, pattern, -1)).alias("gap"),
                         length(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).alias("size"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    return F.when(text.rlike(pattern), F.filter(found, lambda x: x["size"].isNotNull()))


def _spans(found: DataFrame) -> DataFrame:
    """(row, rank, start, end, value) of every match that is long enough, in code points.

    Offsets add up along the matches of a text, so they take time in proportion to
    their number."""
    patterns = [*PATTERNS, OTHER]
    rows = None
    for rank, (kind, _, _, least) in enumerate(patterns):
        own = (found.where(F.col(kind).isNotNull()).select("row", F.lit(rank).alias("rank"), F.lit(least).alias("least"), F.posexplode(kind).alias("place", "x")))
        rows = own if rows is None else rows.unionByName(own)
    before = Window.partitionBy("row", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("x.gap") + F.col("x.size")).over(before).cast("int")
    return (rows.withColumn("end", end).where(F.length("x.value") >= F.col("least"))
            .select("row", "rank", (F.col("end") - F.col("x.size")).alias("start"), "end", "x.value"))


def _pair(value: Column, i: Column) -> Column:
    code = lambda at: F.least(F.greatest(F.ascii(F.substring(value, at, F.lit(1))) - 32, F.lit(0)), F.lit(_SIZE - 1))
    return code(i) * _SIZE + code(i + 1)


def _counted_pairs(values: DataFrame) -> DataFrame:
    """(pair, count) of the character pairs in the column ``value``, which holds printable ASCII.

    Pairs are counted as texts of two characters and numbered afterwards, once for each kind of pair."""
    values = values.select(F.explode(F.regexp_extract_all("value", F.lit(PIECE), F.lit(0))).alias("value"))
    places = values.where(F.length("value") > 1).select("value", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("place"))
    counted = places.groupBy(F.substring("value", F.col("place"), F.lit(2)).alias("text")).count()
    return counted.select(_pair(F.col("text"), F.lit(1)).alias("pair"), "count")


def _pair_counts(values: DataFrame) -> dict[int, int]:
    """How often each pair of characters occurs in the column ``value``; at most ``_SIZE`` squared counts."""
    return {row["pair"]: row["count"] for row in _counted_pairs(values).collect()}


def _ratios(random: dict[int, int], ordinary: dict[int, int]) -> list[float]:
    """Log-likelihood ratio of every pair: chance of the second character after the first, random against ordinary."""
    alphabet = [ord(c) - 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]
    out = [0.0] * _SIZE ** 2
    for first in alphabet:
        sums = [sum(counts.get(first * _SIZE + second, 0) for second in alphabet) for counts in (random, ordinary)]
        for second in alphabet:
            pair = first * _SIZE + second
            # The random model starts from equal chances, the ordinary one from rare pairs.
            chance = (random.get(pair, 0) + 20 / len(alphabet)) / (sums[0] + 20)
            usual = (ordinary.get(pair, 0) + 0.5) / (sums[1] + 0.5 * len(alphabet))
            out[pair] = math.log(chance / usual)
    return out


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text, ...).

    ``spans`` is an array of (start, rank, kind, end) in code points, end
    exclusive, sorted by start and kind.  A null or empty text has no spans.
    Repeated rows and null identifiers stay; other columns are ignored.  Spans of
    kind ``random`` come from the character models and never overlap the others.
    """
    text = F.col("_text")
    given = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    found = shared.saved(given.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                      *(_matches(text, pattern, group).alias(kind) for kind, pattern, group, _ in [*PATTERNS, OTHER])))
    spans = _spans(found)
    ratios = _ratios(_pair_counts(spans.where(F.col("rank") < len(PATTERNS))),
                     _pair_counts(given.select(F.explode(F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0))).alias("value"))))
    table = F.split(F.lit(",".join(f"{x:.3f}" for x in ratios)), ",").cast("array<double>")
    value = F.col("value")
    ratio = lambda piece: F.when(F.length(piece) > 1, F.aggregate(
        F.sequence(F.lit(1), F.length(piece) - 1), F.lit(0.0), lambda sum_, i: sum_ + F.get(table, _pair(piece, i)))).otherwise(0.0)
    looks_random = F.aggregate(F.regexp_extract_all(value, F.lit(PIECE), F.lit(0)), F.lit(0.0), lambda sum_, piece: sum_ + ratio(piece)) >= LEAST_RATIO
    # Of the spans around it, only those found by patterns may rule a random one out.
    upward, downward = (Window.partitionBy("row").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
                        for order in (["start", "rank"], [F.desc("start"), F.desc("rank")]))
    base = F.col("rank") < len(PATTERNS)
    reached = F.max(F.when(base, F.col("end"))).over(upward)
    follows = F.min(F.when(base, F.col("start"))).over(downward)
    apart = F.coalesce(reached <= F.col("start"), F.lit(True)) & F.coalesce(follows >= F.col("end"), F.lit(True))
    kinds = F.array(*(F.lit(kind) for kind, *_ in [*PATTERNS, OTHER]))
    kept = (spans.where(base | value.rlike("[0-9]")).withColumn("apart", apart)
            .where(base | (F.col("apart") & looks_random))
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "rank", F.get(kinds, F.col("rank")).alias("kind"), "end"))).alias("spans")))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return found.select("doc_id", "row").join(kept, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``: counts and a digest of the pattern matches, and all spans."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
    return find_secrets(shared.documents(spark, folder)).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS),
        F.sha2(_joined(F.filter(spans, lambda x: x["rank"] < len(PATTERNS))).cast("binary"), 256).alias("base_sha256"),
        _joined(spans).alias("spans"))
