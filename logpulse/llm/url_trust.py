"""Allow or block web pages by rules, and by trust that spreads over links between hosts.

Rules decide the pages they fit.  Hosts with allowed pages are trusted seeds, hosts
with blocked pages distrusted ones.  Two personalised PageRanks run side by side:
trust flows along links, since good hosts rarely link to bad ones; distrust flows
against them, since who links to bad hosts is suspect.  A page without a rule is
blocked when the distrust of its host exceeds its trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm import shared
from logpulse.sources.tables import read_table

# (verdict, host, start of the path); a rule also holds for subdomains, and the longest rule that fits wins.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
DAMPING = 0.85
SETTLED = 0.001           # share of all rank that may still move when the ranking ends
LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>:@]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    start = F.instr(F.col(url), "://")
    rest = F.when(start > 0, F.substring(F.col(url), start + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _by_rule(rules, result) -> Column:
    """``result(rule)`` of the longest rule that fits ``host`` and ``path``, else null."""
    fits = lambda host, path: ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
    ordered = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    return F.coalesce(F.lit(None).cast("string"), *(F.when(fits(host, path), F.lit(result(verdict, host, path)))
                                                    for verdict, host, path in ordered))


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts: links in the pages, and each host with its parent domain.

    A parent counts only where it is a host itself, with pages or links to it.  Sites
    that merely share a suffix such as ``co.uk`` have nothing to do with each other."""
    linked = (pages.where("host != ''").select(F.col("host").alias("source"),
                                             F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("target"))
              .withColumn("target", F.translate("target", _UPPER, _LOWER)).groupBy("source", "target").agg(F.count("*").alias("links")))
    hosts = pages.select("host").unionByName(linked.select(F.col("target").alias("host"))).distinct()
    parent = (hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("target"))
              .join(hosts.where("host != ''").withColumnRenamed("host", "target"), "target", "left_semi")
              .select("source", "target", F.lit(1).alias("links")))
    family = parent.unionByName(parent.select(F.col("target").alias("source"), F.col("source").alias("target"), "links"))
    return (linked.unionByName(family).where("source != target")
            .groupBy("source", "target").agg(F.sum("links").cast("double").alias("links")))


def spread_trust(links: DataFrame, seeds: DataFrame, settled: float = SETTLED) -> DataFrame:
    """(host, trust, distrust) once a step moves at most ``settled`` of either ranking; ``seeds`` has the same columns.

    What a step moves shrinks by the damping each time, so the ranking always ends."""
    ways = (links.select("source", "target", "links", F.lit(0).alias("kind"))
            .unionByName(links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links", F.lit(1).alias("kind"))))
    out = ways.groupBy("kind", "source").agg(F.sum("links").alias("all"))
    ways = shared.saved(ways.join(out, ["kind", "source"]).select("kind", "source", "target", (F.col("links") / F.col("all")).alias("part")))
    start = (seeds.select("host", F.explode(F.map_from_arrays(F.array(F.lit(0), F.lit(1)), F.array("trust", "distrust"))).alias("kind", "rank"))
             .where("rank > 0"))
    total = {row["kind"]: row["sum"] for row in start.groupBy("kind").agg(F.sum("rank").alias("sum")).collect()}
    share = F.when(F.col("kind") == 0, F.lit(total.get(0, 1.0))).otherwise(F.lit(total.get(1, 1.0)))
    start = shared.saved(start.select("kind", "host", (F.col("rank") / share).alias("rank")))
    rank = start
    while True:
        before = rank
        for _ in range(3):
            moved = (rank.withColumnRenamed("host", "source").join(ways, ["kind", "source"])
                     .select("kind", F.col("target").alias("host"), (F.col("rank") * F.col("part") * DAMPING).alias("rank")))
            rank = (moved.unionByName(start.select("kind", "host", (F.col("rank") * (1 - DAMPING)).alias("rank")))
                    .groupBy("kind", "host").agg(F.sum("rank").alias("rank")))
        rank = shared.saved(rank)
        change = (rank.unionByName(before.select("kind", "host", (-F.col("rank")).alias("rank"))).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
                  .groupBy("kind").agg(F.sum(F.abs("rank")).alias("change")).agg(F.max("change")).first()[0])
        if (change or 0.0) <= settled:
            break
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0))
    return rank.groupBy("host").agg(of(0).alias("trust"), of(1).alias("distrust"))


def judge_pages(pages: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every row of ``pages`` (page_id, url, html, ...).

    A null address or one without ``://`` has an empty host and path; a page whose
    host no seed reaches is allowed.  A null page has no links.  Repeated rows stay;
    other columns are ignored.
    """
    host, path = host_and_path("url")
    placed = (pages.select("page_id", host.alias("host"), path.alias("path"), "html")
              .withColumn("rule", _by_rule(rules, lambda verdict, host, path: host + path))
              .withColumn("ruled", _by_rule(rules, lambda verdict, host, path: verdict)))
    seeds = placed.where("ruled is not null").groupBy("host").agg(
        F.count_if(F.col("ruled") == "allow").cast("double").alias("trust"),
        F.count_if(F.col("ruled") == "block").cast("double").alias("distrust"))
    ranks = spread_trust(host_links(placed), seeds)
    method = F.when(F.coalesce("distrust", F.lit(0.0)) > F.coalesce("trust", F.lit(0.0)), "block").otherwise("allow")
    return (placed.drop("html").join(ranks, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"), "trust", "distrust"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all ``pages``."""
    return judge_pages(read_table(spark, folder, "pages"))
