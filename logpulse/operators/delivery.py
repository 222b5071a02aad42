"""Delivery analytics: match sent probes to stored documents and summarise.

The core is one interval join.  Stored documents are reduced to *sightings*
``(series, probe_id, stored_at)`` by reading the probe ID out of their text, and
probes are joined to them on ``(series, probe_id)``; the time bound
``sent_at <= stored_at <= sent_at + deadline`` is evaluated inside the
per-probe aggregation.  The equi-key is unique per probe, so the join spreads
evenly, and probe IDs with a huge number of copies are split over several
tasks (see ``probe_outcomes``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.parsing import header_time
from logpulse.functions.probes import PROBE_ID_PREFIX, claimed_sent_at, may_carry_probe, probe_id
from logpulse.operators.series import DAY_US, join_on, time_chunk, with_next, with_previous

DEADLINE_SECONDS = 10
# Upper bounds (seconds) of the exporter's latency histogram buckets; +Infinity
# is added as the last bucket.
LATENCY_BUCKETS = (0.1, 0.5, 1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0)
INF = float("inf")
QUANTILES = (0.5, 0.95, 0.99)
US = 1_000_000


def seconds(us: Column) -> Column:
    return us / F.lit(float(US))


def sightings(docs: DataFrame, field: str = "content") -> DataFrame:
    """``series, probe_id, stored_at, doc_key`` for every stored document that
    carries a probe ID and a store time; ``doc_key`` is a hash of the document's
    identity, used to spread one probe's many copies over tasks."""
    ident = [F.col("doc_id")] if "doc_id" in docs.columns else [F.col(field)]
    return (docs.where(may_carry_probe(F.col(field))).select("series", probe_id(F.col(field)).alias("probe_id"), "stored_at",
                        F.xxhash64(*ident, F.col("stored_at")).alias("doc_key"))
                .where(F.col("probe_id").isNotNull() & F.col("stored_at").isNotNull()))


def extract_probe_ids(docs: DataFrame, field: str = "content") -> DataFrame:
    """``doc_id, probe_id, claimed_sent_at`` for documents holding a probe message."""
    pid = probe_id(F.col(field))
    return (docs.where(may_carry_probe(F.col(field))).select("doc_id", pid.alias("probe_id"), claimed_sent_at(F.col(field)).alias("claimed_sent_at"))
                .where(F.col("probe_id").startswith(PROBE_ID_PREFIX)))


def probe_outcomes(probes: DataFrame, docs: DataFrame, deadline_s: float = DEADLINE_SECONDS,
                   field: str = "content", salts: int = 1) -> DataFrame:
    """One row per probe: ``probe_id, series, sent_at, observed_at, latency_us,
    first_late_at, sightings``.

    ``observed_at`` is the earliest sighting in ``[sent_at, sent_at + deadline]``;
    ``first_late_at`` the earliest after the deadline; ``sightings`` counts every
    sighting whatever its time.

    Skew: the sightings of a probe whose document was copied very many times are
    split over several tasks by adaptive execution, which an inner join allows;
    probes without a sighting are added after it.  Where adaptive execution is
    off, ``salts`` spreads them over that many tasks, at the price of as many
    copies of every probe in the join.  The documents' text is read once.
    """
    seen = sightings(docs, field)
    sent = probes.select("series", "probe_id", "sent_at")
    keys, targets = ["series", "probe_id"], sent
    if salts > 1:
        keys = [*keys, "_salt"]
        seen = seen.withColumn("_salt", F.pmod("doc_key", F.lit(salts)).cast("int"))
        targets = sent.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    found = seen.join(targets, on=keys).select(*sent.columns, "stored_at")
    return _outcomes(found.unionByName(sent, allowMissingColumns=True), int(round(deadline_s * US)))


def _outcomes(rows: DataFrame, deadline_us: int) -> DataFrame:
    """Outcomes from one row per probe and sighting, and one without ``stored_at`` per probe."""
    delay = F.unix_micros("stored_at") - F.unix_micros("sent_at")
    in_time = (delay >= 0) & (delay <= deadline_us)
    outcomes = rows.groupBy("series", "probe_id", "sent_at").agg(
        F.min(F.when(in_time, F.col("stored_at"))).alias("observed_at"),
        F.min(F.when(delay > deadline_us, F.col("stored_at"))).alias("first_late_at"),
        F.count("stored_at").alias("sightings"))
    latency = F.unix_micros("observed_at") - F.unix_micros("sent_at")
    return outcomes.withColumn("latency_us", latency).select(
        "probe_id", "series", "sent_at", "observed_at", "latency_us", "first_late_at", "sightings")


def match_probes(outcomes: DataFrame) -> DataFrame:
    return outcomes.select("probe_id", "series", "sent_at", "observed_at", "latency_us")


def lost_probes(outcomes: DataFrame) -> DataFrame:
    """Probes with no sighting before the deadline; ``arrived_later`` when one
    came after it."""
    return (outcomes.where(F.col("observed_at").isNull())
            .select("probe_id", "series", "sent_at", F.col("first_late_at").isNotNull().alias("arrived_later")))


def late_deliveries(outcomes: DataFrame) -> DataFrame:
    """Lost probes that were stored after the deadline, with how late."""
    delay = seconds(F.unix_micros("first_late_at") - F.unix_micros("sent_at"))
    return (outcomes.where(F.col("observed_at").isNull() & F.col("first_late_at").isNotNull())
            .select("probe_id", "series", "sent_at", F.col("first_late_at").alias("first_seen_at"),
                    delay.alias("delay_s")))


def duplicate_deliveries(outcomes: DataFrame) -> DataFrame:
    """``series, probes_with_copies, extra_copies`` over all sightings."""
    return outcomes.groupBy("series").agg(
        F.count_if(F.col("sightings") >= 2).alias("probes_with_copies"),
        F.sum(F.greatest(F.col("sightings") - 1, F.lit(0))).cast("long").alias("extra_copies"))


def delivery_counts(outcomes: DataFrame, by: Sequence[str] = ("series",)) -> DataFrame:
    """``sent, stored, not_found`` probe counts (log traffic is not counted)."""
    return (outcomes.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("sent"), F.count("observed_at").alias("stored"))
            .withColumn("not_found", F.col("sent") - F.col("stored")))


def latency_histogram(outcomes: DataFrame, bounds: Sequence[float] = LATENCY_BUCKETS,
                      by: Sequence[str] = ("series",)) -> DataFrame:
    """Cumulative histogram: ``le, bucket_count, latency_sum, latency_count``.

    One pass: every bucket is a conditional count in the same aggregation
    (compared in integer microseconds), then the row is unfolded per bound.
    """
    bounds = list(bounds) + [INF]
    lat = F.col("latency_us")
    aggs = [F.count_if(lat <= F.lit(int(round(b * US)))).alias(f"b{i}") if b != INF
            else F.count(lat).alias(f"b{i}") for i, b in enumerate(bounds)]
    agg = outcomes.groupBy(*by).agg(*aggs, F.coalesce(F.sum(lat), F.lit(0)).alias("sum_us"),
                                    F.count(lat).alias("latency_count"))
    pairs = F.array(*[F.struct(F.lit(b).cast("double").alias("le"), F.col(f"b{i}").alias("bucket_count"))
                      for i, b in enumerate(bounds)])
    return agg.select(*by, F.inline(pairs), seconds(F.col("sum_us")).alias("latency_sum"), "latency_count")


def latest_latency(outcomes: DataFrame, by: Sequence[str] = ("series",)) -> DataFrame:
    """Latency (s) of the most recently found probe; ties go to the greater ID."""
    return (outcomes.where(F.col("observed_at").isNotNull()).groupBy(*by)
            .agg(seconds(F.max_by("latency_us", F.struct("observed_at", "probe_id"))).alias("latest_s")))


def latency_extremes(outcomes: DataFrame, by: Sequence[str] = ("series",)) -> DataFrame:
    """Smallest and largest strictly positive latency (s); 0 when there is none."""
    pos = F.when(F.col("latency_us") > 0, F.col("latency_us"))
    return outcomes.groupBy(*by).agg(
        seconds(F.coalesce(F.min(pos), F.lit(0))).alias("min_s"),
        seconds(F.coalesce(F.max(pos), F.lit(0))).alias("max_s"))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float],
                      bucket_width: int = 10_000) -> DataFrame:
    """Exact interpolated percentiles of an integer column, per key: ``keys, q,
    lo_value, hi_value, frac``; the percentile is ``lo + frac * (hi - lo)``.

    With the n values sorted as x0..x(n-1) and h = q(n-1): lo = x(floor h),
    hi = x(ceil h), frac = h - floor h.

    No task sorts a whole key.  Values are counted per distinct value and per
    value bucket of ``bucket_width`` (both combined map-side); a running count
    over the few buckets of a key locates the buckets holding the wanted ranks,
    and only the values of those buckets are ordered.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_vb", F.floor(F.col(value) / F.lit(bucket_width))))
    buckets = counts.groupBy(*keys, "_vb").agg(F.sum("_c").alias("_bc"))
    wb = Window.partitionBy(*keys).orderBy("_vb")
    buckets = buckets.withColumns({
        "_before": F.coalesce(F.sum("_bc").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_n": F.sum("_bc").over(Window.partitionBy(*keys)),
    })
    targets = buckets.select(*keys, "_vb", "_before", "_bc", "_n",
                             F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q"))
    h = F.col("q") * (F.col("_n") - 1)
    targets = targets.withColumns({"_h": h, "_fl": F.floor(h), "_ce": F.ceil(h)})
    inside = lambda r: (F.col("_before") <= r) & (r < F.col("_before") + F.col("_bc"))
    targets = targets.where(inside(F.col("_fl")) | inside(F.col("_ce")))
    wanted = targets.select(*keys, "_vb", "_before").distinct()
    w = Window.partitionBy(*keys, "_vb").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (join_on(counts, wanted, [*keys, "_vb"])
              .withColumn("_hi", F.col("_before") + F.sum("_c").over(w))
              .withColumn("_lo", F.col("_hi") - F.col("_c")))
    picks = join_on(ranked, targets.select(*keys, "_vb", "q", "_h", "_fl", "_ce"), [*keys, "_vb"])
    covers = lambda r: (F.col("_lo") <= r) & (r < F.col("_hi"))
    picks = picks.where(covers(F.col("_fl")) | covers(F.col("_ce")))
    return picks.groupBy(*keys, "q").agg(
        F.max(F.when(covers(F.col("_fl")), F.col(value))).alias("lo_value"),
        F.max(F.when(covers(F.col("_ce")), F.col(value))).alias("hi_value"),
        F.first(F.col("_h") - F.col("_fl")).alias("frac"))


def exact_latency_percentiles(outcomes: DataFrame, qs: Sequence[float] = QUANTILES,
                              by: Sequence[str] = ("series",)) -> DataFrame:
    """``series, q, latency_s``: exact interpolated percentiles of found latency."""
    p = exact_percentiles(outcomes, list(by), "latency_us", qs)
    lo, hi = seconds(F.col("lo_value")), seconds(F.col("hi_value"))
    return p.select(*by, "q", (lo + F.col("frac") * (hi - lo)).alias("latency_s"))


def latency_summary(outcomes: DataFrame, by: Sequence[str] = ("series",), bucket_width: int = 10_000) -> DataFrame:
    """``found, mean_s, median_s, min_s, max_s`` over found probes (zero latencies
    included); the median is exact, the mean of the two middle values for an
    even count.  ``bucket_width`` (microseconds) is that of ``exact_percentiles``."""
    found = outcomes.where(F.col("latency_us").isNotNull())
    stats = found.groupBy(*by).agg(
        F.count(F.lit(1)).alias("found"),
        seconds(F.sum("latency_us") / F.count(F.lit(1))).alias("mean_s"),
        seconds(F.min("latency_us")).alias("min_s"),
        seconds(F.max("latency_us")).alias("max_s"))
    med = exact_percentiles(found, list(by), "latency_us", [0.5], bucket_width).select(
        *by, ((seconds(F.col("lo_value")) + seconds(F.col("hi_value"))) / 2).alias("median_s"))
    return join_on(stats, med, list(by), "left").select(*by, "found", "mean_s", "median_s", "min_s", "max_s")


def approx_latency_quantiles(outcomes: DataFrame, qs: Sequence[float] = QUANTILES,
                             by: Sequence[str] = ("series",), accuracy: int = 10_000) -> DataFrame:
    """``series, q, latency_s`` from a mergeable quantile sketch (rank error
    about 1/accuracy of the count)."""
    found = outcomes.where(F.col("latency_us").isNotNull())
    est = found.groupBy(*by).agg(
        F.percentile_approx("latency_us", [float(q) for q in qs], accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return est.select(*by, F.inline(pairs)).select(*by, "q", seconds(F.col("v")).alias("latency_s"))


def hourly_delivery_report(outcomes: DataFrame) -> DataFrame:
    """``series, hour, sent, found, lost, mean_s, max_s`` by UTC hour of sending."""
    lat = F.col("latency_us")
    return (outcomes.withColumn("hour", F.date_trunc("hour", "sent_at"))
            .groupBy("series", "hour")
            .agg(F.count(F.lit(1)).alias("sent"), F.count(lat).alias("found"),
                 seconds(F.sum(lat) / F.count(lat)).alias("mean_s"), seconds(F.max(lat)).alias("max_s"))
            .withColumn("lost", F.col("sent") - F.col("found"))
            .select("series", "hour", "sent", "found", "lost", "mean_s", "max_s"))


def scenario_latency_summary(outcomes: DataFrame, pipelines: DataFrame) -> DataFrame:
    """Per scenario: ``sent, found, lost`` and the latency summary of found probes.

    ``pipelines`` is a small configuration table; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    tagged = outcomes.join(pipelines.select("series", "scenario"), on="series", how="inner")
    counts = (tagged.groupBy("scenario").agg(F.count(F.lit(1)).alias("sent"), F.count("latency_us").alias("found"))
              .withColumn("lost", F.col("sent") - F.col("found")))
    summary = latency_summary(tagged, by=["scenario"]).drop("found")
    return counts.join(summary, on="scenario", how="left").select(
        "scenario", "sent", "found", "lost", "mean_s", "median_s", "min_s", "max_s")


def daily_delivery_loss(outcomes: DataFrame) -> DataFrame:
    """``series, day, sent, lost, loss_ratio`` by UTC day of sending, to trend a
    pipeline's health over weeks."""
    return (outcomes.groupBy("series", F.to_date("sent_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("sent"), F.count_if(F.col("observed_at").isNull()).alias("lost"))
            .withColumn("loss_ratio", F.col("lost") / F.col("sent")))


def delivery_outages(outcomes: DataFrame, chunk_us: int = DAY_US) -> DataFrame:
    """``series, first_probe_id, started_at, ended_at, lost_probes`` for every
    unbroken run of lost probes of a series, in order of sending.

    ``ended_at`` is the send time of the found probe after the run, null when the
    series ends with it.  Probes are numbered per series and time chunk, so only
    the first probe of each run is ever compared across chunks.
    """
    order = ["sent_at", "probe_id"]
    rows = outcomes.select("series", *order, F.col("observed_at").isNull().alias("lost"),
                           time_chunk(F.unix_micros("sent_at"), chunk_us).alias("chunk"))
    whole = Window.partitionBy("series")
    earlier = whole.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (rows.groupBy("series", "chunk").agg(F.count(F.lit(1)).alias("n"))
              .select("series", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                      F.sum("n").over(whole).alias("probes")))
    place = F.row_number().over(Window.partitionBy("series", "chunk").orderBy(*order))
    rows = (rows.withColumn("place", place).join(chunks, ["series", "chunk"])
            .withColumn("place", F.col("before") + F.col("place")))
    rows = with_previous(rows, ["series"], order, F.col("chunk"), ["lost"])
    changes = rows.where(F.col("lost") != F.coalesce("prev_lost", F.lit(False)))
    changes = with_next(changes, ["series"], order, F.col("chunk"), ["sent_at", "place"])
    return changes.where("lost").select(
        "series", F.col("probe_id").alias("first_probe_id"), F.col("sent_at").alias("started_at"),
        F.col("next_sent_at").alias("ended_at"),
        (F.coalesce("next_place", F.col("probes") + 1) - F.col("place")).alias("lost_probes"))


def message_kinds(docs: DataFrame) -> DataFrame:
    """``kind, documents, hosts, first_stored_at, last_stored_at``: stored messages
    grouped by their text with every number masked as ``#`` and outer spaces removed."""
    kind = F.trim(F.regexp_replace("content", "[0-9]+", "#"))
    return (docs.where(F.col("content").isNotNull()).groupBy(kind.alias("kind"))
            .agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("hostname").alias("hosts"),
                 F.min("stored_at").alias("first_stored_at"), F.max("stored_at").alias("last_stored_at")))


def collection_duplicates(docs: DataFrame) -> DataFrame:
    """``series, duplicated, surplus``: per collection series, how many distinct
    documents (same timestamp, host and text) were stored more than once, and
    how many surplus copies there are."""
    # The JSON text keeps null and empty fields apart; its digest spares shuffling whole texts.
    document = F.sha2(F.to_json(F.struct("timestamp", "hostname", "content")), 256)
    copies = docs.groupBy("series", document.alias("_document")).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy("series").agg(
        F.count_if(F.col("_n") >= 2).alias("duplicated"),
        F.sum(F.col("_n") - 1).cast("long").alias("surplus"))


def store_lag_by_series(docs: DataFrame) -> DataFrame:
    """``series, docs, mean_lag_s, median_lag_s, p99_lag_s, max_lag_s``: store
    time minus the header time written in each stored line, for every document
    with a valid header time - the end-to-end lag of all traffic, not only
    probes.  Percentiles are exact (interpolated)."""
    lag = docs.select("series", (F.unix_micros("stored_at") - F.unix_micros(header_time(F.col("timestamp"))))
                      .alias("lag_us")).where(F.col("lag_us").isNotNull())
    stats = lag.groupBy("series").agg(
        F.count(F.lit(1)).alias("docs"), seconds(F.sum("lag_us") / F.count(F.lit(1))).alias("mean_lag_s"),
        seconds(F.max("lag_us")).alias("max_lag_s"))
    pct = exact_percentiles(lag, ["series"], "lag_us", (0.5, 0.99), bucket_width=1_000_000)
    value = seconds(F.col("lo_value") + F.col("frac") * (F.col("hi_value") - F.col("lo_value")))
    wide = pct.groupBy("series").agg(
        F.max(F.when(F.col("q") == 0.5, value)).alias("median_lag_s"),
        F.max(F.when(F.col("q") == 0.99, value)).alias("p99_lag_s"))
    return stats.join(wide, on="series", how="left").select(
        "series", "docs", "mean_lag_s", "median_lag_s", "p99_lag_s", "max_lag_s")
