"""Replay of the latency exporter's metrics from probe outcomes.

The exporter keeps, per pipeline (``series``), three counters, four gauges and a
latency histogram, changed by three kinds of event: a probe is sent, a probe is
found (with its latency), a probe is given up at its deadline.  This module
rebuilds the metric state after every event as a distributed prefix scan:

1. events are ordered per series by ``(time, kind, probe_id)`` (a send sorts
   before an outcome at the same instant) and split into hour chunks;
2. running sums, extremes and "last found" values are windowed per
   ``(series, chunk)``;
3. a per-chunk summary (one row per series and hour) is scanned over chunks to
   give each chunk its carried-in state, which is joined back.

No task ever holds a whole series, whatever its share of the probes.

The "stddev" gauge is the exporter's three-point spread, not a standard
deviation: at a found event with latency x,
``sqrt(((lo - x)^2 + (hi - x)^2) / 3)`` with lo and hi the smallest and largest
positive latency before it (0 when none); other events keep the last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.operators.delivery import DEADLINE_SECONDS, INF, LATENCY_BUCKETS, US
from logpulse.operators.series import HOUR_US, ticks_between, time_chunk, with_next

SEND, OUTCOME = 0, 1
ORDER = ["t", "kind", "probe_id"]
SCRAPE_STEP_US = 15_000_000

# Metric names exposed by the exporter.
SENT = "messages_sent_total"
STORED = "messages_stored_total"
NOT_FOUND = "messages_not_found_total"
LATEST = "latest_message_latency_seconds"
MIN = "min_message_latency_seconds"
MAX = "max_message_latency_seconds"
SPREAD = "stddev_message_latency_seconds"
HIST = "message_processing_latency_seconds"


def spread(lo_us: Column, hi_us: Column, x_us: Column) -> Column:
    """The exporter's three-point spread gauge, in seconds."""
    lo, hi, x = (c / F.lit(float(US)) for c in (lo_us, hi_us, x_us))
    return F.sqrt((F.pow(lo - x, 2) + F.pow(hi - x, 2)) / F.lit(3.0))


def events(outcomes: DataFrame, deadline_s: float = DEADLINE_SECONDS) -> DataFrame:
    """Send and outcome events: ``series, t, kind, probe_id, found, lat``."""
    sends = outcomes.select("series", F.unix_micros("sent_at").alias("t"), F.lit(SEND).alias("kind"), "probe_id",
                            F.lit(None).cast("boolean").alias("found"), F.lit(None).cast("long").alias("lat"))
    deadline = F.unix_micros("sent_at") + F.lit(int(round(deadline_s * US)))
    ends = outcomes.select("series", F.coalesce(F.unix_micros("observed_at"), deadline).alias("t"),
                           F.lit(OUTCOME).alias("kind"), "probe_id",
                           F.col("observed_at").isNotNull().alias("found"), F.col("latency_us").alias("lat"))
    return sends.unionByName(ends)


def state_after_events(outcomes: DataFrame, deadline_s: float = DEADLINE_SECONDS,
                       chunk_us: int = HOUR_US) -> DataFrame:
    """Metric state after every event: ``series, t, kind, probe_id, sent_total,
    stored_total, not_found_total, latest_us, min_us, max_us, spread_s, sum_us,
    b0..b9`` (cumulative bucket counts, b9 is +Infinity) and ``chunk_last``
    (the event closes its hour chunk), plus the event's own ``found`` and
    ``lat``."""
    bounds = [int(round(b * US)) for b in LATENCY_BUCKETS]
    ev = events(outcomes, deadline_s).withColumn("_chunk", time_chunk("t", chunk_us))
    found = F.coalesce(F.col("found"), F.lit(False))
    lost = (F.col("kind") == OUTCOME) & ~found
    pos = F.when(found & (F.col("lat") > 0), F.col("lat"))
    flat = F.when(found, F.col("lat"))
    flags = [F.when(found & (F.col("lat") <= b), 1).otherwise(0) for b in bounds] + [F.when(found, 1).otherwise(0)]
    nb = len(flags)

    # Pass 1, per (series, chunk): running values inside the chunk.
    w = Window.partitionBy("series", "_chunk").orderBy(*ORDER)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    local = ev.withColumns({
        "l_sent": F.sum(F.when(F.col("kind") == SEND, 1).otherwise(0)).over(run),
        "l_stored": F.sum(F.when(found, 1).otherwise(0)).over(run),
        "l_lost": F.sum(F.when(lost, 1).otherwise(0)).over(run),
        "l_latest": F.last(flat, ignorenulls=True).over(run),
        "l_min": F.min(pos).over(run), "l_max": F.max(pos).over(run),
        "l_lo": F.min(pos).over(before), "l_hi": F.max(pos).over(before),
        "l_sum": F.sum(flat).over(run),
        "chunk_last": F.lead(F.lit(1)).over(w).isNull(),
        **{f"l_b{i}": F.sum(flag).over(run) for i, flag in enumerate(flags)},
    })
    # The extremes seen before the chunk's latest found event, carried forward.
    local = local.withColumn("l_found", F.last(
        F.when(found, F.struct(F.col("lat").alias("x"), F.col("l_lo").alias("lo"), F.col("l_hi").alias("hi"))),
        ignorenulls=True).over(run))

    # The last row of a chunk holds what the whole chunk adds: a filter, no aggregation.
    zero = F.lit(0)
    ends = local.where("chunk_last").select(
        "series", "_chunk", "l_sent", "l_stored", "l_lost", "l_min", "l_max", "l_sum", "l_found",
        *[f"l_b{i}" for i in range(nb)])
    # Pass 2, per series over its (few) chunk rows: the state carried into each chunk.
    wc = Window.partitionBy("series").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.withColumns({
        "k_sent": F.coalesce(F.sum("l_sent").over(wc), zero),
        "k_stored": F.coalesce(F.sum("l_stored").over(wc), zero),
        "k_lost": F.coalesce(F.sum("l_lost").over(wc), zero),
        "k_min": F.min("l_min").over(wc), "k_max": F.max("l_max").over(wc),
        "k_sum": F.coalesce(F.sum("l_sum").over(wc), zero),
        "k_latest": F.last("l_found.x", ignorenulls=True).over(wc),
        **{f"k_b{i}": F.coalesce(F.sum(f"l_b{i}").over(wc), zero) for i in range(nb)},
    })
    carry = carry.withColumn("c_spread", F.when(
        F.col("l_found").isNotNull(),
        spread(F.coalesce(F.least("k_min", "l_found.lo"), zero), F.coalesce(F.greatest("k_max", "l_found.hi"), zero),
               F.col("l_found.x"))))
    carry = carry.withColumn("k_spread", F.last("c_spread", ignorenulls=True).over(wc))
    carry = carry.select("series", "_chunk", "k_sent", "k_stored", "k_lost", "k_min", "k_max", "k_sum",
                         "k_latest", "k_spread", *[f"k_b{i}" for i in range(nb)])

    # Pass 3: combine; the spread is forward-filled within the chunk.
    s = local.drop("l_found").join(carry, on=["series", "_chunk"], how="left")
    here = F.when(found, spread(F.coalesce(F.least("k_min", "l_lo"), zero),
                                F.coalesce(F.greatest("k_max", "l_hi"), zero), F.col("lat")))
    s = s.withColumn("_spread_here", here)
    s = s.withColumn("spread_s", F.coalesce(F.last("_spread_here", ignorenulls=True).over(run),
                                            F.col("k_spread"), F.lit(0.0)))
    return s.select(
        "series", "t", "kind", "probe_id",
        (F.col("k_sent") + F.col("l_sent")).alias("sent_total"),
        (F.col("k_stored") + F.col("l_stored")).alias("stored_total"),
        (F.col("k_lost") + F.col("l_lost")).alias("not_found_total"),
        F.coalesce(F.col("l_latest"), F.col("k_latest"), zero).alias("latest_us"),
        F.coalesce(F.least("k_min", "l_min"), zero).alias("min_us"),
        F.coalesce(F.greatest("k_max", "l_max"), zero).alias("max_us"),
        "spread_s",
        (F.col("k_sum") + F.coalesce(F.col("l_sum"), zero)).alias("sum_us"),
        *[(F.col(f"k_b{i}") + F.col(f"l_b{i}")).alias(f"b{i}") for i in range(nb)],
        "chunk_last", "found", "lat")


def running_probe_metrics(outcomes: DataFrame, deadline_s: float = DEADLINE_SECONDS) -> DataFrame:
    """One row per probe outcome with the series' counters and gauges after it."""
    s = state_after_events(outcomes, deadline_s).where(F.col("kind") == OUTCOME)
    sec = lambda c: F.col(c) / F.lit(float(US))
    return s.select("series", "probe_id", F.timestamp_micros("t").alias("event_at"),
                    F.col("sent_total").cast("long"), F.col("stored_total").cast("long"),
                    F.col("not_found_total").cast("long"), sec("latest_us").alias("latest_s"),
                    sec("min_us").alias("min_s"), sec("max_us").alias("max_s"), "spread_s")


def latency_spread(outcomes: DataFrame, deadline_s: float = DEADLINE_SECONDS) -> DataFrame:
    """``series, probe_id, latency_s, spread_s`` for every found probe."""
    s = state_after_events(outcomes, deadline_s).where((F.col("kind") == OUTCOME) & F.col("found"))
    return s.select("series", "probe_id", (F.col("lat") / F.lit(float(US))).alias("latency_s"), "spread_s")


def to_metric_samples(state: DataFrame, extra: list[str]) -> DataFrame:
    """Unfold exporter state rows into the exporter's 19 named samples
    ``extra..., metric, le, value`` (``le`` only for histogram buckets)."""
    sec = lambda c: F.col(c).cast("double") / F.lit(float(US))
    nl = F.lit(None).cast("double")
    rows = [(SENT, nl, F.col("sent_total").cast("double")), (STORED, nl, F.col("stored_total").cast("double")),
            (NOT_FOUND, nl, F.col("not_found_total").cast("double")), (LATEST, nl, sec("latest_us")),
            (MIN, nl, sec("min_us")), (MAX, nl, sec("max_us")), (SPREAD, nl, F.col("spread_s"))]
    bounds = list(LATENCY_BUCKETS) + [INF]
    rows += [(f"{HIST}_bucket", F.lit(float(b)), F.col(f"b{i}").cast("double")) for i, b in enumerate(bounds)]
    rows += [(f"{HIST}_sum", nl, sec("sum_us")), (f"{HIST}_count", nl, F.col("stored_total").cast("double"))]
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), le.alias("le"), v.alias("value")) for m, le, v in rows])
    return state.select(*extra, F.inline(pairs))


def final_metrics(outcomes: DataFrame, deadline_s: float = DEADLINE_SECONDS) -> DataFrame:
    """``metric, series, le, value``: every series' metric values after its last event."""
    state = state_after_events(outcomes, deadline_s).where("chunk_last")
    cols = [c for c in state.columns if c not in ("series",)]
    last = state.groupBy("series").agg(F.max_by(F.struct(*cols), F.struct(*ORDER)).alias("_s")).select("series", "_s.*")
    return to_metric_samples(last, ["series"]).select("metric", "series", "le", "value")


def state_at_ticks(outcomes: DataFrame, deadline_s: float = DEADLINE_SECONDS, step_us: int = SCRAPE_STEP_US,
                   chunk_us: int = HOUR_US) -> DataFrame:
    """The state rows of ``state_after_events`` at every multiple of ``step_us`` (``ts``)
    from a series' first send to its last event.  Each state row answers the ticks
    until the next event, so the grid is produced without joining ticks to events."""
    state = state_after_events(outcomes, deadline_s, chunk_us)
    state = with_next(state, ["series"], ORDER, time_chunk("t", chunk_us), ["t"])
    until = F.coalesce(F.col("next_t") - 1, F.col("t"))
    return (state.withColumn("_tick", F.explode(ticks_between(F.col("t"), until, step_us)))
            .withColumn("ts", F.timestamp_micros("_tick")))


def scrape_metrics(outcomes: DataFrame, deadline_s: float = DEADLINE_SECONDS, step_us: int = SCRAPE_STEP_US,
                   chunk_us: int = HOUR_US) -> DataFrame:
    """``metric, series, le, ts, value``: the exporter's metrics at every tick, as a scraper would see them."""
    ticked = state_at_ticks(outcomes, deadline_s, step_us, chunk_us)
    return to_metric_samples(ticked, ["series", "ts"]).select("metric", "series", "le", "ts", "value")
