"""Properties over generated inputs (lines and latencies are made up)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logpulse.functions.parsing import regex_fields, split_fields, trimmed_fields
from logpulse.operators.delivery import delivery_counts, latency_histogram, probe_outcomes

ALPHABET = st.sampled_from(list("ab1:-T ,\t\n\r") + ["é", " "])
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=12)), min_size=1, max_size=25))
def test_parsers_keep_every_row(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    out = df.select("i", *regex_fields(F.col("line")), *trimmed_fields(F.col("line")), *split_fields(F.col("line")))
    rows = out.collect()
    assert len(rows) == len(lines)
    for r, line in zip(sorted(rows, key=lambda r: r[0]), lines):
        if line is None:
            assert all(v is None for v in r[1:])
        else:
            assert r[3] is not None and r[1] is not None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 30_000_000)), min_size=1, max_size=30))
def test_buckets_never_decrease_and_counts_add_up(spark, delays):
    t0 = dt.datetime(2026, 2, 2)
    probes, docs = [], []
    for i, d in enumerate(delays):
        sent = t0 + dt.timedelta(seconds=15 * i)
        probes.append((f"test-id-{i}", "s", sent, f"test message - unique id test-id-{i} - sent at 0"))
        if d is not None:
            docs.append((f"d{i}", "s", "", "", f"test message - unique id test-id-{i} - sent at 0  ",
                         sent + dt.timedelta(microseconds=d)))
    p = spark.createDataFrame(probes, "probe_id string, series string, sent_at timestamp, text string")
    s = spark.createDataFrame(docs, "doc_id string, series string, timestamp string, hostname string, "
                                    "content string, stored_at timestamp")
    outcomes = probe_outcomes(p, s)
    counts = delivery_counts(outcomes).first()
    assert counts["sent"] == counts["stored"] + counts["not_found"] == len(delays)
    assert counts["stored"] == sum(1 for d in delays if d is not None and d <= 10_000_000)
    hist = sorted(latency_histogram(outcomes).collect(), key=lambda r: r["le"])
    values = [r["bucket_count"] for r in hist]
    assert values == sorted(values)
    assert values[-1] == hist[-1]["latency_count"] == counts["stored"]


@SETTINGS
@given(st.lists(st.integers(0, 50_000), min_size=1, max_size=60), st.sampled_from([7, 1000, 10_000]))
def test_exact_percentiles_match_brute_force(spark, values, width):
    from logpulse.operators.delivery import exact_percentiles

    df = spark.createDataFrame([("k", v) for v in values], "k string, v long")
    qs = (0.0, 0.5, 0.95, 0.99, 1.0)
    got = {r["q"]: r["lo_value"] + r["frac"] * (r["hi_value"] - r["lo_value"])
           for r in exact_percentiles(df, ["k"], "v", qs, bucket_width=width).collect()}
    xs = sorted(values)
    for q in qs:
        h = q * (len(xs) - 1)
        lo, hi = xs[int(h // 1)], xs[-int(-h // 1)]
        assert abs(got[q] - (lo + (h - h // 1) * (hi - lo))) < 1e-6


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40)), min_size=1, max_size=40,
                unique=True))
def test_chunked_neighbours_match_brute_force(spark, points):
    from logpulse.operators.series import with_next, with_previous

    # Times in whole "units" of 10 µs with chunks of 70 µs: many boundaries, some empty chunks.
    # The second key column is null for every row, like the bound of a plain metric.
    df = spark.createDataFrame([(k, None, t * 10) for k, t in points], "k string, le double, t long")
    chunk = F.col("t") - F.pmod(F.col("t"), F.lit(70))
    keys = ["k", "le"]
    prev = {(r["k"], r["t"]): r["prev_t"] for r in with_previous(df, keys, ["t"], chunk, ["t"]).collect()}
    nxt = {(r["k"], r["t"]): r["next_t"] for r in with_next(df, keys, ["t"], chunk, ["t"]).collect()}
    for k in {k for k, _ in points}:
        ts = sorted(t * 10 for kk, t in points if kk == k)
        for i, t in enumerate(ts):
            assert prev[(k, t)] == (ts[i - 1] if i else None)
            assert nxt[(k, t)] == (ts[i + 1] if i + 1 < len(ts) else None)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3000), st.floats(0, 10, allow_nan=False)), min_size=1, max_size=40,
                unique_by=lambda p: p[0]))
def test_trailing_mean_matches_brute_force(spark, points):
    import datetime as dt

    from logpulse.operators.metrics import moving_average

    t0 = dt.datetime(2026, 2, 2)
    rows = [("latest_message_latency_seconds", "s", "i", None, t0 + dt.timedelta(seconds=s), v) for s, v in points]
    df = spark.createDataFrame(rows, "metric string, series string, instance string, le double, ts timestamp, "
                                     "value double")
    # A 900 s chunk, equal to the widest span, makes every frame reach into the previous chunk.
    got = {(r["ts"], r["span_minutes"]): r["avg_value"]
           for r in moving_average(df, chunk_us=900_000_000).collect()}
    for s, _ in points:
        for m in (5, 10, 15):
            window = [v for s2, v in points if s - 60 * m <= s2 <= s]
            assert abs(got[(t0 + dt.timedelta(seconds=s), m)] - sum(window) / len(window)) < 1e-9


def _rate_by_formula(samples, at, span):
    """The reset-corrected, extrapolated per-second rate over [at - span, at]."""
    pts = [(t, v) for t, v in samples if at - span <= t <= at]
    if len(pts) < 2:
        return None
    delta = pts[-1][1] - pts[0][1] + sum(p[1] for p, c in zip(pts, pts[1:]) if c[1] < p[1])
    covered = pts[-1][0] - pts[0][0]
    gap = covered / (len(pts) - 1)
    head, tail = pts[0][0] - (at - span), at - pts[-1][0]
    if delta > 0:
        head = min(head, covered * pts[0][1] / delta)
    head = gap / 2 if head >= 1.1 * gap else head
    tail = gap / 2 if tail >= 1.1 * gap else tail
    return delta * (covered + head + tail) / covered / span


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2000), st.integers(0, 50)), min_size=1, max_size=40,
                unique_by=lambda p: p[0]))
def test_counter_rates_match_formula(spark, points):
    import datetime as dt

    from logpulse.operators.metrics import counter_rates

    t0 = dt.datetime(2026, 2, 2)
    pts = sorted(points)
    rows = [("messages_sent_total", "s", "i", None, t0 + dt.timedelta(seconds=s), float(v)) for s, v in pts]
    df = spark.createDataFrame(rows, "metric string, series string, instance string, le double, ts timestamp, "
                                     "value double")
    got = {r["ts"]: r["rate"] for r in counter_rates(df, span_seconds=300, chunk_us=300_000_000).collect()}
    for s, _ in pts:
        want = _rate_by_formula(pts, s, 300)
        key = t0 + dt.timedelta(seconds=s)
        if want is None:
            assert key not in got
        else:
            assert abs(got[key] - want) < 1e-9 * max(1.0, abs(want))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(0, 9)), min_size=1, max_size=30,
                unique_by=lambda p: p[0]))
def test_grid_resampling_matches_brute_force(spark, points):
    import datetime as dt

    from logpulse.operators.metrics import resample_on_grid

    t0 = dt.datetime(2026, 2, 2)
    pts = sorted(points)
    rows = [("m", "s", "i", None, t0 + dt.timedelta(seconds=s), float(v)) for s, v in pts]
    df = spark.createDataFrame(rows, "metric string, series string, instance string, le double, ts timestamp, "
                                     "value double")
    got = {r["ts"]: r["value"] for r in resample_on_grid(df, chunk_us=60_000_000).collect()}
    first = -(-pts[0][0] // 15) * 15
    want = {}
    for tick in range(first, pts[-1][0] + 1, 15):
        want[t0 + dt.timedelta(seconds=tick)] = float([v for s, v in pts if s <= tick][-1])
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["min", "max", "stddev"]), st.sampled_from(["s1", "s2", "s3"]),
                          st.integers(0, 1500), st.integers(0, 20)), min_size=1, max_size=40,
                unique_by=lambda p: (p[0], p[1], p[2])))
def test_cross_series_panels_match_brute_force(spark, points):
    import datetime as dt
    import statistics

    from logpulse.operators.metrics import CROSS_SERIES_PANELS, cross_series_aggregates

    t0 = dt.datetime(2026, 2, 2)
    metric = {name: m for name, m, _ in CROSS_SERIES_PANELS}
    rows = [(metric[p], s, "i", None, t0 + dt.timedelta(seconds=t), float(v)) for p, s, t, v in points]
    df = spark.createDataFrame(rows, "metric string, series string, instance string, le double, ts timestamp, "
                                     "value double")
    got = {(r["ts"], r["panel"]): r["value"]
           for r in cross_series_aggregates(df, t0, t0 + dt.timedelta(days=1), chunk_us=120_000_000).collect()}
    want = {}
    for tick in range(0, 1500 + 301, 15):
        for panel, _, _ in CROSS_SERIES_PANELS:
            latest = {}
            for p, s, t, v in points:
                if p == panel and tick - 300 < t <= tick and (s not in latest or t > latest[s][0]):
                    latest[s] = (t, v)
            vals = [v for _, v in latest.values()]
            if vals:
                agg = {"min": min, "max": max, "stddev": statistics.pstdev}[panel](vals)
                want[(t0 + dt.timedelta(seconds=tick), panel)] = float(agg)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(0, 30), min_size=10, max_size=10))
def test_bucket_quantiles_match_formula(spark, increments):
    import datetime as dt

    from logpulse.operators.metrics import bucket_quantiles

    t0 = dt.datetime(2026, 2, 2)
    bounds = [0.1, 0.5, 1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0, float("inf")]
    cumulative, total = [], 0
    for inc in increments:
        total += inc
        cumulative.append(total)
    rows = []
    for le, c in zip(bounds, cumulative):
        for s, v in ((0, 0.0), (60, float(c))):
            rows.append(("message_processing_latency_seconds_bucket", "s", "i", le, t0 + dt.timedelta(seconds=s), v))
    df = spark.createDataFrame(rows, "metric string, series string, instance string, le double, ts timestamp, "
                                     "value double")
    got = {r["q"]: r["value"] for r in bucket_quantiles(df).where(F.col("ts") == t0 + dt.timedelta(seconds=60))
           .collect()}
    rates = [c / 300.0 for c in cumulative]   # each bucket grows from 0 over 60 s of a 300 s range
    for q in (0.5, 0.95, 0.99):
        if rates[-1] == 0:
            assert got[q] is None
            continue
        rank = q * rates[-1]
        i = next(i for i, r in enumerate(rates) if r >= rank)
        if bounds[i] == float("inf"):
            want = 100.0
        else:
            lower, below = (bounds[i - 1], rates[i - 1]) if i else (0.0, 0.0)
            want = lower + (bounds[i] - lower) * (rank - below) / (rates[i] - below)
        assert abs(got[q] - want) < 1e-9


def _replay(probes):
    """Exporter state after each event, folded in plain Python from the rules."""
    events = []
    for pid, sent, lat in probes:
        events.append((sent * 1_000_000, 0, pid, None))
        end = sent * 1_000_000 + (lat * 1000 if lat is not None else 10_000_000)
        events.append((end, 1, pid, None if lat is None else lat * 1000))
    events.sort(key=lambda e: (e[0], e[1], e[2]))
    sent = stored = lost = 0
    latest = lo = hi = None
    spread = 0.0
    out = []
    for t, kind, pid, lat in events:
        if kind == 0:
            sent += 1
        elif lat is None:
            lost += 1
        else:
            stored += 1
            a, b, x = (lo or 0) / 1e6, (hi or 0) / 1e6, lat / 1e6
            spread = (((a - x) ** 2 + (b - x) ** 2) / 3) ** 0.5
            latest = lat
            if lat > 0:
                lo = lat if lo is None else min(lo, lat)
                hi = lat if hi is None else max(hi, lat)
        out.append((t, kind, pid, sent, stored, lost, latest or 0, lo or 0, hi or 0, spread))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 120), st.one_of(st.none(), st.integers(0, 10_000))), min_size=1,
                max_size=25))
def test_exporter_state_matches_replay(spark, draws):
    import datetime as dt

    from logpulse.operators.exporter import scrape_metrics, state_after_events

    t0 = dt.datetime(2026, 2, 2)
    probes = [(f"p{i:02d}", sent, lat) for i, (sent, lat) in enumerate(draws)]
    rows = [(pid, "s", t0 + dt.timedelta(seconds=sent),
             None if lat is None else t0 + dt.timedelta(seconds=sent, milliseconds=lat),
             None if lat is None else lat * 1000) for pid, sent, lat in probes]
    outcomes = spark.createDataFrame(rows, "probe_id string, series string, sent_at timestamp, "
                                           "observed_at timestamp, latency_us long")
    base_us = int(t0.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    want = _replay(probes)
    got = sorted((r["t"] - base_us, r["kind"], r["probe_id"], r["sent_total"], r["stored_total"],
                  r["not_found_total"], r["latest_us"], r["min_us"], r["max_us"], r["spread_s"])
                 for r in state_after_events(outcomes, chunk_us=20_000_000).collect())
    assert len(got) == len(want)
    for g, w in zip(got, sorted(want, key=lambda e: (e[0], e[1], e[2]))):
        assert g[:9] == w[:9]
        assert abs(g[9] - w[9]) < 1e-9
    scraped = {r["ts"]: r["value"] for r in scrape_metrics(outcomes, chunk_us=20_000_000)
               .where(F.col("metric") == "messages_stored_total").collect()}
    first, last = min(e[0] for e in want), max(e[0] for e in want)
    for tick in range(-(-first // 15_000_000) * 15_000_000, last + 1, 15_000_000):
        state = [e for e in want if e[0] <= tick][-1]
        assert scraped[t0 + dt.timedelta(microseconds=tick)] == state[4]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 3), st.sampled_from([0.1, 0.5, 1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0,
                                                              float("inf"), None, "count"]),
                          st.integers(0, 5)), min_size=1, max_size=40))
def test_histogram_checks_match_brute_force(spark, draws):
    import datetime as dt

    from logpulse.operators.metrics import histogram_integrity

    t0 = dt.datetime(2026, 2, 2)
    rows = []
    for scrape, le, v in draws:
        metric = "message_processing_latency_seconds_" + ("count" if le == "count" else "bucket")
        rows.append((metric, "s", "i", None if le == "count" else le, t0 + dt.timedelta(seconds=15 * scrape),
                     float(v)))
    df = spark.createDataFrame(rows, "metric string, series string, instance string, le double, ts timestamp, "
                                     "value double")
    got = {(r["ts"], r["problem"]) for r in histogram_integrity(df).collect()}
    want = set()
    bounds = [0.1, 0.5, 1.0, 2.0, 5.0, 10.0, 20.0, 50.0, 100.0, float("inf")]
    for scrape in {d[0] for d in draws}:
        ts = t0 + dt.timedelta(seconds=15 * scrape)
        buckets, count = {}, None
        for s, le, v in draws:
            if s != scrape:
                continue
            if le == "count":
                count = v if count is None else max(count, v)
            elif le is not None:
                buckets[le] = max(buckets.get(le, v), v)
        ordered = [buckets[le] for le in sorted(buckets)]
        if any(v < max(ordered[:i]) for i, v in enumerate(ordered) if i):
            want.add((ts, "decreasing"))
        if any(b not in buckets for b in bounds):
            want.add((ts, "missing_bucket"))
        if count is not None and float("inf") in buckets and count != buckets[float("inf")]:
            want.add((ts, "count_mismatch"))
    assert got == want


TEXT = st.text(st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)),
                min_size=1, max_size=20))
def test_json_records_round_trip(spark, fields):
    from logpulse.functions.jsonfmt import decode_record, encode_record, is_json_object

    df = spark.createDataFrame(fields, "t string, h string, m string")
    enc = df.select("t", "h", "m", encode_record(F.col("t"), F.col("h"), F.col("m")).alias("v"))
    back = enc.select("t", "h", "m", is_json_object(F.col("v")).alias("ok"), decode_record(F.col("v")).alias("d"))
    for r in back.collect():
        assert r["ok"]
        assert (r["d"]["TIMESTAMP"], r["d"]["HOSTNAME"], r["d"]["MESSAGE"]) == (r["t"], r["h"], r["m"])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.lists(st.tuples(st.sampled_from(["PID", "HOST", "A", "a", "MSG"]),
                                                        st.one_of(st.none(), st.text("ab =\"", max_size=5))),
                                              max_size=5)), min_size=1, max_size=10),
       st.one_of(st.none(), st.sampled_from(["web-01", "10.0.0.1"])))
def test_key_value_lines_match_plain_rendering(spark, attr_lists, sender):
    import datetime as dt

    from logpulse.functions.formats import format_key_values

    ts = dt.datetime(2026, 2, 2, 1, 2, 3, 456789)
    rows = [(ts, sender, None if a is None else [{"name": n, "value": v} for n, v in a]) for a in attr_lists]
    df = spark.createDataFrame(rows, "ts timestamp, sender string, attrs array<struct<name:string,value:string>>")
    got = [r[0] for r in df.select(format_key_values(F.col("ts"), F.col("sender"), F.col("attrs"))).collect()]
    for line, attrs in zip(got, attr_lists):
        pairs = sorted((n, v) for n, v in (attrs or []) if v is not None)
        text = "".join(f' {n}={chr(34) + v + chr(34) if " " in v else v}' for n, v in pairs)
        assert line == f"2026-02-02T01:02:03.456+00:00 {sender or ''}{text}"
