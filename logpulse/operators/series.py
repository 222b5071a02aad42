"""Ordered operations on long keyed histories without one task per key.

A window partitioned only by a key (a host, a time series) puts that key's whole
history into one task, and one key may hold a large share of all rows.  These
helpers also split each key's history into time chunks:

* ``with_previous`` / ``with_next`` window per (key, chunk) and take the value
  across a chunk boundary from the neighbouring chunk's edge row (one row per
  key and chunk, filtered from the window output).
* ``with_overlap_chunks`` copies the rows a trailing range window needs from the
  previous chunk, marked as context, so range frames stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def time_chunk(t_us: Column | str, chunk_us: int = DAY_US) -> Column:
    """Start of the fixed-length chunk holding microsecond time ``t_us``."""
    t = F.col(t_us) if isinstance(t_us, str) else t_us
    return t - F.pmod(t, F.lit(chunk_us))


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` treating nulls as equal (a grouping key may be
    null); the result has one copy of each key column, as ``join(on=keys)``."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
               carry: Sequence[str], prefix: str, forward: bool) -> DataFrame:
    df = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    step = F.lead if forward else F.lag
    out = df.withColumns({
        **{f"{prefix}{c}": step(c).over(w) for c in carry},
        "_first": F.lag(F.lit(1)).over(w).isNull(),
        "_last": F.lead(F.lit(1)).over(w).isNull(),
    })
    # The rows at the chunk edges, one per key and chunk, straight from the
    # window output (no aggregation): each chunk takes its neighbour's edge row.
    # An edge row keeps all columns, so both branches need the same input and
    # Spark scans and shuffles it once.
    edge = "_first" if forward else "_last"
    edges = out.where(F.col(edge)).select(*keys, "_chunk", F.struct(*[c for c in df.columns if c not in (*keys, "_chunk")]).alias("_row"))
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    carried = edges.select(*keys, "_chunk", step("_row").over(wc).alias("_carry"))
    fill_at = "_last" if forward else "_first"
    # Key columns may hold nulls (a histogram bound is null for plain metrics).
    joined = join_on(out, carried, [*keys, "_chunk"], "left")
    filled = {f"{prefix}{c}": F.when(F.col(fill_at), F.col("_carry")[c]).otherwise(F.col(f"{prefix}{c}"))
              for c in carry}
    return joined.withColumns(filled).drop("_chunk", "_first", "_last", "_carry")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
                  carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: column ``c`` of the previous row of the same key in
    ``order`` (a total order), null for the key's first row."""
    return _neighbour(df, keys, order, chunk, carry, prefix, forward=False)


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
              carry: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``next_<c>``: column ``c`` of the next row of the same key in
    ``order``, null for the key's last row."""
    return _neighbour(df, keys, order, chunk, carry, prefix, forward=True)


def with_overlap_chunks(df: DataFrame, t_us: str, chunk_us: int, overlap_us: int) -> DataFrame:
    """Add ``_chunk`` and ``_context``.

    Every row belongs to its own chunk (``_context`` false).  A row within
    ``overlap_us`` of the next chunk's start is also copied into that chunk with
    ``_context`` true, so a trailing frame of up to ``overlap_us`` evaluated per
    chunk sees every row it needs.  Callers drop context rows after windowing.
    """
    if overlap_us > chunk_us:
        raise ValueError("overlap must not exceed the chunk length")
    t = F.col(t_us)
    own = time_chunk(t, chunk_us)
    nxt = own + F.lit(chunk_us)
    pairs = F.when(t >= nxt - F.lit(overlap_us),
                   F.array(F.struct(own.alias("c"), F.lit(False).alias("x")),
                           F.struct(nxt.alias("c"), F.lit(True).alias("x")))) \
             .otherwise(F.array(F.struct(own.alias("c"), F.lit(False).alias("x"))))
    return (df.withColumn("_pair", F.explode(pairs))
              .withColumn("_chunk", F.col("_pair.c")).withColumn("_context", F.col("_pair.x"))
              .drop("_pair"))


def tick_ceil(t_us: Column, step_us: int) -> Column:
    """First multiple of ``step_us`` at or after ``t_us``."""
    return t_us + F.pmod(F.lit(0) - t_us, F.lit(step_us))


def tick_floor(t_us: Column, step_us: int) -> Column:
    """Last multiple of ``step_us`` at or before ``t_us``."""
    return t_us - F.pmod(t_us, F.lit(step_us))


def ticks_between(first_us: Column, last_us: Column, step_us: int) -> Column:
    """Array of the multiples of ``step_us`` in ``[first_us, last_us]`` (empty when none)."""
    lo = tick_ceil(first_us, step_us)
    hi = tick_floor(last_us, step_us)
    return F.when(lo <= hi, F.sequence(lo, hi, F.lit(step_us).cast("long"))) \
            .otherwise(F.array().cast("array<bigint>"))
