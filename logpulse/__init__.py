"""logpulse: log-stream structuring and delivery-latency analytics on Apache Spark.

The package turns raw syslog traffic into structured records and measures how
fast tagged probe messages travel through a log pipeline.  Every job is a plain
DataFrame program, so Catalyst can prune columns, push filters into the Parquet
scans and plan the shuffles; the same transforms run in batch and in Structured
Streaming.

Layout:
    sources    reading landed topics, collections and text files; writing sinks
    functions  column expressions: line parsers, JSON, header and archive formats
    operators  DataFrame -> DataFrame transforms (records, delivery, metrics)
    plans      complete jobs over a folder of tables, one per report
    streaming  long-running Structured Streaming jobs
"""

from logpulse.session import build_session, use_utc, work_dir

__all__ = ["build_session", "use_utc", "work_dir"]
