"""Long-running Structured Streaming jobs.  Each ``start_*`` function takes a
streaming DataFrame and output locations and returns the started query; jobs
that need a finite answer drain the input with ``trigger(availableNow=True)``."""
