"""Structured Streaming jobs.

Each job reads its input files as they arrive and incrementally updates tables in ``output_dir``. Checkpoints are
stored there too, so rerunning a job with the same ``output_dir`` resumes where it stopped. By default a job processes
the available data and returns its output table; ``TriggerConfig(follow=True)`` keeps it running.

Readings can arrive days late and device clocks can reset by weeks, so no job uses a watermark or drops late rows.
Per-truck aggregates are kept in Spark's state store. Aggregates that grow over time are kept in the output tables.
"""
