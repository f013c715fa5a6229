"""Structured Streaming jobs.

Each job is called as ``job(spark, source, output)``. It ingests unprocessed input files, publishes one release per
micro-batch and returns the current result. Rerunning it with the same ``output`` resumes from where it stopped.
If ``poll_seconds`` is set, it polls for new files until it is stopped.
"""
