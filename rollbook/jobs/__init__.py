"""Batch jobs that write datasets.

A job is called as ``job(spark, source, output)``. It reads the database at ``source``, publishes one release
under ``output`` and returns its main result. Without ``output`` the release goes to scratch space, which
makes the call a dry run.
"""
