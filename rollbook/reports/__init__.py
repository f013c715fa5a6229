"""Read-only queries, each called as ``report(spark, source)``."""
