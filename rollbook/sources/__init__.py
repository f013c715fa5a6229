"""Data sources and sinks: table definitions, databases, releases and scratch storage."""
