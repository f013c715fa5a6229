"""Shared test utilities: synthetic databases, a row-by-row reference model, and comparison helpers."""
