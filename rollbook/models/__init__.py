"""Prediction and clustering models trained on attendance and exam results, each called as ``model(spark, source)``."""
