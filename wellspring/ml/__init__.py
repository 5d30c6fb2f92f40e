"""Multiclass status models on Spark MLlib: features, fitting, metrics."""
