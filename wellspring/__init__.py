"""wellspring: Spark-native analysis of labelled asset registers.

The library profiles, repairs, encodes and analyses a register of water
points and their working status, trains multiclass classifiers on it with
Spark MLlib, and keeps live status tables from a stream of field reports.
Every operator is a plain function over DataFrames built from native Spark
expressions, so Catalyst sees (and optimises) the whole plan.
"""

__version__ = "0.1.0"
