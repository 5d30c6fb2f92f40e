"""DataFrame operators: each takes DataFrames and returns a DataFrame.

They are composable with ``DataFrame.transform`` and only extend the logical
plan; nothing here collects input rows to the driver.
"""
