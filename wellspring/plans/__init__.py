"""Named jobs over a register folder.

Each job is a function ``(spark, base) -> DataFrame``, where ``base`` is the
folder holding the register tables (``train_values``, ``train_labels``,
``test_values``, ``intake_values``, ``status_reports``). Jobs whose result
SQL can state exactly carry that SQL as a module constant beside them; the
tests run it on DuckDB over the same tables and compare.
"""
