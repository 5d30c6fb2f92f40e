"""Operators for preparing training text at scale.

Each module holds one operator with a general interface and the query that
applies it to a folder of tables. Inputs are DataFrames with a document id
and a text; extra columns never disturb an operator, because each selects the
columns it needs by name.
"""
