"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general function on DataFrames, and a query
function taking ``(spark, data_dir)`` that applies it to a whole table.
"""
