"""Operators for preparing text corpora: filters, de-duplication, archives, tokens.

Each module holds one operator with a general interface over DataFrames and,
below it, a job ``(spark, data_dir)`` that applies it to a whole table.
"""
