"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface (any DataFrame, any
column names) and one job of the form ``(spark, data_dir)`` that applies it to
the whole ``documents`` or ``conversations`` table.
"""
