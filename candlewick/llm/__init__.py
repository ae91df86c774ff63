"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface over DataFrames, and one
function of ``(spark, tables_dir)`` that applies it to a whole table folder.
"""
