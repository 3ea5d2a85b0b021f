"""Operators that prepare a text corpus for language-model training.

Each module holds one operator: its general functions, which take and return DataFrames, and a
job ``(spark, folder)`` that applies it to the whole delivered table.
"""
