"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function of DataFrames, and one job taking
``(spark, data_dir)`` that applies it to a whole table.
"""
