"""Operators that prepare text corpora for language-model training.

Every module holds one operator as a function on DataFrames and one job,
``job(spark, data_dir) -> DataFrame``, that applies it to the stored tables.
"""
