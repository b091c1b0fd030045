"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; texts are read whole and NULL counts as an empty text.
Each module ends with a job ``(spark, root)`` that applies its operator to the tables under ``root``.
"""
