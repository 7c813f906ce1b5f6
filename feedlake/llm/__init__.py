"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a DataFrame, and a job function taking
``(spark, folder)`` that applies it to a whole table of that folder. Every module says
what it returns for NULLs, empty texts, ties, repeated rows and empty tables.
"""
