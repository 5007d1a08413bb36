"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface and a function of (spark, tables folder)
that runs it over the stored tables. Nothing outside this package imports it.
"""
