"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface on DataFrames;
:mod:`fundcheck.llm.jobs` applies them to a folder of tables.
"""
