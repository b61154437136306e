"""Preparing text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames;
column names and thresholds are arguments.  ``tables`` and ``components``
hold what several of them share.
"""
