"""Operators for preparing text corpora to train language models.

Each module holds one operator over DataFrames and its named query over a
data folder. Nothing outside this package imports it.
"""
