"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames and the job that applies it to a
folder of stored tables. Nothing outside this subpackage imports it.
"""
