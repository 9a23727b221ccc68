"""Operators that prepare text for training language models.

Each module holds one operator, its documented results for odd input, and the job that applies
it to a data folder.
"""
