"""Operators that prepare text corpora for training language models.

Executors import this package for the parts that run in Python workers, so a cluster job
ships it with the application (``--py-files``).
"""
