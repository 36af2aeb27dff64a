"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface and a ``run_<name>``
form that reads the corpus tables under a folder. Nothing outside this subpackage
imports it.
"""
