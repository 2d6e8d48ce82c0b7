"""Operators that prepare text corpora for training language models.

Each operator module works on DataFrames and has an interface of its own; the
modules ``queries`` and ``corpus_pipeline`` apply them to landed tables.
Nothing else in the package imports this subpackage.
"""
