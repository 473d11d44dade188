"""Operators that prepare text and web data for training language models.

Each module holds one operator with a general interface, and a job of
``(spark, data_dir)`` that applies it to a table and returns a digest of the
result per row.  ``tables``, ``spans``, ``membership`` and ``components`` hold
what several operators share.
"""
