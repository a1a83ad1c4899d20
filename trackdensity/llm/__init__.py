"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general DataFrame interface, and a job of
``(spark, data_dir)`` that applies it to a whole table.
"""
