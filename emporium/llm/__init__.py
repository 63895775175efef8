"""Operators that prepare text for training language models.

Each module holds one operator with its general interface and a ``*_job``
function ``(spark, folder)`` that applies it to a folder of Parquet tables
(``documents``, ``labels``, ``pages``, ``benchmark``).
"""
