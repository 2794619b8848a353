"""Batch jobs.

Each module contains DataFrame transformations, and ``@job`` functions that take
``(spark, input_dir, ...)`` and apply them to an input directory.

Building a column expression takes several calls into the JVM per operator. Expressions are immutable, so the
large ones that many plans share are built once and cached.
"""
