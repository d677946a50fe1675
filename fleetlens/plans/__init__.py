"""Runnable jobs over a folder of landed tables.

Each public function of the form ``name(spark, root)`` reads the tables under
``root`` and returns the query's DataFrame without collecting it. Jobs that
also store their results (``run_*``) take an output folder.
"""
