"""Batch jobs, with one package per family of datasets.

A job is a function of `(spark, data_dir)` that returns its result. Jobs that publish tables also
take a `warehouse`, which defaults to a new one in the shared scratch directory. The steps of a job
are DataFrame transformations that can be used on their own. In each package, `expected_sql.py`
defines the expected results in DuckDB SQL, which the tests compare with the job output.
"""
