"""Batch jobs, grouped by domain.

Jobs take DataFrames and, if they write output, an output folder. Each job has a matching *query*:
a function of ``(spark, sf_dir)`` that runs the job on the input tables in ``sf_dir`` and returns
its main table. The ``.sql`` files are equivalent DuckDB queries used as a reference in tests.
"""
