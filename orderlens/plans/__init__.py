"""Batch jobs and reports, composed from the operators.

Public functions that take ``(spark, data_dir)`` read the declared tables in that directory and return their result.
Those that also publish outputs accept an ``output_dir``, which defaults to a new subdirectory of the cluster's shared
directory. The ``run_*`` functions are the entry points for arbitrary input paths.

Each ``_sql`` companion module computes the same results in DuckDB SQL, as an independent reference for the tests.
"""
