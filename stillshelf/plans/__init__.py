"""Batch jobs and reports, composed from the operators.

Each takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write
also take an ``output_dir``; if it is omitted, they write to scratch storage that lasts only as long
as the application. Reports given a ``results_dir`` read the cutoffs or the registry that jobs wrote
to that directory, and otherwise fall back to the input tables of the same names.

Each ``*_sql`` module is a plain DuckDB SQL reference implementation of its sibling module, which
the tests compare results against.
"""
