"""The jobs, one package per domain.

Each package holds three kinds of functions. Transformations map DataFrames to a DataFrame. Jobs
take a ``Store`` first and keep their results in it. The functions in ``queries`` take a session and
a folder of raw tables and run everything that their result depends on. ``expected_sql`` states the
same results independently in DuckDB's SQL, for the tests.
"""
