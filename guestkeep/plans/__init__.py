"""Batch jobs.

Each job takes a SparkSession and a data directory and returns a DataFrame; any other arguments have defaults.
Defined alongside each job are its DataFrame transformations, which can be reused on data from other sources, and,
where the result can be expressed in SQL, a DuckDB ``.sql`` reference query that the tests compare it against.
"""
