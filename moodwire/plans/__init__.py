"""Named queries. Each takes a Spark session and a directory of input tables and returns a DataFrame.

A query composes sources, operators and jobs with their default settings. Queries that write output use a new
directory under ``spark.checkpoint.dir``; to choose the output path, call the job directly. If a query can be
expressed in SQL, a ``.sql`` file of the same name in its package holds the reference SQL, and the tests compare
the two results.
"""
