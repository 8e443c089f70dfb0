"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that publish data also take an ``output`` directory, which defaults to a temporary location.
``sql/`` holds reference SQL for the exact queries, written independently of the operators, for comparison in tests.
"""
