"""Named queries. Each takes a SparkSession and an input table directory and returns a DataFrame.

Inputs are read-only; queries that write use a new lake in the shared scratch directory.
If a query can be expressed in SQL, its equivalent is stored in ``sql/`` under the same name.
"""
