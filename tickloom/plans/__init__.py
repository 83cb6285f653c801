"""Built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

They connect the operators and jobs to the tables in that directory. Jobs process all available
input into new scratch directories and return their output. Queries that can be expressed in SQL
have an equivalent statement in ``sql/``.
"""
