"""Job definitions, grouped by domain.

A job is a function that takes `(spark, data_dir)` and returns its result. Other functions in its module take
DataFrames, so callers can supply their own inputs. A `.sql` file named after a job holds the equivalent SQL query.
"""
