"""DataFrame -> DataFrame operators.

Operators take column names and thresholds as arguments, so they work on any table
with suitable columns.  They use built-in expressions and ``pyspark.ml`` only and
leave all partitioning and shuffles to Catalyst and adaptive execution.
"""
