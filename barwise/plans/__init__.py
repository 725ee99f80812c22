"""Named jobs: each function takes ``(spark, root)`` where ``root`` is a folder of
``<table>.parquet`` inputs, and returns the job's result as a DataFrame.

Modules keep, beside each job, a DuckDB SQL statement that states the same
result over the landed tables; the test suite runs both and compares them.
"""
