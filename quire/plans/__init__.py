"""Whole jobs over a data folder.

Each job takes ``(spark, data_dir)``, reads the service tables it needs with
their declared schemas, runs the operators and returns the result DataFrame.
Jobs that maintain tables also write them under the session's shared folder.
Reference SQL constants beside a job state the same result for DuckDB over
the same tables; the test suite compares the two.
"""
