"""Batch jobs, grouped by domain.

Each job takes a SparkSession and the raw data directory and returns a DataFrame. Jobs that write output also take an
`output_dir`. Jobs are defined alongside their transformations, which write no output and can be reused by other
jobs. The `sql` modules provide independent reference implementations that the tests compare against.
"""
