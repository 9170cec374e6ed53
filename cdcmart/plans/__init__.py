"""Batch jobs and reports.

A job takes `(spark, data_dir)` and returns a DataFrame. Jobs that persist tables also accept a
`warehouse_dir` and resume from its existing state; if it is omitted, they use a scratch directory.
The `.sql` file named after each job is an independent reference query used by the tests.
"""
