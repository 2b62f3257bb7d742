"""Entry points for every job and report. Each takes `(spark, folder)`, where `folder` contains the input tables.

Jobs that write output use scratch storage and return the result read back from it, so each query is
a dry run of the real job. Most queries have an accompanying .sql file that defines the same result.
"""
