"""Runnable jobs: each takes a SparkSession and the folder holding the source tables.

A job reads the source tables with their declared schemas, composes the
plans of :mod:`touchdown.plans` for one airport and date range, stores what
the job is meant to store below the shared folder named by
``spark.checkpoint.dir``, and returns the result as a DataFrame.
"""
