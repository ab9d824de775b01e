"""Batch jobs, grouped by domain.

Every job is a function ``job(spark, input_dir, store_dir=None, *, options)`` that returns a
DataFrame. It reads each table from the store, falling back to the input directory for tables the
store has not modified, and commits its writes to the store. Each domain's ``sql`` directory holds
the reference SQL that the tests compare job output against.
"""
