"""End-to-end reports and the job functions that run them over a data folder.

Every ``*_job(spark, data_dir)`` function reads the tables of ``data_dir`` with
their declared schemas and returns the result as a lazy DataFrame; the caller's
action runs it.
"""
