"""Preparation of text corpora for language-model training.

Nothing else in the library depends on this subpackage.  Each module holds one
operator with a DataFrame interface and the ``*_job(spark, data_dir)`` function
that applies it to a folder of tables.
"""
