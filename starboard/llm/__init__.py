"""Preparing text corpora for language-model training, as Spark jobs over whole tables.

Each module holds one operator with a general interface and a job
``(spark, data_dir)`` that applies it to a staged table.
"""
