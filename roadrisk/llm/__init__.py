"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over any table with an id and a text column, and a job of
``(spark, tables_dir)`` that applies it to a folder of tables.
"""
