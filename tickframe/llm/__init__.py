"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in, DataFrame out)
and, below it, the job that applies it to a folder of tables: ``job(spark, tables)``.
"""
