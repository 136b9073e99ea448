"""Operators for preparing text corpora: sharding, deduplication, filtering, mixing.

Each module holds one operator over DataFrames and one job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.
"""
