"""Operators for preparing language-model training data on Spark.

Filtering (quality, toxicity), near-duplicate and repeated-passage removal,
vector search and de-duplication, chat formatting, sub-word encoding, packing
and sharding. Each module takes DataFrames of any size; ``jobs`` applies them to
a folder of Parquet tables.
"""
