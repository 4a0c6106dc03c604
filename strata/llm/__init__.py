"""Preparation of language-model training data: sharding, scoring, packing, language
identification, vector search, web archives, de-duplication and decontamination.

Each module holds one operation as functions from DataFrames to DataFrames, and one function
of (spark, folder) that applies it to a whole table of a folder of Parquet tables.
"""
