"""Operators for preparing text corpora: deduplication, filtering, mixing, sharding and token output.

Each module holds one operator that takes a DataFrame of documents (an
id column and a text column, both named by parameters) and returns a
DataFrame. ``queries`` applies them to the tables of a folder.
"""
