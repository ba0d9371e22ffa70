"""Preparation of language-model training data: filtering, de-duplication, mixing and packing.

Every module holds one operator that takes and returns DataFrames; ``jobs`` applies the
operators to the tables of a source folder.  Nothing outside this package imports it.
"""
