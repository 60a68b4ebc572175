"""Operators for preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame that works on whole
tables and whole texts. ``queries`` applies them to a folder of landed tables.
"""
