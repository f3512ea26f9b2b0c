"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a documents table (or a vectors table) and works on
DataFrames of any size; ``jobs`` applies every operator to the tables of a folder. The
rest of the package does not import anything from here.
"""
