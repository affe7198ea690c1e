"""Operators that prepare text corpora for language model training.

Each operator takes DataFrames and selects only the columns it needs, so extra input columns never
collide with its internal ones. Nothing else in the library depends on this package.
"""
