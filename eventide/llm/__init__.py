"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface, and the job of the
same name that applies it to a whole table.
"""
