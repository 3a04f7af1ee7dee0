"""Operators that prepare text corpora for language-model training, as Spark jobs.

Each module holds one operator and the query-level job that applies it to the
``documents`` or ``pages`` table.  Nothing else in the library imports this
subpackage.
"""
