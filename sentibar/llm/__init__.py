"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents, vectors or pages as
``DataFrame -> DataFrame`` functions, followed by the named job that applies
it to a folder of landed tables.  Nothing else in the library imports this
subpackage.
"""
