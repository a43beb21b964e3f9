"""Preparing text corpora for language-model training, as Spark jobs.

Each module is one operation on a DataFrame of documents, vectors or pages;
``jobs`` applies them to the tables in a folder.
"""
