"""Operators that turn raw text, web pages and embeddings into training data.

Each module holds one operator with a general interface; ``jobs`` has the jobs
that apply them to the corpus tables.  Nothing else in the library imports
this subpackage.
"""
