"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface; ``jobs`` applies them
to the standard tables.  Rows are spread and shuffled by Spark; Python code
runs only on Arrow batches inside tasks.
"""
