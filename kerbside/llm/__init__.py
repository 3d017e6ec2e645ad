"""Preparation of text corpora for training language models.

Each module holds one operator: a function from a DataFrame of documents,
pages or vectors to a DataFrame, plus a named query of ``(spark, base_dir)``
that applies it to a whole table.  The rest of the package does not import
this one.
"""
