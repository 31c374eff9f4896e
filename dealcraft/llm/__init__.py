"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents; ``documents`` columns
are ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.  An operator
takes DataFrames and returns a DataFrame; beside it stands a job of
``(spark, data_dir)`` that applies it to a whole stored table.  Nothing outside
this subpackage imports it.
"""
