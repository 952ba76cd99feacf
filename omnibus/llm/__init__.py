"""Preparing text corpora for language-model training, as Spark jobs.

Every module holds one operator that takes and returns DataFrames.  Documents
have the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
``queries`` applies each operator to a folder of Parquet tables.
"""
