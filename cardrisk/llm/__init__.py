"""Preparation of text corpora for training language models, on Spark.

The operators work on a ``documents`` table (``doc_id, text, lang, source, n_chars``):
tokenising, benchmark decontamination, near-duplicate detection for documents and lines,
personal data, sharding, licence notices, quality and toxicity scores, and nearest
neighbours over an ``embeddings`` table. ``queries`` holds the runnable jobs, each
``(spark, tables_dir) -> DataFrame``.
"""
