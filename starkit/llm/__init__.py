"""Preparation of text corpora for training language models: one module per
operator, and ``jobs`` with a job of ``(spark, folder)`` for each of them."""
