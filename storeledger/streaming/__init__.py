"""Structured Streaming forms of the incremental jobs.

Each stream reads arriving files of a table, keeps its progress in a checkpoint under the shared folder, and
writes every micro-batch idempotently: batch ``n`` always goes to ``<target>/batch_id=n`` with overwrite, so a
replayed batch replaces its own earlier attempt instead of adding to it.
"""
