"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents (``doc_id``, ``text``,
``lang``, ``source``) and says in its docstring how it treats nulls, empty and
very long texts, ties and repeated rows. ``text`` holds the shared byte-level
helpers, ``shared`` the few steps on tables that several modules need.
"""
