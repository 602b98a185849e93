"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and whatever else a caller keeps there); :mod:`salesmart.llm.queries` applies
them to a dataset folder.
"""
