"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame and the names of its input columns. They read no other columns, so extra
columns never cause name collisions. Output id columns are named ``doc_id`` (or ``vec_id``,
``page_id``), and ids are integers. :mod:`earnscope.llm.queries` applies each operator to the tables
in a data directory.

Nothing else in the library depends on this package.
"""
