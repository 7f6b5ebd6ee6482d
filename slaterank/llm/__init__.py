"""Prepare a text corpus for language model training: filter, deduplicate, redact, tokenize, pack.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. They all treat null
text as empty, process full texts of any length, and return an empty result for empty input. Extra
input columns never affect results. Operators that return documents pass those columns through, and
an output column overwrites an input column of the same name. Each operator documents how it handles
duplicate or null ``doc_id`` values.

``jobs`` runs each operator on the tables in a directory. Nothing outside this package depends on
it.
"""
