"""Operators that turn a raw text corpus into training data for language models.

Document DataFrames have an integer ``doc_id`` and a ``text`` column. Operators read only their documented columns, so
extra columns can have any name. Empty input produces an empty result with the usual schema. Each function documents
how it handles nulls and duplicate rows. Texts are always processed in full.
"""
