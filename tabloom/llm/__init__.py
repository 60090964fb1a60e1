"""Operators for cleaning text corpora used to train language models.

Input DataFrames have an integer ``doc_id`` and a ``text`` column, and may contain nulls and duplicate rows.
Other columns pass through unchanged, unless an operator overwrites one with an output column of the same name.
"""
