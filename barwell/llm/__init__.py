"""Operators that prepare document collections for language-model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a string
``text`` column, whatever other columns it has, and returns a DataFrame.
``barwell.llm.queries`` applies each one to a folder's ``documents`` table.
"""
