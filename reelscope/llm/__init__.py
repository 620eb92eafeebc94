"""Preparing text, page and vector collections for language-model training.

Each module holds one operator from DataFrames to a DataFrame. Operators read
only the columns they name, so further columns of the input can't clash with
theirs. :mod:`reelscope.llm.queries` applies each operator to a table folder.
"""
