"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames. Documents have an id and a text
column; a null text counts as an empty one unless an operator says otherwise.
"""
