"""Operators that prepare text for training language models, over a table of documents.

Every operator takes and returns DataFrames. A document is a row with an id and a text;
words are maximal runs of characters other than the space and U+0009 to U+000D.
"""
