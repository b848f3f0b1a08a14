"""Preparation of text corpora for language-model training.

One module per operation.  Every operator takes DataFrames and column names,
treats a null text as an empty one, carries unrelated columns along untouched
and returns a DataFrame.
"""
