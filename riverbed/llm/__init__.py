"""Preparation of text corpora for language-model training, as Spark jobs.

One module per operator; each takes DataFrames and returns DataFrames, and ends with the
job that applies it to a ``documents`` table.
"""
