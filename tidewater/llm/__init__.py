"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. Text is read a batch at a time inside
Spark tasks (numpy over Arrow batches); joins, grouping and ordering are Spark's.
"""
