"""Preparation of text corpora for training language models: operators over
documents, web pages and embeddings, each a function from DataFrames to a
DataFrame, and the named jobs that apply them to whole tables."""
