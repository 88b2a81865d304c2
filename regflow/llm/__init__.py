"""Preparation of text corpora and vectors for training language models: filter, deduplicate, mix, tokenise, pack."""
