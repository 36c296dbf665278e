"""Corpus operator utilities: batching, tokenization, scratch tables and connected components."""
