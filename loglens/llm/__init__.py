"""Preparation of text corpora for training language models: filtering,
deduplication, tokenization, packing and search, each as a Spark job."""
