"""Preparation of text corpora for training language models: filtering, de-duplication, mixing and sharding."""
