"""Preparing text corpora for language-model training: cleaning, de-duplicating, mixing and sharding."""
