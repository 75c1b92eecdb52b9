"""Corpus preparation for language model training: cleaning, scoring, packing and storage."""
