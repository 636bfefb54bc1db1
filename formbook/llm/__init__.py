"""Preparation of text corpora, embeddings and conversations for language-model training."""
