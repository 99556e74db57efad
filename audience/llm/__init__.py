"""Preparing text, pages and embeddings for language-model training.

Each module holds one job over a table that may be far larger than any machine:
near-duplicate search, sharding, secret scans, toxicity scores, web archives, sequence
packing, benchmark decontamination, preference formatting, main-text extraction,
fill-in-the-middle examples, source mixing and Merkle manifests.
``queries`` runs them over the tables of one folder.
"""
