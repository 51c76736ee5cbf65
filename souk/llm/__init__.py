"""Operators for building and cleaning text corpora: near and exact duplicates, packing,
tokenization, nearest neighbours, sharding, language-model and quality scores, licence
scans and URL filters."""
