"""Operators for preparing text corpora: deduplication, quality rules, mixing,
packing, language-model scores, privacy, web archives and token files."""
