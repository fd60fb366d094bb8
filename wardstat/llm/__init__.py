"""Operators for preparing text corpora: quality rules, near-duplicate and
repeated-passage removal, language and toxicity models, packing, tokenised
output, web archives and vector search."""
