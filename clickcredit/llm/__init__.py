"""Operators for preparing text corpora: filtering, deduplication, redaction, tokenizing."""
