"""Operators that turn raw documents into training data for language models.

They cover filtering by quality, licence, secrets and URL, deduplication of lines, passages and
documents, benchmark contamination detection, tokenization, and exact embedding search. The rest of
the library does not depend on this package.

Operators that add columns preserve all other columns. An input column with the same name as an
output column is overwritten.
"""
