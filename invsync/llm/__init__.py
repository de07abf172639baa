"""Operators for preparing text corpora: filtering, deduplication, decontamination,
scanning, extraction, tokenisation, archiving and sharding of documents.

Every operator takes DataFrames and column names and returns a DataFrame; nothing
outside this subpackage depends on it."""
