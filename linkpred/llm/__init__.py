"""Operators for preparing text corpora: filtering, de-duplication, scoring, tokens and archives."""
