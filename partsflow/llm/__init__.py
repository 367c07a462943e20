"""Operators for preparing text, web-page and embedding corpora for language models."""
