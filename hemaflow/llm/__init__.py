"""Preparation of text corpora for language-model training: filters, joins, packing and archives."""
