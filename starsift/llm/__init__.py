"""Prepare a text corpus for language model training: clean, deduplicate, mix and tokenize."""
