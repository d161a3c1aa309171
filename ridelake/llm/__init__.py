"""Preparation of text for language-model training: identify, filter, deduplicate and mix documents."""
