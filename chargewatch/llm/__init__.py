"""Operators that clean, deduplicate, score and pack text for training language models."""
