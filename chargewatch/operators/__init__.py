"""Reusable relational operators: newest-row-per-key and friends."""
