"""Operators that prepare text, conversations, pages and vectors for training."""
