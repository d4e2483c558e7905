"""Relational operators that stay distributed regardless of key skew."""
