"""Exports to the messaging platform: audience lists, segment keys and membership changes."""
