"""Readers: stored tables, landing folders, broker records and subscription messages."""
