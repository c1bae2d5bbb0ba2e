"""Readers and writers for web feeds, JSON documents, CSV files and stored tables."""
