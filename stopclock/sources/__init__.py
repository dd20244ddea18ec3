"""Readers for feed folders, position dumps and realtime JSON, and readers and writers for CSV tables."""
