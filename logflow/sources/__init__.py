"""Readers: text folders, exported JSON message files and fixed-width weather records."""
