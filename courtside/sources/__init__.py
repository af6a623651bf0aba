"""Readers and writers: stored tables, landed API pages and published pages."""
