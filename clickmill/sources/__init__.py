"""Readers and writers: files, catalog tables, document collections and message topics."""
