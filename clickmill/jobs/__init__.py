"""Batch jobs that write to directories, tables or document collections."""
