"""Readers and writers: named tables, documents, archives, seed CSV, typed tables, logs."""
