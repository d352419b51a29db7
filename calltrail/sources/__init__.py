"""Readers and writers of call records: export lines, '^'-delimited files, tables."""
