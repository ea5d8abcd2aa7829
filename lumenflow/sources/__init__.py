"""Readers and writers: tables, files, databases and message logs."""
