"""Readers and writers of the tables, landed files, topics and sinks."""
