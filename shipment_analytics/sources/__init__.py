"""Readers: project tables, landed text files and the warehouse."""
