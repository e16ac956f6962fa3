"""Readers and parsers for the project's raw tables and feeds."""
