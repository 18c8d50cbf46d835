"""Readers for landed tables, landing-folder files, topics and document collections."""
