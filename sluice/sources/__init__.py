"""Readers: delimited text, JSON pages, plain text, archives, dumps, JDBC and remote pages."""
