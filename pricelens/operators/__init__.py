"""Relational operators over the raw tables and marts (all lazy DataFrame functions)."""
