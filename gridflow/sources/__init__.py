"""Scans of the stored tables and landed responses, and the table writers."""
