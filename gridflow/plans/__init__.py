"""Composite plans: table builds, audits, scores and reports."""
