"""Readers for typed tables and for the raw spreadsheets that agencies send."""
