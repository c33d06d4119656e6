"""Readers for the stored tables, the transaction feed and the financials."""
