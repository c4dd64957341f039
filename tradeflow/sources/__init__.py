"""Readers: the trade tables, staged daily CSV files and message topics."""
