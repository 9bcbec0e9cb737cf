"""Readers: typed tables with explicit schemas, and the raw rating-line parser."""
