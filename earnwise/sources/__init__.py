"""Readers for survey tables, raw survey files and CSV files, and CSV answer sinks."""
