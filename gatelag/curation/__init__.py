"""Curation of raw flight data: catalogues, validation, derived columns and CSV extracts."""
