"""Data quality checks: constraint violations, rejected order lines and their revenue impact."""
