"""Exact and approximate reports on the sales star schema."""
