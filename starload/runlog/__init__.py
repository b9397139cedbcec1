"""Audit logging and job health metrics for ETL runs."""
