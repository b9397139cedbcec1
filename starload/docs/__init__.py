"""Warehouse documentation as data: Markdown files, manuals and lineage diagrams."""
