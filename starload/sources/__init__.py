"""Data sources and sinks: Parquet extracts, databases and warehouse tables."""
