"""Data sources and sinks: raw files, warehouse tables and databases."""
