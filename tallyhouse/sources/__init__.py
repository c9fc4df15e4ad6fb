"""Data sources and sinks: extract files, warehouse tables and the report file."""
