"""Data sinks for writing extract files and publishing warehouse tables."""
