"""Data sources and sinks: input tables, batch folders and persisted tables."""
