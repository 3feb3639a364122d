"""Data sources and sinks: feeds, the landing folder, input tables and the warehouse."""
