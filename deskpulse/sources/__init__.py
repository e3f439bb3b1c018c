"""Data sources and sinks: input tables with declared schemas, CSV exports and stored results."""
