"""Data sources and sinks: topics, channels, tables and the quote provider."""
