"""Data sources and sinks: input directories, CSV feeds, databases and stored tables."""
