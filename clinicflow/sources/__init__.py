"""Data sources and sinks: exports, tables, topics and document stores."""
